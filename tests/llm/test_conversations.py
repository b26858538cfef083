"""Conversation repair and shared beginnings against brute force. All turns are made up for the tests."""

from __future__ import annotations

import random
import re
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from velocast.llm import conversation_repair
from velocast.llm.conversation_repair import audit_conversations, repaired_turns
from velocast.llm.digests import digest_by_group
from velocast.llm.prefix_trie import identify_turns, prefix_trie
from velocast.llm.radix_tree import RadixTree

TURNS = "conv_id long, turn long, role string, text string, cost string, node string"
FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", None) for r in rows], TURNS)


def made_turns(rng, conversations, longest):
    rows = []
    for c in range(conversations):
        for t in range(rng.randint(1, longest)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            rows.append((c, None if rng.random() < 0.05 else t + rng.choice([0, 0, 100]), role,
                         rng.choice(["Yes.", "No!", "  ", "cut", "Why? \n", "a.b", None, "", f"turn {t}.", f"turn {t}"])))
    return [r for i, r in enumerate(rows) if (r[0], r[1]) not in {x[:2] for x in rows[:i]}]


def cheapest(turns, faults):
    """(cost, audit, turns left) of the best repair, by trying every edit everywhere."""
    @lru_cache(None)
    def best(i, last, inserted):
        ways = [(0, "", ())] if i == len(turns) and last in ("", "a") else []

        def edit(letter, cost, at, role, text, more=0):
            state = FOLLOWS.get((last, role[:1]))
            if state:
                rest = best(at, state, more)
                ways.append((cost + rest[0], letter + rest[1], ((role, text), *rest[2])))

        if i < len(turns):
            (_, role, text), fault = turns[i], faults[i]
            rest = best(i + 1, last, 0)
            ways.append((4 + rest[0], "D" + rest[1], rest[2]))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                edit("K", extra, i + 1, role, text)
                edit("R", 3 + extra, i + 1, "user", text)
                edit("R", 3 + extra, i + 1, "assistant", text)
        if inserted < 2:
            edit("I", 3, i, "user", "", inserted + 1)
            edit("I", 3, i, "assistant", "", inserted + 1)
        return min(ways, default=(1_000_000, "", ()))

    return best(0, "", 0)


def faults_of(turns):
    seen, faults = set(), []
    for _, role, text in turns:
        solid = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen else "" if solid[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def test_repairs_cost_least_and_ties_go_by_audit(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "GROUP_TURNS", 50)
    rows = made_turns(random.Random(3), 150, 9) + [(900, t, "user" if t % 2 else "assistant", f"{t}.") for t in range(300)]
    df = frame(spark, rows + [(None, 1, "user", "lost")])
    audits = audit_conversations(df)
    got = {r.conv_id: r for r in audits.collect()}
    left = {}
    for r in repaired_turns(df, audits).orderBy("conv_id", "position").collect():
        left.setdefault(r.conv_id, []).append((r.role, r.text))
    for conv, turns in groupby(sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)), key=lambda r: r[0]):
        turns = [(t, role or "", text or "") for _, t, role, text in turns]
        faults = faults_of(turns)
        cost, audit, kept = cheapest(turns, faults)
        out = got.pop(conv)
        assert (out.cost, out.audit, left.get(conv, [])) == (cost, audit, list(kept))
        assert [out.blank, out.duplicate, out.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        numbers = {t for t, _, _ in turns if t is not None}
        assert out.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        roles = [role[:1] for _, role, _ in turns]
        assert out.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    assert not got
    assert audit_conversations(df.limit(0)).count() == repaired_turns(df.limit(0), audits.limit(0)).count() == 0


def test_repair_of_a_very_long_turn(spark):
    long = "word " * 600_000 + "end."
    df = frame(spark, [(1, 0, "user", long), (1, 1, "assistant", long[:-1])])
    audits = audit_conversations(df)
    assert audits.first().audit == "KK" and audits.first().truncated == 1
    assert [len(r.text) for r in repaired_turns(df, audits).collect()] == [len(long), len(long) - 1]


def test_digests_join_each_group(spark):
    rows = [(k, f"text {i}" if i % 3 else None) for k in range(5) for i in range(k + 1)]
    df = spark.createDataFrame(rows, "k long, text string").coalesce(1)
    want = {k: sha256("\n".join(t or "" for key, t in rows if key == k).encode()).hexdigest() for k in range(5)}
    assert {r.k: r.sha256 for r in digest_by_group(df, "k", "\n").collect()} == want


def test_radix_tree_holds_every_layout_in_order():
    rng, tree = random.Random(4), RadixTree()
    keys = {bytes(rng.choices(range(6), k=rng.randint(0, 7))) for _ in range(300)} | {bytes([9, b, b]) for b in range(256)}
    keys |= {bytes([8, b]) for b in range(40)} | {b"", b"\xff" * 5_000, b"\xff" * 4_999 + b"\0"}
    shuffled = rng.sample(sorted(keys), len(keys))
    for k, key in enumerate(shuffled):
        tree.insert(key, k)
    walked = [(shuffled[node.value], end) for node, _, end, after in tree.walk() if not after and node.value is not None]
    assert [key for key, _ in walked] == sorted(keys) and all(len(key) == end for key, end in walked)


def trie(conversations):
    """Every node by its turns: (least member, depth, least of the parent, members, children, leaves, saved, digest)."""
    members, ends = {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
        ends.setdefault(turns, []).append(conv)
    children = {n: [c for c in members if c and c[:-1] == n] for n in members}

    def below(node, count):
        return sum([below(c, count) for c in children[node]], count(node))

    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), below(n, lambda x: not children[x]),
             below(n, lambda x: (len(members[x]) - 1) * len(x[-1][1].encode()) if x else 0),
             sha256(",".join(map(str, sorted(ends.get(n, [])))).encode()).hexdigest()) for n, m in members.items()}


@pytest.mark.parametrize("tasks", ["1", "8", "40"])
def test_trie_equals_brute_force_however_it_is_split(spark, tasks):
    rng = random.Random(5)
    conversations = {c: tuple((rng.choice("ua"), rng.choice(["é", "bb", ""])) for _ in range(rng.randint(0, 5))) for c in range(-40, 160)}
    conversations |= {c: (("s", "same"), ("u", "x")) for c in range(5_000, 9_000, 37)}  # a large group of copies
    conversations |= {c: (("s", "same"),) * (c - 9_900) for c in (9_930, 9_960)}
    rows = [(c, None if t == 0 and c % 3 == 0 else t, role, text or None) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    try:
        every = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
        got = prefix_trie(identify_turns(frame(spark, rows + [(None, 1, "u", "lost")])), every).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(got) == len({(r.conv_id, r.depth) for r in got})
    assert {tuple(r) for r in got} == trie(conversations)


def test_trie_of_nothing(spark):
    none = identify_turns(frame(spark, []))
    assert prefix_trie(none).count() == 0
    only = prefix_trie(none, spark.range(3).select(F.col("id").alias("conv_id"))).collect()
    assert [(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_leaves) for r in only] == [(0, 0, None, 3, 1)]
