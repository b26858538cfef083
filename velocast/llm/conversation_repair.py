"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn and then pairs of a user's and an assistant's
turn. Each turn can be kept, given another role or deleted, and turns without text can be inserted. Dynamic
programming finds the least cost to finish from every place. Of the repairs that cost no more, the one
whose audit (the edits' initials) comes first is found by prefix doubling: the optimal edits are ranked
by the first letter of the audit that begins with them, then by 2, 4, 8 letters and so on, each time
from the ranks of both halves.

Decisions need a few numbers for each turn. The texts are only sorted and streamed past the finished
audits, so a conversation's texts never have to fit into memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What a conversation ends with so far.
EMPTY, SYSTEM, USER, ASSISTANT, NOWHERE = range(5)
#: What a turn that isn't kept as it is has to become next.
NEXT = np.array([USER, USER, ASSISTANT, USER])
#: What keeping a turn leads to, by its role's initial: s, u, a or another.
KEPT = np.array([[SYSTEM, USER, NOWHERE, NOWHERE], [NOWHERE, USER, NOWHERE, NOWHERE],
                 [NOWHERE, NOWHERE, ASSISTANT, NOWHERE], [NOWHERE, USER, NOWHERE, NOWHERE]])
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: Edits by their initials, in the order of letters.
DELETE, INSERT, KEEP, REROLE = range(4)
LETTERS = "DIKR"
ROLES = {USER: "user", ASSISTANT: "assistant"}

_NEVER = 1 << 40
#: Turns whose repair is worked out together.
GROUP_TURNS = 20_000


def _optimal_edits(initial: np.ndarray, must_go: np.ndarray, truncated: np.ndarray,
                   ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The least cost to finish from each (row, state), which edits reach it, and the node each edit leads to.

    Rows are the turns of several conversations, with a last row (at ``ends``) after each for its end.
    """
    n = len(initial)
    cost = np.full((n, 5), _NEVER)
    arcs = np.full((n, 4, 4), _NEVER)  # row, state, edit
    lengths = np.diff(ends, prepend=-1)
    longest_first = np.argsort(-lengths, kind="stable")
    ends, lengths = ends[longest_first], lengths[longest_first]
    for back in range(lengths[0] if len(lengths) else 0):
        at = ends[:np.searchsorted(-lengths, -back)] - back
        if back:
            after = cost[at + 1]
            stay = np.where(must_go[at], _NEVER, TRUNCATED_COST * truncated[at])[:, None]
            arcs[at, :, DELETE] = after[:, :4] + DELETE_COST
            arcs[at, :, KEEP] = np.take_along_axis(after, KEPT[:, initial[at]].T, 1) + stay
            arcs[at, :, REROLE] = after[:, NEXT] + stay + REROLE_COST
            best = arcs[at].min(axis=2)
        else:
            best = np.tile([0, _NEVER, _NEVER, 0], (len(at), 1))
        now = best
        for _ in range(2):  # after two inserted turns a third brings nothing new
            now = np.minimum(best, now[:, NEXT] + INSERT_COST)
        cost[at, :4] = now
        arcs[at, :, INSERT] = now[:, NEXT] + INSERT_COST
    row, state = np.arange(n)[:, None], np.arange(4)[None, :]
    heads = np.stack([4 * (row + 1) + state, 4 * row + NEXT[state], 4 * (row + 1) + KEPT[:, initial].T,
                      4 * (row + 1) + NEXT[state]], axis=2)
    return cost[:, :4], arcs == cost[:, :4, None], heads


def _least_audits(optimal: np.ndarray, heads: np.ndarray, starts: np.ndarray) -> list[str]:
    """The least audit from each node of ``starts`` along ``optimal`` edits.

    The ranked things are the edits themselves, and one more for the end. At one node different edits have
    different letters, so the edits that follow one with the least audit are known from the first ranks on.
    """
    node, letter = np.nonzero(optimal.reshape(-1, 4))
    head = np.append(heads.reshape(-1, 4)[node, letter], optimal.size // 4)
    end = len(node)
    rank = np.append(letter + 1, 0)
    first = np.full(optimal.size // 4 + 1, end)
    least = np.lexsort((rank[:end], node))[::-1]
    first[node[least]] = least  # the last one written is the least of its node
    jumps = [first[head]]
    while (jumps[-1] != end).any():
        after = jumps[-1]
        rank = np.unique(rank * (rank.max() + 1) + rank[after], return_inverse=True)[1]
        jumps.append(after[after])
    # Equal ranks are equal audits, and most conversations share a few: each is spelled once.
    begin = first[starts]
    _, one, which = np.unique(rank[begin], return_index=True, return_inverse=True)
    letters, audits = np.frombuffer((LETTERS + " ").encode(), np.uint8)[np.append(letter, 4)], []
    for edit in begin[one]:
        path = np.array([edit])
        for jump in jumps:  # those 2^k steps on from the first 2^k edits
            if path[-1] == end:
                break
            path = np.concatenate((path, jump[path]))
        audits.append(letters[path[path != end]].tobytes().decode())
    return [audits[k] for k in which]


def _flagged(turns: DataFrame) -> DataFrame:
    """``turns`` with texts and roles that aren't null, and what the repair has to know of them."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    initial = F.lit(3)
    for k, letter in enumerate("sua"):
        initial = F.when(F.col("role").startswith(letter), k).otherwise(initial)
    return rows.withColumns({
        "initial": initial.cast("int"), "blank": ~F.col("text").rlike(r"[^\x20\x09-\x0D]"),
        "truncated": F.col("text").rlike(r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*\z"),
        "h1": F.xxhash64("role", "text"), "h2": F.xxhash64("text", "role")})


ORDER = ("turn", "role", "h1", "h2")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole conversations of sorted rows, about GROUP_TURNS rows together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        ids = batch.column("conv_id").to_numpy()
        if held and sum(b.num_rows for b in held) >= GROUP_TURNS:
            last = held[-1].column("conv_id")[-1].as_py()
            cut = int(np.searchsorted(ids, last, "right"))
            held.append(batch.slice(0, cut))
            if cut == len(ids):
                continue
            yield pa.Table.from_batches(held)
            held, batch = [], batch.slice(cut)
        if batch.num_rows:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _audit(rows: pa.Table) -> pa.RecordBatch:
    conv, initial, h1, h2 = (rows.column(c).to_numpy() for c in ("conv_id", "initial", "h1", "h2"))
    blank, truncated = (rows.column(c).to_numpy() for c in ("blank", "truncated"))
    starts = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
    of = np.cumsum(np.append(0, conv[1:] != conv[:-1]))
    same = np.lexsort((h2, h1, of))  # stable, so the first of equal rows stays in front
    seen = np.zeros(len(conv), bool)
    seen[same[1:]] = (of[same][1:] == of[same][:-1]) & (h1[same][1:] == h1[same][:-1]) & (h2[same][1:] == h2[same][:-1])
    seen &= ~blank
    truncated = truncated & ~blank & ~seen
    at = np.arange(len(conv)) + of
    ends = np.append(starts[1:], len(conv)) + np.arange(len(starts))
    wide = [np.zeros(len(conv) + len(starts), dtype) for dtype in (np.int64, bool, bool)]
    for values, column in zip(wide, (initial, blank | seen, truncated)):
        values[at] = column
    cost, optimal, heads = _optimal_edits(*wide, ends)
    first = at[starts]
    fits = np.isin(4 * initial[:-1] + initial[1:], (1, 6, 9))  # su, ua and au
    illegal = np.append(False, ~fits & (of[1:] == of[:-1]))
    turn = rows.column("turn").to_pandas().groupby(of).agg(["min", "max", "nunique"])
    gaps = (turn["max"] - turn["min"] + 1 - turn["nunique"]).fillna(0).to_numpy(np.int64)
    counts = [np.add.reduceat(x.astype(np.int64), starts) for x in (blank, seen, truncated, illegal)]
    return pa.RecordBatch.from_arrays(
        [pa.array(conv[starts]), pa.array(gaps), *map(pa.array, counts), pa.array(cost[first, EMPTY]),
         pa.array(_least_audits(optimal, heads, 4 * first))],
        ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def audit_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns`` (conv_id, turn, role, text), and how to mend it.

    Returns conv_id, gaps (missing turn numbers), blank, duplicate and truncated (turns by their first fault),
    illegal (neighbours whose roles don't fit), cost and audit (an initial for each edit: Keep, Rerole,
    Delete, Insert). Turns count in the order of ``turn``, nulls first and equal ones in a fixed order. Null
    roles and texts count as empty; rows without conv_id are left out; no rows give no conversations.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(_audit, _conversations(batches))

    rows = _flagged(turns).drop("text").repartition("conv_id").sortWithinPartitions("conv_id", *ORDER)
    return rows.drop("role").mapInArrow(run, "conv_id long, gaps long, blank long, duplicate long, truncated long, "
                                             "illegal long, cost long, audit string")


def _edited(audit: str, state: int = EMPTY) -> Callable[[str], Iterator[tuple[str, str | None]]]:
    """A function that takes a conversation's next turn's role and gives (edit, role) up to that turn; '' is the end."""
    letters = iter(audit)

    def step(role: str) -> Iterator[tuple[str, str | None]]:
        nonlocal state
        for letter in letters:
            if letter == "K":
                state = KEPT[state]["sua".index(role[0])]
                yield letter, role
            elif letter == "D":
                yield letter, None
            else:
                state = NEXT[state]
                yield letter, ROLES[int(state)]
            if letter != "I":
                return

    return step


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of ``turns`` after the edits in ``audits`` (see ``audit_conversations``).

    Returns conv_id, position (from 0), turn (null if inserted), edit, role and text. Rows of a conversation
    lie in order within one partition.
    """
    rows = _flagged(turns).select("conv_id", F.lit(1).alias("kind"), *ORDER, "text")
    plans = audits.select(F.col("conv_id"), F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                          F.lit(0).cast("long").alias("h1"), F.lit(0).cast("long").alias("h2"), F.col("audit").alias("text"))
    # What is still to be inserted after a conversation's last turn is due at its closing row.
    closing = plans.withColumns({"kind": F.lit(2), "text": F.lit("")})
    both = rows.unionByName(plans).unionByName(closing).repartition("conv_id").sortWithinPartitions("conv_id", "kind", *ORDER)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step, position = None, 0
        for batch in batches:
            out = []
            for conv, kind, turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "kind", "turn", "role", "text"))):
                if kind == 0:
                    step, position = _edited(text), 0
                    continue
                for edit, new_role in step(role):
                    if edit != "D":
                        own = edit != "I"
                        out.append((conv, position, turn if own else None, edit, new_role, text if own else ""))
                        position += 1
            columns = zip(*out) if out else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()))],
                ["conv_id", "position", "turn", "edit", "role", "text"])

    return both.select("conv_id", "kind", "turn", "role", "text").mapInArrow(
        run, "conv_id long, position long, turn long, edit string, role string, text string")
