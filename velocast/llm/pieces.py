"""Encode text into SentencePiece ids by a streaming Viterbi search, and decode it again.

The search reads a text from the left and keeps the best segmentation up to each of the last
few characters, as many as the longest piece has. As soon as the paths back from all of them
meet at one boundary, the ids before it are certain and are given out, so memory does
not grow with the text.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from velocast.llm.common import documents

SPACE = "▁"
#: Words this long at most are remembered with their ids, and so many of them.
CACHED_CHARS, CACHED_WORDS = 40, 1_000_000


class PieceModel:
    """The vocabulary of a SentencePiece model file, searched for the best segmentation.

    Unigram models are searched by their log probabilities. The scores of BPE models are merge
    ranks; they count as log probabilities by Zipf's law, which gives another, equally
    decodable segmentation than applying the merges. Text is taken as it is (no Unicode normalisation).
    A character without a piece becomes its UTF-8 bytes' pieces, or the unknown id if
    the model has none; so does a literal U+2581, which otherwise stands for a blank.
    """

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        processor = SentencePieceProcessor(model_proto=model)
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        ranks = spec.trainer_spec.model_type == spec.trainer_spec.BPE
        self.prefix = SPACE if spec.normalizer_spec.add_dummy_prefix else ""
        self.unknown = processor.unk_id()
        self.texts = [b""] * processor.get_piece_size()
        self.bytes: dict[int, int] = {}
        self.pieces: dict[str, tuple[float, int]] = {}
        for i, p in enumerate(spec.pieces):
            if p.type == p.BYTE:
                self.bytes[int(p.piece[1:-1], 16)] = i
                self.texts[i] = bytes([int(p.piece[1:-1], 16)])
            elif p.type in (p.NORMAL, p.USER_DEFINED):
                self.pieces[p.piece] = (-math.log(2.7 - p.score) if ranks else p.score) or -1e-9, i
                self.texts[i] = p.piece.replace(SPACE, " ").encode()
        # The pieces as a tree: a character leads to the score of the piece that ends there (None: it
        # only begins a piece) and to the characters that may follow.
        self._tree: dict[str, list] = {}
        for p, (score, _) in self.pieces.items():
            following = self._tree
            for c in p:
                node = following.setdefault(c, [None, {}])
                following = node[1]
            node[0] = score
        self.longest = max(map(len, self.pieces), default=1)
        self.unknown_score = min((s for s, _ in self.pieces.values()), default=0.0) - 10
        # Where no piece has a blank after another character, a blank starts a new search.
        self.splits = not any(SPACE in p.lstrip(SPACE) for p in self.pieces)
        self._seen: dict[str, tuple[int, ...]] = {}  # tuples of numbers cost the garbage collector nothing

    def _spell(self, character: str) -> list[int]:
        data = character.encode("utf-8", "surrogatepass")
        return [self.bytes[b] for b in data] if self.bytes else [self.unknown]

    def search(self, characters: str) -> Iterator[list[int]]:
        """Ids of ``characters`` (with blanks as U+2581).

        Each list is given out as soon as all paths still open agree on it.
        """
        tree, pieces, longest, end = self._tree, self.pieces, self.longest, len(characters)
        window = min(end, 10 * longest)
        # Of boundaries from ``base`` on: the best score so far, and where its last piece starts.
        base, best, back = 0, [0.0] + [-math.inf] * window, [0] * (window + 1)
        for i in range(end):
            at = i - base
            score = best[at]
            if characters[i] not in pieces:  # it can always be spelled
                if score + self.unknown_score > best[at + 1]:
                    best[at + 1], back[at + 1] = score + self.unknown_score, i
            to, following = at, tree
            for c in characters[i:i + longest]:
                node = following.get(c)
                if node is None:
                    break  # no piece starts like this
                found, following = node
                to += 1
                if found and score + found > best[to]:
                    best[to] = score + found
                    back[to] = i
            if at > 8 * longest:
                open_ = set(range(i - longest + 2, i + 2))
                while len(open_) > 1:  # step the furthest path back until all meet
                    last = max(open_)
                    open_.remove(last)
                    open_.add(max(base, back[last - base]))
                meet = open_.pop()
                if meet > base:
                    yield self._path(characters, base, meet, back)
                    done, base = meet - base, meet
                    best = best[done:] + [-math.inf] * done
                    back = back[done:] + [0] * done
                elif len(best) < at + 2 * longest:  # no agreement yet: the window grows
                    best += [-math.inf] * window
                    back += [0] * window
        yield self._path(characters, base, end, back)

    def _path(self, characters: str, base: int, end: int, back: list[int]) -> list[int]:
        ids = []  # from the last to the first
        while end > base:
            start = back[end - base]
            found = self.pieces.get(characters[start:end])
            if found:
                ids.append(found[1])
            else:
                ids += reversed(self._spell(characters[start:end]))
            end = start
        ids.reverse()
        return ids

    def _encode_part(self, part: str) -> tuple[int, ...]:
        ids = self._seen.get(part)
        if ids is None:
            ids = tuple(i for some in self.search(part) for i in some)
            if len(part) <= CACHED_CHARS:
                if len(self._seen) >= CACHED_WORDS:
                    self._seen.clear()
                self._seen[part] = ids
        return ids

    def encode(self, text: str | None) -> list[int]:
        """The ids of ``text``; none for a null or empty one."""
        if not text:
            return []
        ids: list[int] = []
        for k, plain in enumerate(text.split(SPACE)):
            if k:
                ids += self._spell(SPACE)
            plain = ("" if k else self.prefix) + plain.replace(" ", SPACE)
            for part in re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", plain) if self.splits else [plain]:
                ids += self._encode_part(part)
        return ids

    def decode(self, ids: Sequence[int]) -> str:
        """The text of ``ids``: ``encode`` undone exactly, if every character had a piece or bytes."""
        text = b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


def encode_pieces(docs: DataFrame, model_file: str, *keep: str) -> DataFrame:
    """``keep`` columns of ``docs`` (text and others), then ids, n_ids and exact for each row.

    ``exact`` says whether decoding the ids gives back the text (null: the empty text).
    ``model_file`` is a file that the driver can read; Spark sends it to the executors.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)
    rows = docs.select(*keep, F.col("text").alias("_text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(SparkFiles.get(name), "rb") as file:
            model = PieceModel(file.read())
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = part.column(len(keep)).to_pylist()
                ids = [model.encode(t) for t in texts]
                exact = [model.decode(i) == (t or "") for i, t in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays(
                    part.columns[:len(keep)] + [pa.array(ids, pa.list_(pa.int32())),
                                                pa.array([len(i) for i in ids], pa.int64()), pa.array(exact)],
                    [*keep, "ids", "n_ids", "exact"])

    schema = rows.drop("_text").schema.add("ids", ArrayType(IntegerType())).add("n_ids", "long").add("exact", "boolean")
    return rows.mapInArrow(encode, schema)


def default_model() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, with a check that they decode to its text."""
    return encode_pieces(documents(spark, data_dir), model_file or default_model(), "doc_id")
