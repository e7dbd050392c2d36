"""Packing token sequences: dominance reduction, then best fit.

Only the number of documents of each length matters for a packing, so the plan is made
from at most `capacity` counts, whatever the size of the corpus. First, document sets that
provably dominate every alternative (Martello and Toth's reduction, with sets of up to
three) are fixed as sequences. The rest goes, longest first, into the fullest sequence
with room. The plan's ranges of equal documents are then dealt out in parallel.
"""

from __future__ import annotations

import os
import sys
import types
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import corpus_table, portions, stored

CAPACITY = 4096
END_ID = 1
CACHED_WORDS = 1_000_000
PUNCTUATION = b".,;:!?%&$#*"


class Plan:
    """Where the documents of each length go.

    A range says: from document `rank` of this length on, sequences `first`, `first` + 1
    and so on take `each` of them, one behind the other from `offset` on."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.ranks: Counter = Counter()
        self.ranges: list[tuple[int, int, int, int, int]] = []  # length, rank, first, each, offset
        self.open: dict[int, list[tuple[int, int]]] = {}  # room left -> (first sequence, how many)

    def _take(self, length: int, first: int, count: int, each: int, offset: int) -> None:
        self.ranges.append((length, self.ranks[length], first, each, offset))
        self.ranks[length] += count * each

    def fix(self, lengths: list[int], count: int) -> None:
        """`count` new sequences that hold these lengths and are closed."""
        offset = 0
        for length in lengths:
            self._take(length, self.sequences, count, 1, offset)
            offset += length
        self.sequences += count

    def best_fit(self, length: int, count: int) -> None:
        """Put `count` documents into the fullest sequences with room, then into new ones."""
        while count:
            room = min((r for r in self.open if r >= length), default=None)
            if room is None:
                room, n = self.capacity, -(-count // (self.capacity // length))
                first, self.sequences = self.sequences, self.sequences + n
            else:
                first, n = self.open[room].pop()
                if not self.open[room]:
                    del self.open[room]
            each, offset = room // length, self.capacity - room
            full = min(n, count // each)
            if full:
                self._take(length, first, full, each, offset)
                self._leave(room - each * length, first, full)
                count -= full * each
            if full < n:
                part = min(count, each)
                if part:
                    self._take(length, first + full, 1, part, offset)
                    self._leave(room - part * length, first + full, 1)
                    count -= part
                self._leave(room, first + full + bool(part), n - full - bool(part))

    def _leave(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.open.setdefault(room, []).append((first, count))


def _dominating(counts: np.ndarray, length: int, room: int) -> list[int] | None:
    """Companions of a document that are at least as good as any other choice, if provable."""
    present = np.flatnonzero(counts)
    least = int(present[0]) if len(present) else room + 1
    if least > room:
        return []
    largest = np.maximum.accumulate(np.where(counts > 0, np.arange(len(counts)), 0))  # largest length up to each
    single = int(largest[room])
    if single == room or 2 * least > room:
        return [single]
    if 3 * least <= room:
        return None  # three companions may fit: too many sets to compare
    fits = present[present <= room - least]
    partners = largest[room - fits]
    if single >= int((fits + partners).max()):
        return [single]
    second = int(largest[room - single])
    if second and (second != single or counts[single] > 1) and int(np.minimum(fits, partners).max()) <= second:
        return [single, second]
    return None


def make_plan(counts: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """The packing of `counts` documents of each length up to `capacity`."""
    plan, left = Plan(capacity), np.zeros(capacity + 1, np.int64)
    left[list(counts)] = list(counts.values())
    for length in range(capacity, 0, -1):
        while left[length]:
            left[length] -= 1
            companions = _dominating(left, length, capacity - length)
            left[length] += 1
            if companions is None:
                break
            group = Counter([length, *companions])
            times = min(int(left[size]) // n for size, n in group.items())
            plan.fix([length, *companions], times)
            for size, n in group.items():
                left[size] -= n * times
    for length in range(capacity, 0, -1):
        plan.best_fit(length, int(left[length]))
    return plan


class _WordIds(dict):
    """Token ids of words, as little-endian unsigned 32-bit numbers.

    For tokenizers that never join text across white space, nor a letter or digit with
    punctuation behind it."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.ignores_case = '"Lowercase"' in tokenizer_json

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(PUNCTUATION)
        if len(stem) < len(word) and stem[-1:].isalnum():
            ids = self[stem] + self[word[len(stem):]]
        elif self.ignores_case and word.isalpha() and not word.islower():
            ids = self[word.lower()]
        else:
            ids = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) < 100:
            self[word] = ids
        return ids


def _cut_pieces(tokenizer_json: str, capacity: int, end_id: int, keep_tokens: bool):
    """Tokenize documents and cut those above the capacity; number the pieces of each length."""
    name = f"word_ids_{zlib.crc32(tokenizer_json.encode())}"

    def run(batches):
        # A worker process runs many tasks: its words stay in a module of their own.
        home = sys.modules.setdefault(name, types.ModuleType(name))
        if not hasattr(home, "words"):
            home.words = _WordIds(tokenizer_json)
        words, end, size = home.words, np.array([end_id], "<u4").tobytes(), 4 * capacity
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in portions(batches):
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                ids = b"".join(map(words.__getitem__, (text.as_py() or b"").split())) + end
                for at in range(0, len(ids), size):
                    piece = ids[at:at + size]
                    length = len(piece) // 4
                    rows.append((doc, at // size, at // 4, length, zlib.crc32(piece), part, seen[length], piece if keep_tokens else None))
                    seen[length] += 1
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth", "tokens"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 8, kinds)], names)
    return run


def packed(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
           capacity: int = CAPACITY, end_id: int = END_ID, keep_tokens: bool = True) -> DataFrame:
    """One row per piece of a document: its tokens and its place in a sequence.

    A document is its token ids and then `end_id`; only documents longer than `capacity`
    are cut. Null and empty texts are the end id alone. Rows repeated under one id are
    packed like other documents. `tokens` holds the ids as little-endian unsigned 32-bit
    numbers, `ids_crc32` their checksum. An empty table gives an empty result."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("body"))
    pieces = stored(texts.mapInArrow(
        _cut_pieces(tokenizer_json, capacity, end_id, keep_tokens),
        "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long, tokens binary"), "pieces")
    by_part = stored(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "piece-lengths")
    counts = {row["length"]: row["n"] for row in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    ranked = pieces.join(by_part.select("length", "part", before.alias("before")), ["length", "part"])
    ranges = np.array(sorted(make_plan(counts, capacity).ranges), np.int64).reshape(-1, 5)
    keys = ranges[:, 0] << 48 | ranges[:, 1]

    def place(batches):
        for batch in batches:
            length, rank = (batch.column(i).to_numpy() for i in (0, 1))
            at = np.searchsorted(keys, length << 48 | rank, side="right") - 1
            nth, each = rank - ranges[at, 1], ranges[at, 3]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[2:], batch.column(0), pa.array(ranges[at, 2] + nth // each), pa.array(ranges[at, 4] + nth % each * length)],
                [*batch.schema.names[2:], "length", "sequence_id", "offset"])

    rest = ["doc_id", "piece", "start", "ids_crc32"] + ["tokens"] * keep_tokens
    kinds = {"piece": "int", "tokens": "binary"}
    schema = ", ".join(f"{c} {kinds.get(c, 'long')}" for c in [*rest, "length", "sequence_id", "offset"])
    placed = ranked.select("length", (F.col("before") + F.col("nth")).alias("rank"), *rest).mapInArrow(place, schema)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *["tokens"] * keep_tokens)


def default_tokenizer() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies when the document table is packed."""
    return packed(corpus_table(spark, folder, "documents"), default_tokenizer(), keep_tokens=False)
