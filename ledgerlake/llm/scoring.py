"""Scoring text with a hierarchical Pitman-Yor language model of words and word pairs.

Every word is a restaurant for the words that follow it. All these restaurants share one
parent, the restaurant of single words, whose customers are their tables; its own parent
gives each word the same share. A Gibbs sweep empties all restaurants and seats everyone
again, given the probabilities and tables of the sweep before. The probabilities after the
last sweeps are averaged.

Neither the vocabulary nor the pairs are ever held in one place. Documents are read in
blocks. A block sends the sorted hashes of its distinct words or pairs, with their counts,
to the parts of the hash range; a part adds up what all blocks sent and answers each in
the order in which it asked. Seats follow from hashes, so all blocks that hold a pair seat
it alike, and the first of them reports its tables. Words and pairs are told apart by 64-bit
hashes.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import corpus_table, stored
from ledgerlake.session import new_run_dir

BLOCK_TOKENS = 2_000_000
PART_KEYS = 2_000_000
SWEEPS = 2
WORD_DISCOUNT, WORD_STRENGTH = 0.65, 10.0
PAIR_DISCOUNT, PAIR_STRENGTH = 0.75, 5.0

BLOCKS = "block long, docs array<long>, held array<boolean>, sizes array<long>, n_tokens long, n_words long, tokens binary, words binary"
SENT = "block long, part long, n long, keys binary, counts binary"
# `sweep` is PAIRS for the counts of pairs. One row of each part has `sums`: its distinct words, their customers and tables.
ANSWERS = "block long, sweep int, part long, n long, totals binary, sums array<double>"
PAIRS = -1


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed. Their high bytes, mostly equal, lie together."""
    return pa.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, n: int, kind=np.int64) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(pa.decompress(data, n * width, "zstd"), np.uint8).reshape(width, n).T.copy().view(kind).ravel()


def _stirred(x: np.ndarray) -> np.ndarray:
    """Numbers of 64 bits, each mapped to a random-looking one of its own."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
    return x ^ x >> np.uint64(31)


def seated(customers: np.ndarray, new: np.ndarray, discount: float, keys: np.ndarray, sweep: int) -> np.ndarray:
    """Tables that the customers of each dish take, one after another; equal for equal keys.

    A new table has weight `new`, the old ones have one for each customer less the discount for
    each table. Late customers come in groups of an eighth of those before them and share
    their odds."""
    tables = np.minimum(customers, 1).astype(float)
    before, step, rows = 1, 0, np.flatnonzero(customers > 1)
    while len(rows):
        group = np.minimum(max(1, before // 8), customers[rows] - before)
        odds = new[rows] / (new[rows] + before - discount * tables[rows])
        draw = (_stirred(keys[rows] + np.uint64((sweep << 32 | step) * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(11)) / 2**53
        tables[rows] += np.minimum(np.floor(group * odds + draw), group)
        before, step = before + max(1, before // 8), step + 1
        rows = rows[customers[rows] > before]
    return tables


@dataclass(frozen=True)
class WordRestaurant:
    """The parent of all contexts after each sweep: (distinct words, customers, tables) in all."""

    sums: tuple[tuple[float, float, float], ...] = ()

    def tables(self, sweep: int, keys: np.ndarray, guests: np.ndarray) -> np.ndarray:
        """At first, each word has one table."""
        if sweep == 0:
            return np.minimum(guests, 1).astype(float)
        words, _, tables = self.sums[sweep - 1]
        new = np.full(len(keys), (WORD_STRENGTH + WORD_DISCOUNT * tables) / (words + 1))
        return seated(guests, new, WORD_DISCOUNT, keys, sweep)

    def shares(self, sweep: int, keys: np.ndarray, guests: np.ndarray) -> np.ndarray:
        """Each word's probability. All unseen words together count as one word."""
        words, customers, tables = self.sums[sweep]
        base = (WORD_STRENGTH + WORD_DISCOUNT * tables) / (words + 1)
        return (guests - WORD_DISCOUNT * self.tables(sweep, keys, guests) + base) / (WORD_STRENGTH + customers)


class _Words(dict):
    """Numbers words in the order in which they are first met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = place = len(self)
        return place


def _blocks(block_tokens: int):
    """Documents to blocks: each document's words as places in the block's sorted word hashes.

    The end of a document is the empty word."""
    def block(number, docs, held, tokens, words):
        hashes, place = np.unique(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)), return_inverse=True)
        ids = place.astype(np.uint32)[np.concatenate(tokens)]
        values = [(TaskContext.get().partitionId() << 32) + number, docs, held, list(map(len, tokens)), len(ids), len(hashes),
                  _packed(ids), _packed(np.diff(hashes, prepend=np.uint64(0)))]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], [c.split()[0] for c in BLOCKS.split(", ")])

    def run(batches):
        number, docs, held, tokens, words, size = 0, [], [], [], _Words(), 0
        for batch in batches:
            for doc, out, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).cast(pa.binary())):
                found = (text.as_py() or b"").lower().split()  # on bytes, ASCII letters and white space only
                found.append(b"")
                docs.append(doc)
                held.append(out)
                tokens.append(np.fromiter(map(words.__getitem__, found), np.uint32, len(found)))
                size += len(found)
                if size >= block_tokens:
                    yield block(number, docs, held, tokens, words)
                    number, docs, held, tokens, words, size = number + 1, [], [], [], _Words(), 0
        if docs:
            yield block(number, docs, held, tokens, words)
    return run


class _Block:
    """A block's words and pairs, both in the order of their hashes."""

    def __init__(self, table: pa.Table):
        row = table.to_pylist()[0]
        self.number, self.docs, self.held, self.sizes = row["block"], row["docs"], row["held"], np.array(row["sizes"], np.int64)
        self.ids = _unpacked(row["tokens"], row["n_tokens"], np.uint32).astype(np.int64)
        self.words = np.cumsum(_unpacked(row["words"], row["n_words"], np.uint64), dtype=np.uint64)
        self.learned = np.repeat(~np.array(self.held, bool), self.sizes)
        # The word before a document's first one is the end of another document.
        before = np.roll(self.ids, 1)
        keys = _stirred(_stirred(self.words)[before] + self.words[self.ids])
        order = np.argsort(keys)
        new = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
        self.pair_of = np.empty(len(order), np.int64)
        self.pair_of[order] = np.cumsum(new) - 1
        first = order[new]
        self.keys, self.left, self.right = keys[first], before[first], self.ids[first]

    def sent(self, keys: np.ndarray, counts: list[np.ndarray], parts: int) -> pa.Table:
        """One row for each part of the hash range that holds any of the keys."""
        part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        counts = np.array(counts, np.int64)
        rows = [(self.number, part[a], b - a, _packed(np.diff(keys[a:b], prepend=np.uint64(0))), _packed(counts[:, a:b].ravel()))
                for a, b in zip(starts, [*starts[1:], len(keys)])]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [c.split()[0] for c in SENT.split(", ")])

    def tables(self, sweep: int, counts: np.ndarray, opened: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """Tables of the pairs in a sweep, given the contexts' tables and words' probabilities before it."""
        shared = np.flatnonzero(counts > 1)  # a single customer has a table alone
        new = (PAIR_STRENGTH + PAIR_DISCOUNT * opened[self.left[shared]]) * shares[self.right[shared]]
        tables = np.minimum(counts, 1).astype(float)
        tables[shared] = seated(counts[shared], new, PAIR_DISCOUNT, self.keys[shared], sweep)
        return tables


def _totals(answers: pa.Table) -> dict[int, np.ndarray]:
    """What the parts answered, by sweep, in the order of the block's words or pairs."""
    out = {}
    for row in sorted(answers.to_pylist(), key=lambda r: (r["sweep"], r["part"])):
        kinds = 3 if row["sweep"] == 0 else 2
        out.setdefault(row["sweep"], []).append(_unpacked(row["totals"], kinds * row["n"]).reshape(kinds, -1))
    return {sweep: np.concatenate(totals, axis=1) for sweep, totals in out.items()}


def _send_pairs(parts: int):
    def run(table: pa.Table) -> pa.Table:
        block = _Block(table)
        return block.sent(block.keys, [np.bincount(block.pair_of, block.learned, len(block.keys))], parts)
    return run


def _send_tables(sweep: int, parent: WordRestaurant, parts: int):
    """Tables that this block reports: by the context they stand in, and by the word they serve."""
    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        block, known = _Block(table), _totals(answers)
        counts = known[PAIRS][0] * known[PAIRS][1]  # of the pairs that this block reports
        if sweep == 0:
            tables = np.minimum(counts, 1)
        else:
            opened, guests = known[sweep - 1][:2]
            tables = block.tables(sweep, counts, opened, parent.shares(sweep - 1, block.words, guests))
        sums = [np.bincount(side, tables, len(block.words)) for side in (block.left, block.right)]
        if sweep == 0:
            sums.append(np.bincount(block.ids, block.learned, len(block.words)))
        return block.sent(block.words, sums, parts)
    return run


def _add_up(sweep: int, parent: WordRestaurant | None):
    """Totals over all blocks, for each block in its own order. A key has one row per block at
    most, and keys are spread by their hashes, so parts are of like size."""
    def run(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["block"])
        keys = np.concatenate([np.cumsum(_unpacked(r["keys"], r["n"], np.uint64), dtype=np.uint64) for r in rows])
        kinds = {PAIRS: 1, 0: 3}.get(sweep, 2)
        counts = np.concatenate([_unpacked(r["counts"], kinds * r["n"]).reshape(kinds, -1) for r in rows], axis=1)
        different, back = np.unique(keys, return_inverse=True)
        sums = np.array([np.bincount(back, c, len(different)) for c in counts]).astype(np.int64)
        totals = sums[:, back]
        if sweep == PAIRS:
            holders = np.flatnonzero(counts[0])
            reports = np.zeros(len(keys), np.int64)
            reports[holders[np.unique(back[holders], return_index=True)[1]]] = 1
            totals, whole = np.array([totals[0], reports]), None
        else:
            whole = [float(x.sum()) for x in (sums[1] > 0, sums[1], parent.tables(sweep, different, sums[1]))]
        ends = np.cumsum([r["n"] for r in rows])
        return pa.table({"block": [r["block"] for r in rows], "sweep": pa.array([sweep] * len(rows), pa.int32()),
                         "part": [r["part"] for r in rows], "n": [r["n"] for r in rows],
                         "totals": pa.array([_packed(totals[:, e - r["n"]:e].ravel()) for r, e in zip(rows, ends)], pa.binary()),
                         "sums": pa.array([whole, *[None] * (len(rows) - 1)], pa.list_(pa.float64()))})
    return run


def _score(parent: WordRestaurant, sweeps: int, tokens: int):
    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        block, known = _Block(table), _totals(answers)
        counts, (opened, guests, seen) = known[PAIRS][0], known[0]
        shares, chances = parent.shares(0, block.words, guests), np.zeros(len(counts))
        for sweep in range(1, sweeps + 1):
            tables = block.tables(sweep, counts, opened, shares)
            opened, guests = known[sweep]
            shares = parent.shares(sweep, block.words, guests)
            rest = (PAIR_STRENGTH + PAIR_DISCOUNT * opened)[block.left] * shares[block.right]
            chances += (counts - PAIR_DISCOUNT * tables + rest) / (PAIR_STRENGTH + seen[block.left]) / sweeps
        base = np.log10((seen + 1) / (tokens + parent.sums[0][0] + 1))
        begins = np.cumsum(block.sizes) - block.sizes
        sums = [np.add.reduceat(v, begins) for v in ((seen > 0).astype(np.int64)[block.ids], base[block.ids], np.log10(chances)[block.pair_of])]
        return pa.table([pa.array(block.docs, pa.int64()), pa.array(block.held), pa.array(block.sizes), *map(pa.array, sums)],
                        ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])
    return run


def _bucketed(blocks: DataFrame) -> DataFrame:
    """Stored blocks that later steps join by number without moving them."""
    spark, name = blocks.sparkSession, f"score_blocks_{uuid.uuid4().hex}"
    blocks.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block") \
        .option("path", new_run_dir(spark, "score-blocks")).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # forgets the name; the files stay
    return table


def scored(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", block_tokens: int = BLOCK_TOKENS,
           part_keys: int = PART_KEYS, sweeps: int = SWEEPS) -> DataFrame:
    """One row per document: its log10 probability under the model, and under word counts.

    `held_out` says which documents the model doesn't learn from. `base_score` adds one to
    each word's count and takes all unseen words for one, and so does `score`. Null texts are
    empty: their end is their only token. Repeated rows are learned from and scored each time;
    an empty table gives an empty result."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), held_out.alias("held"), F.col(text_col).alias("body"))
    blocks = _bucketed(texts.mapInArrow(_blocks(block_tokens), BLOCKS))
    learned = F.expr("aggregate(arrays_zip(held, sizes), 0L, (n, x) -> n + if(x.held, 0L, x.sizes))")
    n_tokens, n_words, tokens = blocks.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("n_tokens", "n_words", learned)]).first()
    pair_parts, word_parts = n_tokens // part_keys + 1, n_words // part_keys + 1

    answers = stored(blocks.groupBy("block").applyInArrow(_send_pairs(pair_parts), SENT)
                     .groupBy("part").applyInArrow(_add_up(PAIRS, None), ANSWERS), "pair-counts")
    parent = WordRestaurant()
    for sweep in range(sweeps + 1):
        needed = answers.filter(F.col("sweep").isin(PAIRS, sweep - 1))
        sent = blocks.groupBy("block").cogroup(needed.groupBy("block")).applyInArrow(_send_tables(sweep, parent, word_parts), SENT)
        totals = stored(sent.groupBy("part").applyInArrow(_add_up(sweep, parent), ANSWERS), "word-tables")
        sums = totals.agg(*[F.coalesce(F.sum(F.get("sums", F.lit(i))), F.lit(0.0)) for i in range(3)]).first()
        parent = WordRestaurant((*parent.sums, tuple(sums)))
        answers = answers.unionAll(totals)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(parent, sweeps, tokens), "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double") \
        .withColumn("train_tokens", F.lit(tokens).cast("long"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the whole document table, learned from six sevenths of it."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return scored(corpus_table(spark, folder, "documents"), held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
