"""Near-duplicates by SimHash, with vantage-point trees over the fingerprints.

A fingerprint's 64 bits are the majority of the bits of its shingles' hashes. Fingerprints
within `max_bits` of each other are linked. If two differ in at most 3 bits, then one of
their halves differs in at most 1, so each half has a vantage-point tree: inner nodes
split the fingerprints by their Hamming distance from a vantage point, and its leaves are
the shards. A fingerprint lives in one shard of each tree and is also sent to the shards
that a ball around it reaches, which the triangle inequality limits to few. Within a
shard the same tree goes on, down to small sets that are compared directly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.tables import chosen, corpus_table, numbered, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
SHARD_FINGERPRINTS = 20_000
SAMPLE = 8192
SAMPLE_PER_SHARD = 16
SMALL = 512
BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)


def _majority(hashes: list[int], sizes: list[int]) -> np.ndarray:
    """Fingerprints of documents whose shingle hashes lie one after another."""
    values = np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8)
    sizes = np.array(sizes, np.int64)
    docs = np.repeat(np.arange(len(sizes)), sizes) * 256
    prints = np.zeros(len(sizes), np.uint64)
    for place in range(8):
        counts = np.bincount(docs + values[:, place], minlength=256 * len(sizes)).reshape(-1, 256)
        ones = counts @ BITS > sizes[:, None] / 2
        prints |= np.packbits(ones, axis=1, bitorder="little")[:, 0].astype(np.uint64) << np.uint64(8 * place)
    return prints


def _fingerprint_batches(shingle_words: int):
    digest = xxhash.xxh64_intdigest

    def shingles(text: bytes | None) -> list[int]:
        words = (text or b"").lower().split()  # on bytes, ASCII letters and white space only
        if len(words) <= shingle_words:
            return [digest(b" ".join(words), HASH_SEED)] if words else []
        grams = zip(*(words[i:] for i in range(shingle_words)))
        return [digest(gram, HASH_SEED) for gram in map(b" ".join, grams)]

    def run(batches):
        for batch in batches:
            prints, hashes, sizes = [], [], []
            for text in batch.columns[-1].cast(pa.binary()):
                found = shingles(text.as_py())
                hashes += found
                sizes.append(len(found))
                if len(hashes) > 500_000 or len(sizes) == 512:
                    prints.append(_majority(hashes, sizes))
                    hashes, sizes = [], []
            prints.append(_majority(hashes, sizes))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.concatenate(prints).view(np.int64))], [*batch.schema.names[:-1], "print"])
    return run


def _fingerprinted(texts: DataFrame, shingle_words: int) -> DataFrame:
    """The whole numbers before the last column, a text, and the text's fingerprint (print)."""
    schema = ", ".join(f"{c} long" for c in [*texts.columns[:-1], "print"])
    return texts.mapInArrow(_fingerprint_batches(shingle_words), schema)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, print): 64-bit fingerprints; texts without words have 0."""
    return _fingerprinted(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("body")), shingle_words)


def _vantage_split(points: np.ndarray, seed: int) -> tuple[np.uint64, int]:
    """A vantage point of the points, and the distance that halves them best."""
    vantage = points[seed % len(points)]
    counts = np.bincount(np.bitwise_count(points ^ vantage), minlength=65)
    inside = np.cumsum(counts)
    return vantage, int(np.argmin(np.abs(inside - len(points) / 2)))


def _tree(sample: np.ndarray, leaves: int, first: int = 0):
    """A tree of (vantage, distance, inner, outer) with shard numbers as leaves."""
    if leaves <= 1 or len(sample) < 2:
        return first
    vantage, limit = _vantage_split(sample, len(sample) // 2)
    near = np.bitwise_count(sample ^ vantage) <= limit
    if near.all():
        return first
    half = leaves // 2
    return vantage, limit, _tree(sample[near], leaves - half, first), _tree(sample[~near], half, first + leaves - half)


def _visits(tree, points: np.ndarray, index: np.ndarray, radius: int, home: np.ndarray):
    """(shard, points that reach it, whether they live there)."""
    if not isinstance(tree, tuple):
        yield tree, index, home
        return
    vantage, limit, inner, outer = tree
    distance = np.bitwise_count(points[index] ^ vantage).astype(np.int16)
    for branch, reach, inside in ((inner, distance - radius <= limit, distance <= limit),
                                  (outer, distance + radius > limit, distance > limit)):
        if reach.any():
            yield from _visits(branch, points, index[reach], radius, (home & inside)[reach])


def _halves(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return prints & np.uint64(0xFFFFFFFF), prints >> np.uint64(32)


class _Forest:
    """Sets of linked fingerprints: each points to a smaller member of its set, or itself."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            while True:
                up = self.parent[self.parent]
                if np.array_equal(up, self.parent):
                    break
                self.parent = up
            a, b = self.parent[a], self.parent[b]
            apart = a != b
            a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
            np.minimum.at(self.parent, a, b)


def _link_all(forest: _Forest, prints: np.ndarray, home: np.ndarray, all_: np.ndarray, max_bits: int) -> None:
    """Compare every pair of the two sets."""
    for start in range(0, len(all_), 8192):
        part = all_[start:start + 8192]
        i, j = np.nonzero(np.bitwise_count(prints[home][:, None] ^ prints[part][None, :]) <= max_bits)
        forest.link(home[i], part[j])


def _link_dense(forest: _Forest, prints: np.ndarray, points: np.ndarray, max_bits: int) -> None:
    """Link a crowd of similar fingerprints, which no vantage point can part.

    All within `max_bits` of a pivot are one set at once. Others near it need only one
    link into that set, so most stop at their first comparisons."""
    while len(points) > SMALL:
        distance = np.bitwise_count(prints[points] ^ prints[points[0]])
        near, ring = points[distance <= max_bits], points[(distance > max_bits) & (distance <= 2 * max_bits)]
        forest.link(near, np.full(len(near), points[0]))
        for start in range(0, len(near), 64):
            if not len(ring):
                break
            meets = np.bitwise_count(prints[ring][:, None] ^ prints[near[start:start + 64]][None, :]) <= max_bits
            found = meets.any(axis=1)
            forest.link(ring[found], np.full(int(found.sum()), points[0]))
            ring = ring[~found]
        points = points[distance > max_bits]
    _link_all(forest, prints, points, points, max_bits)


def _link_shard(forest: _Forest, prints: np.ndarray, half: np.ndarray, home: np.ndarray, all_: np.ndarray,
                radius: int, max_bits: int) -> None:
    """Link the shard's own fingerprints `home` with all that reach it, by a finer tree."""
    if len(home) <= SMALL or len(all_) <= SMALL:
        _link_all(forest, prints, home, all_, max_bits)
        return
    vantage, limit = _vantage_split(half[home], len(home) // 2)
    far_home, far = (np.bitwise_count(half[x] ^ vantage).astype(np.int16) for x in (home, all_))
    inner, outer = all_[far - radius <= limit], all_[far + radius > limit]
    if len(inner) + len(outer) > 1.8 * len(all_) or (far_home <= limit).all():
        _link_dense(forest, prints, all_, max_bits)
        return
    _link_shard(forest, prints, half, home[far_home <= limit], inner, radius, max_bits)
    _link_shard(forest, prints, half, home[far_home > limit], outer, radius, max_bits)


def _shard_links(max_bits: int):
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        prints = table.column("print").to_numpy().view(np.uint64)
        own = np.flatnonzero(table.column("home").to_numpy(zero_copy_only=False))
        forest = _Forest(len(prints))
        _link_shard(forest, prints, _halves(prints)[key[0].as_py()], own, np.arange(len(prints)), max_bits // 2, max_bits)
        linked = np.flatnonzero(forest.parent != np.arange(len(prints)))
        return pa.table({"a": prints[linked].view(np.int64), "b": prints[forest.parent[linked]].view(np.int64)})
    return run


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, shard_size: int = SHARD_FINGERPRINTS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (print) within `max_bits`.

    Each shard gives at most one link per fingerprint, enough to connect what is linked.
    The upper tree follows a sample of about 8,000 fingerprints, or 16 for each shard if that
    is more (one in 1,250). It only steers how evenly shards fill; every fingerprint is compared."""
    n = prints.count()
    shards = -(-n // shard_size)
    part = min(1.0, max(SAMPLE, SAMPLE_PER_SHARD * shards) / max(n, 1))
    chosen = prints.filter(F.pmod(F.xxhash64("print"), F.lit(1_000_000)) < int(part * 1_000_000) + 1)
    sample = np.array(sorted(row[0] for row in chosen.collect()), np.int64).view(np.uint64)
    trees = [_tree(half, shards) for half in _halves(sample)]

    def send(batches):
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for which, points in enumerate(_halves(values)):
                for shard, index, home in _visits(trees[which], points, np.arange(len(points)), max_bits // 2, np.ones(len(points), bool)):
                    size = len(index)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(size, which, np.int32)), pa.array(np.full(size, shard, np.int32)),
                         pa.array(values[index].view(np.int64)), pa.array(home)], ["half", "shard", "print", "home"])

    sent = prints.mapInArrow(send, "half int, shard int, print long, home boolean")
    return sent.groupBy("half", "shard").applyInArrow(_shard_links(max_bits), "a long, b long")


def _rooted(marked: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """(print, first, root): each distinct fingerprint's least `first`, and its group's root."""
    distinct = stored(marked.groupBy("print").agg(F.min(first).alias("first")), "distinct-fingerprints")
    roots = connected_components(linked_fingerprints(distinct.select("print"), max_bits))
    return distinct.join(roots, distinct["print"] == roots["node"], "left") \
        .select("print", "first", F.coalesce("root", "print").alias("root"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, print, component_id): the smallest document id reachable over links.

    Null texts and texts without words have fingerprint 0 and are linked like any other.
    Rows repeated under one id give one result row each. An empty table gives an empty
    result."""
    marked = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    rooted = _rooted(marked, F.col("doc_id"), max_bits)
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = stored(rooted.join(least, "root").select("print", "component_id"), "fingerprint-classes")
    return marked.join(classes, "print").select("doc_id", "print", "component_id")


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their near-duplicates: the smallest id of each group stays.

    Of rows that share this id one stays; a document without an id stays if no other in its
    group has one."""
    rows = numbered(docs, "near-rows")
    texts = rows.select("row", F.col("doc")[id_col].cast("long").alias("doc_id"), F.col("doc")[text_col].alias("body"))
    marked = stored(_fingerprinted(texts, SHINGLE_WORDS), "fingerprints")
    best = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    kept = _rooted(marked, best, MAX_BITS).groupBy("root").agg(F.min("first").alias("first"))
    return chosen(rows, kept.select("first.row"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints and near-duplicate groups of the whole document table."""
    groups = near_duplicates(corpus_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
