"""Aligning the tokens of two vocabularies over the same text.

Both tokenizers cut a text's bytes into tokens. Where tokens of both end together, the text
falls into groups, and the two tokens that end there are linked. How often the corpus links
two tokens tells which tokens stand for each other.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import sys
import types
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import corpus_table, stored

# How byte-level vocabularies of this family cut text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
AT_ONCE = 300_000  # characters aligned together
LONG_SPACE = re.compile(r"\s{5000}")  # more than the fast encoder's pattern matching can take


def gallop(values: np.ndarray, among: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each value, the first place in the rising list `among` that isn't below it.

    All values gallop at once, each from a guess in `places`: steps double until they have
    passed it on either side, and halving what lies between finds the place."""
    low, high = places.copy(), places.copy()
    step, far = 1, np.flatnonzero((low > 0) & (among[low - 1] >= values))
    while len(far):
        low[far] = np.maximum(low[far] - step, 0)
        step, far = 2 * step, far[(low[far] > 0) & (among[low[far] - 1] >= values[far])]
    last = len(among) - 1
    step, far = 1, np.flatnonzero((high <= last) & (among[np.minimum(high, last)] < values))
    while len(far):
        high[far] = np.minimum(high[far] + step, last + 1)
        step, far = 2 * step, far[(high[far] <= last) & (among[np.minimum(high[far], last)] < values[far])]
    far = np.flatnonzero(low < high)
    while len(far):
        middle = (low[far] + high[far]) // 2
        below = among[middle] < values[far]
        low[far[below]], high[far[~below]] = middle[below] + 1, middle[~below]
        far = far[low[far] < high[far]]
    return low


def common_ends(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the values that two rising lists share, in each of them.

    The shorter list searches the longer one. Both consist of stretches of the given sizes, one
    per document; a value is first looked for as far into its stretch as it lies in its own."""
    if len(a) > len(b):
        return common_ends(b, a, b_sizes, a_sizes)[::-1]
    starts = [np.repeat(np.cumsum(sizes) - sizes, a_sizes) for sizes in (a_sizes, b_sizes)]
    guess = starts[1] + (np.arange(len(a)) - starts[0]) * np.repeat(b_sizes, a_sizes) // np.repeat(a_sizes, a_sizes)
    found = gallop(a, b, guess)
    shared = np.flatnonzero(b[np.minimum(found, len(b) - 1)] == a) if len(b) else np.zeros(0, np.int64)
    return shared, found[shared]


def byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable Latin-1
    letters for themselves, and those from U+0100 on for the other bytes in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TwoTokenizers:
    """A byte-level BPE (A) and a sentencepiece model (B) with the bytes of their tokens."""

    def __init__(self, bpe_json: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer
        tokenizer, byte = json.loads(bpe_json), byte_of_letter()
        special = {token["content"] for token in tokenizer["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, name)): i for name, i in tokenizer["model"]["vocab"].items() if name not in special}
        self.slow = Tokenizer.from_str(bpe_json)
        self.slow.encode_special_tokens = True
        self.fast = Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b_bytes = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(map(self.pieces.id_to_piece, range(self.pieces.get_piece_size())))]
        if len(self.a_bytes) * len(self.b_bytes) > 2**32:
            raise ValueError("the vocabularies are too large for 32-bit pairs")
        self.a_lengths, self.b_lengths = (np.array(list(map(len, tokens))) for tokens in (self.a_bytes, self.b_bytes))
        most = max(len(self.a_bytes), len(self.b_bytes))
        self.written = [str(i).encode() + mark for i in range(most) for mark in (b",", b"|", b";")]

    def encoded(self, text: str | None) -> tuple[list[int], list[int]]:
        """Both tokens' ids for a text behind a space, or none if a tokenizer changes its bytes."""
        if text:
            if len(text) >= 5000 and LONG_SPACE.search(text):
                a = self.slow.encode(" " + text, add_special_tokens=False).ids
            else:
                a = self.fast.encode_ordinary(" " + text)
            b = self.pieces.encode(text)
            if b"".join(map(self.a_bytes.__getitem__, a)) == b" " + text.encode() == b"".join(map(self.b_bytes.__getitem__, b)):
                return a, b
        return [], []

    def align(self, texts: list[str | None]) -> list[tuple[int, int, bytes, bytes]]:
        """(tokens of A, tokens of B, groups, links) of each text."""
        tokens = list(map(self.encoded, texts))
        a_sizes, b_sizes = (np.array([len(x[side]) for x in tokens], np.int64) for side in (0, 1))
        a, b = (np.concatenate([np.array(x[side], np.int64) for x in tokens]) for side in (0, 1))
        a_last, b_last = common_ends(np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b]), a_sizes, b_sizes)
        links = (a[a_last] * len(self.b_bytes) + b[b_last]).astype("<u4")
        # Groups are written as all tokens in order, each with the mark behind it.
        a_marks, b_marks = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_marks[a_last], b_marks[b_last] = 1, 1
        order = np.argsort(np.concatenate([2 * (np.cumsum(a_marks) - a_marks), 2 * (np.cumsum(b_marks) - b_marks) + 1]), kind="stable")
        written = np.concatenate([3 * a + a_marks, 3 * b + 2 * b_marks])[order].tolist()
        ends = np.cumsum(a_sizes + b_sizes)
        link_ends = np.searchsorted(a_last, np.cumsum(a_sizes))
        out, start, first = [], 0, 0
        for n_a, n_b, end, last in zip(a_sizes.tolist(), b_sizes.tolist(), ends.tolist(), link_ends.tolist()):
            out.append((n_a, n_b, b"".join(map(self.written.__getitem__, written[start:end]))[:-1], links[first:last].tobytes()))
            start, first = end, last
        return out


def _align(bpe_json: str, piece_model: bytes, keep_groups: bool):
    name = f"two_tokenizers_{zlib.crc32(piece_model, zlib.crc32(bpe_json.encode()))}"

    def run(batches):
        # A worker process runs many tasks: its tokenizers stay in a module of their own.
        home = sys.modules.setdefault(name, types.ModuleType(name))
        if not hasattr(home, "both"):
            home.both = TwoTokenizers(bpe_json, piece_model)
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.binary())
        names = ["doc_id", "n_a", "n_b", "n_links", "groups_sha256", "groups", "links"]

        def aligned_rows(docs, texts):
            rows = [(doc, n_a, n_b, len(links) // 4, hashlib.sha256(groups).hexdigest() if groups else "",
                     groups.decode() if keep_groups else None, pa.compress(links, "zstd", asbytes=True))
                    for doc, (n_a, n_b, groups, links) in zip(docs, home.both.align(texts))]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            docs, texts, size = [], [], 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                docs.append(doc)
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= AT_ONCE:
                    yield aligned_rows(docs, texts)
                    docs, texts, size = [], [], 0
            if docs:
                yield aligned_rows(docs, texts)
    return run


def _links(n_links: int, packed: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 4 * n_links, "zstd") if n_links else b"", "<u4")


def _pairs(batches):
    """How often each pair is linked in these documents."""
    for batch in batches:
        links = [_links(n, packed) for n, packed in zip(*(c.to_pylist() for c in batch.columns))]
        pairs, counts = np.unique(np.concatenate([np.zeros(0, "<u4"), *links]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(counts)], ["pair", "n"])


def aligned(docs: DataFrame, bpe_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text", keep_groups: bool = True) -> DataFrame:
    """One row per document with its token groups and links.

    `bpe_path` is the byte-level vocabulary A (a tokenizers file), `piece_path` the sentencepiece model B.
    `groups` lists the ids of each group, as in `a1,a2|b1;a3|b2,b3`. A group's last tokens are
    linked. A pair's count is how many links of the corpus hold it: `count_sum` adds them up over the
    document's links, and `n_best` are the links that no other token of A beats for the same token of B.

    Null and empty texts, and texts that a tokenizer doesn't give back byte for byte, have no
    tokens. Repeated rows count each time. An empty table gives an empty result."""
    with open(bpe_path, encoding="utf-8") as file:
        bpe_json = file.read()
    with open(piece_path, "rb") as file:
        piece_model = file.read()
    b_size = len(TwoTokenizers(bpe_json, piece_model).b_bytes)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("body"))
    rows = stored(texts.mapInArrow(_align(bpe_json, piece_model, keep_groups), "doc_id long, n_a long, n_b long, n_links long, "
                                   "groups_sha256 string, groups string, links binary"), "token-links")
    # Linked tokens end together, so the bytes of one end those of the other. A token has no more endings than
    # bytes: two vocabularies allow a few hundred thousand pairs, however large the corpus is.
    counted = rows.select("n_links", "links").mapInArrow(_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs, counts = (counted.sort_values("pair")[c].to_numpy(np.int64) for c in ("pair", "n"))
    highest = np.zeros(b_size, np.int64)
    np.maximum.at(highest, pairs % b_size, counts)
    is_best = counts == highest[pairs % b_size]

    def rate(batches):
        for batch in batches:
            at = [np.searchsorted(pairs, _links(n, packed)) for n, packed in zip(batch.column("n_links").to_pylist(), batch.column("links").to_pylist())]
            sums = [pa.array([int(of[places].sum()) for places in at], pa.int64()) for of in (is_best, counts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *sums], [*batch.schema.names[:-1], "n_best", "count_sum"])

    kept = ["doc_id", "n_a", "n_b", "n_links", "groups_sha256"] + ["groups"] * keep_groups
    schema = ", ".join(f"{c} {'string' if c.startswith('groups') else 'long'}" for c in [*kept, "n_best", "count_sum"])
    return rows.select(*kept, "links").mapInArrow(rate, schema).withColumn("n_groups", F.col("n_links"))


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """The document table's texts under the two general vocabularies in the folder that TOKENIZER_DIR names."""
    paths = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return aligned(corpus_table(spark, folder, "documents"), *paths, keep_groups=False).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
