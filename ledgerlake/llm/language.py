"""Language identification by cross-parsing entropy.

Each language has a suffix automaton over labelled text. A new text is cut, from left to
right, into the longest phrases that occur in that text; the language that needs the
fewest phrases, weighed by the length of its own text, is the most likely one. The automata's
arcs are packed into flat arrays, whose size follows the labelled text whatever its script, so
that many texts advance together, one character per step.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import corpus_table, portions

SAMPLE_DOCS = 400
SLICE_CHARS = 100
RUN_CHARS = 1024
UNKNOWN = "und"
MIN_SCORE = 0.3


def _suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """The arcs (code to state) of the automaton that reads every substring of `codes`."""
    moves, link, length, last = [{}], [-1], [0], 0
    for code in codes:
        new, at = len(moves), last
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        while at >= 0 and code not in moves[at]:
            moves[at][code] = new
            at = link[at]
        if at >= 0:
            old = moves[at][code]
            if length[old] != length[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[old]))
                link.append(link[old])
                length.append(length[at] + 1)
                while at >= 0 and moves[at].get(code) == old:
                    moves[at][code] = copy
                    at = link[at]
                link[old] = copy
                old = copy
            link[new] = old
        last = new
    return moves


def _packed_arcs(moves: list[dict[int, int]], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(base, owner, target): the arc of a state and a code lies at base[state] + code, if the
    state owns that cell.

    States with many arcs are placed first, into the first gaps that they fit; those with one arc
    fill what is left."""
    used = bytearray(4 * width)
    base = np.zeros(len(moves), np.intp)
    size = at = 0
    for state in sorted(range(len(moves)), key=lambda state: -len(moves[state])):
        codes = list(moves[state])
        if not codes:
            break
        if len(codes) != size:
            size, at = len(codes), width
        while (at := used.find(0, at)) + width >= len(used) or any(used[at - codes[0] + code] for code in codes):
            if at + width >= len(used):
                used.extend(bytes(len(used)))
            else:
                at += 1
        base[state] = at - codes[0]
        for code in codes:
            used[at - codes[0] + code] = 1
    cells = max(np.flatnonzero(np.frombuffer(used, np.uint8)), default=0) + width + 1
    owner, target = np.full(cells, -1), np.zeros(cells, np.intp)
    for state, found in enumerate(moves):
        at = base[state] + np.array(list(found), np.int64)
        owner[at], target[at] = state, list(found.values())
    return base, owner, target


class CrossParser:
    """Labelled text of each language, ready to parse new text."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        letters = sorted({c for text in samples.values() for c in _plain(text)})
        self.codes = np.zeros(0x110000, np.uint8 if len(letters) < 255 else np.uint16)
        self.codes[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.width = len(letters) + 1  # code 0: a character that no language has shown
        self.arcs, self.costs = [], []
        for language in self.languages:
            text = _plain(samples[language])
            moves = _suffix_automaton([int(self.codes[ord(c)]) for c in text])
            # A missing arc ends the phrase and begins the next one with this character.
            first = np.array([moves[0].get(code, 0) for code in range(self.width)], np.intp)
            self.arcs.append((*_packed_arcs(moves, self.width), first))
            self.costs.append(math.log2(len(text) + 2))

    def entropies(self, texts: list[str]) -> np.ndarray:
        """Bits per character of each text (row) under each language (column).

        Texts are read in runs of at most 1,024 characters, a phrase ends with its run."""
        plain = [_plain(t) for t in texts]
        sizes = np.array([len(t) for t in plain], np.int64)
        codes = self.codes[np.frombuffer("".join(plain).encode("utf-32-le", "surrogatepass"), np.uint32)]
        runs = -(-sizes // RUN_CHARS)
        doc = np.repeat(np.arange(len(texts)), runs)
        nth = np.arange(len(doc)) - np.repeat(np.cumsum(runs) - runs, runs)
        begin = np.repeat(np.cumsum(sizes) - sizes, runs) + nth * RUN_CHARS
        length = np.minimum(sizes[doc] - nth * RUN_CHARS, RUN_CHARS)
        order = np.argsort(-length, kind="stable")
        doc, begin, length = doc[order], begin[order], length[order]
        phrases = np.ones((len(self.languages), len(doc)), np.int32)
        state = np.zeros(phrases.shape, np.intp)
        active = np.searchsorted(-length, -np.arange(1, RUN_CHARS + 1), side="right")
        for step in range(int(length[0]) if len(length) else 0):
            n = active[step]
            code = codes[begin[:n] + step].astype(np.intp)
            for (base, owner, target, first), at, count in zip(self.arcs, state[:, :n], phrases[:, :n]):
                cell = base[at] + code
                ends = owner[cell] != at
                count += ends
                at[:] = np.where(ends, first[code], target[cell])
        totals = np.stack([np.bincount(doc, weights=p, minlength=len(texts)) for p in phrases], axis=1)
        return totals * np.array(self.costs) / np.maximum(sizes, 1)[:, None]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its share of the likelihood, taken per 20 characters."""
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if known and self.languages:
            bits = self.entropies([texts[i] for i in known])
            best = bits.argmin(axis=1)
            scores[known] = 1 / np.exp2(20 * (bits.min(axis=1, keepdims=True) - bits)).sum(axis=1)
            for i, k in zip(known, best):
                names[i] = self.languages[k]
        return names, scores


def _plain(text: str) -> str:
    return text.lower()


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        sample_docs: int = SAMPLE_DOCS, slice_chars: int = SLICE_CHARS) -> CrossParser:
    """Learn from a bounded sample: about `sample_docs` documents of each language, chosen
    by a hash of their id, and from each `slice_chars` characters at a hashed place.

    Rows without text or language are not used. One count of rows per language and the
    sample reach the driver."""
    rows = labelled.filter(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    draw = F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(1_000_000_000))
    counts = rows.groupBy(F.col(lang_col).alias("lang")).count().collect()
    limits = F.lit(0)
    for row in counts:
        limits = F.when(F.col(lang_col) == row["lang"], int(1e9 * min(1.0, sample_docs / row["count"]))).otherwise(limits)
    place = F.pmod(F.xxhash64(id_col, F.lit("place")), F.greatest(F.length(text_col) - slice_chars, F.lit(1))).cast("int")
    chosen = rows.filter(draw < limits).select(F.col(lang_col).alias("lang"), draw.alias("draw"),
                                               F.substring(F.col(text_col), place + 1, F.lit(slice_chars)).alias("slice"))
    samples: dict[str, list[str]] = {}
    for row in sorted(chosen.collect()):
        samples.setdefault(row["lang"], []).append(row["slice"])
    return CrossParser({lang: " ".join(slices) for lang, slices in samples.items()})


def _predicted_texts(parser: CrossParser, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Languages and scores, about two million characters at a time."""
    names, scores, begin, chars = [], [], 0, 0
    for end, text in enumerate(texts, 1):
        chars += len(text or "")
        if chars > 2_000_000 or end == len(texts):
            some, their = parser.predict(texts[begin:end])
            names += some
            scores.append(their)
            begin, chars = end, 0
    return names, np.concatenate(scores or [np.zeros(0)])


def predicted(docs: DataFrame, parser: CrossParser, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) for every whole text.

    Texts that are null or have no letter are `und` with score 0; so is every text if
    nothing was learned. Repeated rows give repeated results."""
    def run(batches):
        for batch in portions(batches):
            names, scores = _predicted_texts(parser, batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("body")) \
        .mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out(id_col: str = "doc_id", folds: int = 5, fold: int = 0) -> Column:
    """Whether a document belongs to the fold that training leaves out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def in_known_language(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                      min_score: float = MIN_SCORE) -> DataFrame:
    """Documents whose language is recognised: not `und`, and scored `min_score` or more.

    Each row is judged by its own text, so ids may repeat or be null."""
    parser = fit(docs.filter(~held_out(id_col)), id_col, text_col, lang_col)
    text_at = docs.columns.index(text_col)

    def known(batches):
        for batch in portions(batches):
            names, scores = _predicted_texts(parser, batch.column(text_at).to_pylist())
            yield batch.filter(pa.array((np.array(names, object) != UNKNOWN) & (scores >= min_score), pa.bool_()))

    return docs.mapInArrow(known, docs.schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = corpus_table(spark, folder, "documents")
    result = predicted(docs, fit(docs.filter(~held_out())))
    return result.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
