"""Token alignment against comparing all token ends, on made-up texts."""

import os
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from ledgerlake.llm import token_links

TEXTS = ["Hello there, Señor!", "a  b   c\n\n  d \t x\n", " ", "\n", "don't we'll 've", "日本語 テキスト　x", "<|endoftext|> <s> a</s>", "x\r\n y\r z",
         "a lower-one ▁ mark", "", None, "\x1c b  \x1d\n c é ﬁ ①", "Hello there, Hello there", "word " * 3000, " " * 20_000 + "end", "ab" * 30_000]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(a, b, text):
    """Groups by walking over both tokenizers' bytes, if they are the text's."""
    letters = token_links.byte_of_letter()
    a_ids, b_ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
    a_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return 0, 0, "", []
    a_ends, b_ends = ({end: i + 1 for i, end in enumerate(accumulate(map(len, x)))} for x in (a_bytes, b_bytes))
    cuts = [(0, 0), *((a_ends[end], b_ends[end]) for end in a_ends if end in b_ends)]
    groups = [(a_ids[i:i2], b_ids[j:j2]) for (i, j), (i2, j2) in zip(cuts, cuts[1:])]
    return len(a_ids), len(b_ids), ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups), [(x[-1], y[-1]) for x, y in groups]


def test_groups_and_links_match_comparing_all_ends(spark, paths):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    want = [plain(a, b, text) for text in TEXTS]
    counts = Counter(link for *_, links in want for link in links)
    best = {y: max(n for (_, other), n in counts.items() if other == y) for _, y in counts}
    rows = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, groups string, pair int").repartition(3)
    got = {r.doc_id: (r.n_a, r.n_b, r.groups, r.n_groups, r.n_links, r.n_best, r.count_sum) for r in token_links.aligned(rows, *paths).collect()}
    assert got == {i: (n_a, n_b, groups, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(map(counts.get, links)))
                   for i, (n_a, n_b, groups, links) in enumerate(want)}
    assert token_links.aligned(rows.limit(0), *paths).count() == 0


def test_galloping_finds_shared_values_from_any_guess():
    pick = np.random.default_rng(2)
    for size in (0, 1, 50, 3000):
        a, b = (np.unique(pick.integers(0, 4000, n)) for n in (size, 900))
        found = token_links.gallop(a, b, pick.integers(0, len(b), len(a)))
        assert np.array_equal(found, np.searchsorted(b, a))
        places = token_links.common_ends(a, b, np.array([len(a)]), np.array([len(b)]))
        assert np.array_equal(a[places[0]], np.intersect1d(a, b)) and np.array_equal(b[places[1]], np.intersect1d(a, b))
