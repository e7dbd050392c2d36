"""Fingerprints against hashing every word run in Python, on made-up texts."""

import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import fingerprints


def test_fingerprints_hold_all_low_hashes(spark):
    pick = random.Random(3)
    text = lambda n: " ".join("".join(pick.choices("abcdeÉ", k=4)) for _ in range(n))
    long = text(4000)
    texts = [None, "", " \n\t", "One", "one", "one two three four five", text(30), text(7) * 50, long, long.replace(" ", "\n ").upper().replace("É", "É"),
             " ".join(long.split()[1000:1400]), text(4000)]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, hashes string").repartition(3)
    got = {r.doc_id: r.fingerprint for r in fingerprints.fingerprinted(rows).collect()}
    shingles = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
                for i, w in ((i, re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))) for i, t in enumerate(texts))}
    runs = spark.createDataFrame([(i, list(s)) for i, group in shingles.items() for s in group], "i long, s array<string>")
    hashed = F.when(F.size("s") == 5, F.xxhash64(*[F.xxhash64(F.get("s", F.lit(k))) for k in range(5)])).otherwise(F.xxhash64(F.transform("s", lambda w: F.xxhash64(w))))
    every = {i: set() for i in shingles}
    for r in runs.select("i", hashed.alias("h")).collect():
        every[r.i].add(r.h)
    assert got == {i: sorted(h for h in hashes if 0 <= h < 2**61) or sorted(hashes)[:1] for i, hashes in every.items()}
    assert got[3] == got[4] and got[8] == got[9] and len(got[8]) == pytest.approx(4000 / 8, rel=0.2)


def test_containment_finds_a_part_and_merging_gives_the_whole(spark):
    pick = random.Random(4)
    words = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(9000)]
    join = lambda a, b: " ".join(words[a:b])
    row = spark.createDataFrame([(join(0, 6000), join(2000, 2800), join(2400, 3200), join(6000, 9000), join(0, 9000), "", "Hi")], list("abcdefg"))
    for c in "abcdefg":
        row = fingerprints.with_hashes(row, c, c.upper())
    near = lambda a, b: fingerprints.containment(F.col(a), F.col(b))
    whole = fingerprints.merged(F.col("A"), F.col("D"))
    got = row.select(near("A", "B"), near("B", "C"), near("A", "D"), near("F", "F"), near("F", "G"), near("G", "G"),
                     F.size(F.array_except("E", whole)), F.size(F.array_except(whole, "E")), fingerprints.written(F.col("B"))).first()
    assert got[0] == 1 and got[1] == pytest.approx(0.5, abs=0.15) and got[2:6] == (0, 1, 0, 1) and got[6] <= 4 and got[7] == 0
    assert re.fullmatch("([0-9a-f]{16})+", got[8])
