"""URL filters: rules first, then a classifier that reads words out of host names.

Host names run words together. A unigram model of the words on the pages splits each name
into its most likely words (Viterbi). The words of host and path then go to a multinomial
naive Bayes classifier, which learns from the URLs that the rules decide. It doesn't see the
names and path words that the rules themselves test, or it would only repeat the rules.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import corpus_table, stored

# (host, path prefix, verdict): a rule also fits all subdomains of its host.
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]
LONGEST_WORD = 24
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _rule(rules, part) -> Column:
    """`part` of the longest rule that fits host and path, null if none does."""
    value = F.lit(None).cast("string")
    for host, path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        value = F.when(fits, part(host + path, verdict)).otherwise(value)
    return value


def word_counts(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """(word, n): how often each word of a to z stands in the pages' text."""
    text = F.lower(F.regexp_replace(F.coalesce(F.col(html_col), F.lit("")), r"<[^>]*>", " "))
    return (pages.select(F.explode(F.split(text, "[^a-z]+")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.length("word").between(1, LONGEST_WORD)))


def _best_words(name: str, costs: dict[str, float], unknown: float) -> list[str]:
    """The cheapest way to write `name` as words; unknown stretches cost more per letter."""
    best, back = [0.0], [0]
    for end in range(1, len(name) + 1):
        options = []
        for begin in range(max(0, end - LONGEST_WORD), end):
            word = name[begin:end]
            options.append((best[begin] + costs.get(word, unknown + math.log(26) * len(word)), begin))
        cost, begin = min(options)
        best.append(cost)
        back.append(begin)
    words, end = [], len(name)
    while end:
        words.append(name[back[end]:end])
        end = back[end]
    return words[::-1]


def segmented(names: DataFrame, counts: DataFrame) -> DataFrame:
    """(name, words) for distinct names of a to z.

    A name asks only for the words that it contains, so no list of all words is held."""
    total = counts.agg(F.sum("n")).first()[0] or 1
    longest = F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("begin") + 1)
    parts = (names.withColumn("begin", F.explode(F.sequence(F.lit(1), F.length("name"))))
             .withColumn("size", F.explode(F.sequence(F.lit(1), longest)))
             .select("name", F.expr("substring(name, begin, size)").alias("word")).distinct())
    known = parts.join(counts, "word").groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("known"))

    def run(batches):
        for batch in batches:
            found = [_best_words(name, {w: math.log(total / n) for w, n in known or ()}, math.log(total) + 1)
                     for name, known in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], ["name", "words"])

    return names.join(known, "name", "left").mapInArrow(run, "name string, words array<string>")


def judged_urls(pages: DataFrame, rules=RULES, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(page_id, host, path, rule, verdict, host_words) for every URL.

    Without a rule, the classifier decides. Repeated rows are judged alike, and an empty table
    gives an empty result. Each word has counts of its own, which stay in a
    table; all words that no ruled URL has count as seen zero times. If the rules give it only one class to learn from, that
    class is its answer, and `allow` if there is none. A null URL or one without ://
    has an empty host and path and is judged like any other."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    parts = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(html_col).alias("html"),
                         F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER).alias("host"),
                         F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1).alias("path"))
    ruled = stored(parts.drop("html").withColumn("row", F.monotonically_increasing_id()).withColumn("rule", _rule(rules, lambda rule, _: F.lit(rule)))
                   .withColumn("verdict", _rule(rules, lambda _, verdict: F.lit(verdict))), "urls")
    hosts = ruled.select("host").distinct()
    names = F.filter(F.split(F.lower("host"), "[^a-z]+"), lambda name: name != "")
    ruled_names, ruled_paths = ({word for rule in rules for word in re.findall(r"[^\W\d_]+", rule[part].lower())} for part in (0, 1))
    labels = hosts.select("host", F.posexplode(names).alias("place", "name"))
    words = segmented(labels.select("name").distinct(), stored(word_counts(parts, "html"), "page-words"))
    in_order = lambda found: F.flatten(F.transform(F.sort_array(F.collect_list(found)), lambda x: x["words"]))
    placed = F.struct("place", "words")
    host_words = stored(labels.join(words, "name").groupBy("host").agg(
        in_order(placed).alias("host_words"), in_order(F.when(~F.col("name").isin(ruled_names), placed)).alias("own_words")), "host-words")
    path_words = F.filter(F.split(F.regexp_replace(F.lower("path"), "[0-9]+", "0"), r"[^\p{L}0]+"),
                          lambda word: (word != "") & ~word.isin(ruled_paths))
    tokens = F.concat(F.transform(F.coalesce("own_words", F.expr("cast(array() as array<string>)")), lambda w: F.concat(F.lit("host "), w)),
                      F.transform(path_words, lambda w: F.concat(F.lit("path "), w)))
    features = ruled.join(host_words, "host", "left").withColumn("tokens", tokens)
    allowed = F.sum((F.col("verdict") == "allow").cast("long")).alias("allow")
    blocked = F.sum((F.col("verdict") == "block").cast("long")).alias("block")
    learned = features.filter("verdict is not null")
    seen = stored(learned.select(F.explode("tokens").alias("token"), "verdict").groupBy("token").agg(allowed, blocked), "url-words")
    kinds, *totals = seen.agg(F.count(F.lit(1)), *(F.coalesce(F.sum(c), F.lit(0)) for c in ("allow", "block"))).first()
    pages_of = [n or 0 for n in learned.agg(allowed, blocked).first()]
    if all(pages_of):
        allow, block = (F.log((F.coalesce(c, F.lit(0)) + 1) / F.lit(float(total + kinds + 1))) for c, total in zip(("allow", "block"), totals))
        scores = features.filter("verdict is null").select("row", F.explode("tokens").alias("token")).join(seen, "token", "left") \
            .groupBy("row").agg(F.sum(block - allow).alias("score"))
        # Rounded, so that the order of the sum can't decide a tie.
        score = F.round(F.coalesce("score", F.lit(0.0)) + math.log(pages_of[1] / pages_of[0]), 9)
        features, guess = features.join(scores, "row", "left"), F.when(score > 0, "block").otherwise("allow")
    else:
        guess = F.lit("block" if pages_of[1] else "allow")
    return features.select("page_id", "host", "path", "rule", F.coalesce("verdict", guess).alias("verdict"), "host_words")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be fetched."""
    return judged_urls(corpus_table(spark, folder, "pages"))
