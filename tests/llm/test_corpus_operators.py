"""Training-text operators against brute force, on small made-up documents."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerlake.llm import exact_dedup, language, line_dedup, mixing, packing, private, quality, scoring, simhash, urls
from ledgerlake.llm.tables import portions

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, lang string, source string, row string, name string, body string, draw int"


def made_up_texts():
    """Nonsense with copies, near copies, shared lines, repetition and a very long text."""
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdeé", k=pick.randint(1, 7))) for _ in range(300)]
    text = lambda n: " ".join(pick.choices(words, k=n))
    base, shared = text(400), "One line that several texts share."
    return [None, "", " \t\n", "Ab", "...", base, base.replace(" ", "\n", 9), base + " end", base, shared + "\n" + text(30),
            text(25) + "\n  " + shared.upper() + "\n" + text(5), "\n".join([shared] * 3), "one two three four five six seven eight nine " * 9,
            text(12_000), "Page 1\nPage 2\nPAGE 3 # <b>\n\n \nPage 1\n Page 1\n", "\n".join(f"line {i % 9000}" for i in range(10_000)), *(text(pick.randint(1, 90)) for _ in range(12))]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts(), 100))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "xx", None if i % 5 == 0 else f"s{i % 3}", "row", "name", "body", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    return packing.default_tokenizer()


def test_exact_copies_match_grouping_by_text(docs, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups["".join(WORD.findall(t or ""))].append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    # Small blocks give the long texts several levels of names.
    got = exact_dedup.exact_duplicates(docs, block_chars=300).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(want)


def test_near_copies_match_comparing_all_pairs(docs, texts):
    def fingerprint(t):
        words = WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)}))
        grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    prints = {i: fingerprint(t) for i, t in texts.items()}
    root = {i: i for i in prints}
    for _ in prints:
        root = {i: min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    got = {r.doc_id: (r.print % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], root[i]) for i in prints}


def test_rows_stay_or_go_by_themselves_whatever_their_ids(spark):
    pick = random.Random(4)
    text = lambda: " ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(60))
    a, b, c, d, e = (text() for _ in range(5))
    # Made up: a row delivered twice, an id with two texts, and documents without an id.
    rows = [(1, a), (1, a), (2, b), (2, a), (None, c), (None, c), (None, d), (3, d), (None, e)]
    table = spark.createDataFrame([(i, t, "xx", n) for n, (i, t) in enumerate(rows)], "doc_id long, text string, lang string, row int").repartition(3)
    want = Counter([(1, a), (2, b), (None, c), (3, d), (None, e)])
    for stage in (exact_dedup.without_exact_duplicates, simhash.one_of_each_group):
        kept = stage(table)
        assert kept.columns == table.columns and Counter((r.doc_id, r.text) for r in kept.collect()) == want
    assert Counter((r.doc_id, r.text) for r in language.in_known_language(table, min_score=0.0).collect()) == Counter(rows)


def test_shards_find_every_link(spark):
    random_prints = np.random.default_rng(3).integers(0, 2**63, 3000)
    crowd = [7 ^ (1 << a) ^ (1 << b) for a in range(40) for b in range(40)]  # all close to one another
    values = np.unique(np.concatenate([random_prints, random_prints[:500] ^ 0b1001000001, crowd]))
    links = simhash.linked_fingerprints(spark.createDataFrame([(int(v),) for v in values], "print long"), shard_size=500).collect()
    parent = {int(v): int(v) for v in values}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in links:
        assert find(a) is not None and a != b
        parent[max(find(a), find(b))] = min(find(a), find(b))
    for i, v in enumerate(values):
        for other in values[i + 1:][np.bitwise_count(values[i + 1:] ^ v) <= 3]:
            assert find(int(v)) == find(int(other))


def test_repeated_lines_stay_in_the_smallest_document_only(docs, texts):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    first = {}
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            first.setdefault(key(line), i)
    kept = {i: [x for x in (t or "").split("\n") if len(key(x)) < 10 or first[key(x)] == i] for i, t in texts.items()}
    got = {r.doc_id: (r.kept_text, r.n_dropped) for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == {i: ("\n".join(k), len((texts[i] or "").split("\n")) - len(k)) for i, k in kept.items()}


def test_repetition_counts_match_counting_windows(docs, texts):
    def repeated(words):
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        return len({i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)})
    def repeated_lines(text):
        lines = [line for line in text.split("\n") if WORD.search(line)]
        return len(lines) - len(set(lines))
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    got = {r.doc_id: r for r in quality.judged(docs, line_min_docs=1).collect()}
    assert {i: (r.n_words, r.word_chars, r.n_repeat_words, r.n_symbols, r.n_dup_lines) for i, r in got.items()} == \
        {i: (len(w), sum(map(len, w)), repeated(w), sum((texts[i] or "").count(c) for c in "#*$%&|<>"), repeated_lines(texts[i] or ""))
         for i, w in words.items()}
    assert not got[100].kept and got[105].kept


def test_footers_leave_the_text(spark):
    body = lambda i: " ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + k)}" for k in range(25))
    # Made up: one footer in 8 % of a source's texts, one line in 4 %.
    line = lambda i: "\n\n Read on, page %d" % i if i < 16 else "\nA common line" if i < 24 else "\n"
    rows = [(i, body(i) + line(i), None) for i in range(200)] + [(200, None, None), (201, body(0) + "\nread on, page 7", "other")]
    got = {r.doc_id: r for r in quality.judged(spark.createDataFrame(rows, "doc_id long, text string, source string"), line_min_docs=5).collect()}
    assert {i: r.kept_text for i, r in got.items()} == {i: body(i) + "\n" if i < 16 else t for i, t, _ in rows}
    assert [(got[i].n_boilerplate_lines, got[i].n_words_left, got[i].kept) for i in (0, 16, 30)] == [(1, 25, True), (0, 28, True), (0, 25, True)]


def test_mix_reaches_its_targets(docs):
    rows = mixing.mixed(docs, shard_words=500, block_words=4).collect()
    by_source = defaultdict(list)
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        by_source[r.source].append(r)
    total = sum(r.size for r in rows)
    assert sum(group[0].target for group in by_source.values()) == pytest.approx(1.5 * total)
    for group in by_source.values():
        assert sum(r.taken for r in group) == pytest.approx(group[0].target, abs=40)
    mix = mixing.mix_documents(docs, shard_words=500, block_words=4)
    assert mix.columns == docs.columns
    assert mix.select(F.sum(F.regexp_count("text", F.lit(WORD.pattern)))).first()[0] == sum(r.taken for r in rows)


def test_workers_unpack_few_documents_at_a_time():
    batch = pa.RecordBatch.from_pydict({"doc_id": range(1200)})
    parts = list(portions([batch, batch.slice(0, 0), batch.slice(0, 3)]))
    assert [len(p) for p in parts] == [500, 500, 200, 3]
    assert [i for p in parts for i in p.column(0).to_pylist()] == [*range(1200), 0, 1, 2]


def test_packed_tokens_give_the_documents_back(docs, texts, tokenizer):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer)
    pieces, places = defaultdict(bytes), defaultdict(list)
    for r in sorted(packing.packed(docs, tokenizer, capacity=128).collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.start * 4 == len(pieces[r.doc_id])
        pieces[r.doc_id] += r.tokens
        places[r.sequence_id].append((r.offset, r.length))
    assert {i: np.frombuffer(t, "<u4").tolist() for i, t in pieces.items()} == \
        {i: plain.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts.items()}
    for spans in places.values():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert [o for o, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 128


def test_plans_place_each_document_once_and_waste_little():
    pick = random.Random(1)
    for capacity in (10, 64):
        counts = Counter(pick.randint(1, capacity) for _ in range(500))
        plan = packing.make_plan(counts, capacity)
        assert plan.ranks == counts
        assert plan.sequences <= 1.06 * sum(n * c for n, c in counts.items()) / capacity + 1
    assert packing.make_plan({6: 1, 5: 2, 4: 1, 3: 1, 7: 1}, 10).sequences == 3  # 6+4, 7+3, 5+5


def test_languages_of_unseen_texts(spark):
    pick = random.Random(2)
    parts = {"aa": ["ka", "ti", "mo", "ru"], "bb": ["ke", "to", "ma", "ri"]}
    text = lambda lang, n: " ".join("".join(pick.choices(parts[lang], k=3)) for _ in range(n))
    rows = [(i, text(lang, 40), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    parser = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    unseen = [text(lang, 12) for lang in ["aa", "bb"] * 20]
    names, scores = parser.predict([*unseen, None, "", "123 %"])
    assert names == ["aa", "bb"] * 20 + ["und"] * 3 and scores.min() == 0 and scores.max() <= 1


def test_pseudonyms_keep_formats_and_links():
    names = private.Pseudonyms(b"key")
    assert sorted(names.permute(i, 1000, "t") for i in range(1000)) == list(range(1000))
    # Made-up personal data.
    text = "ann@mail.example.com 4111111111111111 +1 (212) 555-0147 212-555-0147 10.0.0.1 2024-02-29 078-05-1120 999.1.1.1"
    out, found = private.replace_private(text, names)
    assert out == private.replace_private(text, names)[0] and found == Counter(email=1, card=1, phone=2, ip=1, date=1, ssn=1)
    assert all(a != b for a, b in zip(text.split()[:2], out.split()[:2])) and out.endswith(" 999.1.1.1")
    card = out.split()[1]
    assert private._luhn(card[:-1]) == int(card[-1])
    assert re.sub(r"\D", "", out.split(" +1 ")[1][:14]) == out.split()[5].replace("-", "")


def test_only_numbers_with_a_right_check_digit_are_cards():
    names = private.Pseudonyms(b"key")
    # Made-up numbers: a mistyped card, a timestamp, an order number.
    text = "4111111111111112 4111-1111-1111-1112 1722345678901 order 1234567890123456789"
    assert private.replace_private(text, names) == (text, Counter())
    out, found = private.replace_private("1234 4111 1111 1111 1111", names)
    assert found == Counter(card=1) and out.startswith("1234 ") and "4111 1111 1111 1111" not in out


def test_long_values_are_replaced_block_by_block():
    names = private.Pseudonyms(b"key")
    key, host = "sk-" + "aB3" * 100_000, "h" * 100_000  # made up
    out, found = private.replace_private(f"{key} me@{host}.com", names)
    assert found == Counter(secret=1, email=1) and len(out) == len(key) + len(host) + 8
    new = out.split()[0]
    assert new[:3] == "sk-" and new[3:67] != new[67:131] and all(a.isdigit() == b.isdigit() for a, b in zip(key, new))


def test_keys_without_digits_are_replaced(spark):
    # Made-up keys.
    keys = ["AKIA" + "QWERTYUIOPASDFGH", "ghp_" + "abcdefghijklmnopqr" * 2, "sk-" + "abcdefghijklmnopqrstuvwx"]
    lines = [*keys, "the key is " + keys[0] + " for now", "plain words"]
    rows = private.pseudonymised(spark.createDataFrame([(1, "\n".join(lines)), *enumerate(lines, 2)], "doc_id long, text string"), "k").collect()
    got = {r.doc_id: (r.text, r.n_secret) for r in rows}
    assert [got[i][1] for i in range(1, 7)] == [4, 1, 1, 1, 1, 0] and got[6][0] == "plain words"
    assert not any(key in text for text, _ in got.values() for key in keys)


def test_dates_keep_the_order_of_day_and_month():
    names = private.Pseudonyms(b"key")
    iso = private.replace_private("2024-12-31", names)[0]
    year, month, day = iso.split("-")
    # The last one is no date in either order.
    out, found = private.replace_private("12/31/2024 31.12.2024 31/31/2024", names)
    assert out == f"{month}/{day}/{year} {day}.{month}.{year} 31/31/2024" and found == Counter(date=2)


def test_url_rules_and_host_words(spark):
    html = "<p>cheap pills free free bets news</p>" * 20
    pages = [(1, "https://www.Example.com/en/1?x=://", html), (2, "http://cheappills.example.com/en/2", html), (3, "http://a.net/es/", html),
             (4, None, None), (5, "no address", html), (6, "http://freenews.com/de/1#top", html), (7, "http://cheappills.org/en/9", html)]
    got = {r.page_id: r for r in urls.judged_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(1, 7)] == [
        ("www.example.com", "/en/1", "www.example.com/en/"), ("cheappills.example.com", "/en/2", "example.com/en/"), ("a.net", "/es/", "net/es/"),
        ("", "", None), ("", "", None), ("freenews.com", "/de/1", "com/")]
    assert got[2].host_words[:2] == ["cheap", "pills"] and got[7].verdict == "block" and got[1].verdict == "allow"


def test_url_classifier_is_right_without_rules(spark):
    # Made up: names of wanted and unwanted hosts; only the rules know .com from .net.
    wanted, unwanted = ["garden", "school", "museum", "recipe"], ["casino", "pills", "bets", "loans"]
    names = [(a + b, verdict) for words, verdict in ((wanted, "allow"), (unwanted, "block")) for a in words for b in words]
    html = "<p>" + " ".join(wanted + unwanted) + "</p>"
    ends = {"allow": "com", "block": "net"}
    rows = [(i, f"http://{name}.{ends[verdict] if i % 4 else 'org' if i % 8 else ends['block']}/a/{i}", html) for i, (name, verdict) in enumerate(names)]
    got = {r.page_id: r for r in urls.judged_urls(spark.createDataFrame(rows, "page_id long, url string, html string"),
                                                  rules=[("com", "/", "allow"), ("net", "/a/1", "block"), ("net", "/a/2", "block"), ("net", "/a/3", "block")]).collect()}
    judged = {i: (got[i].verdict, verdict) for i, (_, verdict) in enumerate(names) if got[i].rule is None}
    assert len(judged) >= 5 and all(found == want for found, want in judged.values())
    assert any(got[i].host.endswith(".net") and found == "allow" for i, (found, _) in judged.items())


def test_url_words_have_counts_of_their_own(spark):
    rules = [("a.org", "/", "allow"), ("b.org", "/", "block")]
    # The last two words are new, and one shares 16 bits of its hash with "spam".
    urls_of = ["http://a.org/good"] * 3 + ["http://b.org/spam"] * 3 + ["http://c.org/spam", "http://c.org/hzkf", "http://c.org/unseen"]
    pages = spark.createDataFrame([(i, url, "") for i, url in enumerate(urls_of)], "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in urls.judged_urls(pages, rules).collect()}
    assert [got[i] for i in range(9)] == ["allow"] * 3 + ["block"] * 4 + ["allow"] * 2


def test_scores_match_word_counts(docs, texts):
    tokens = {i: (t or "").encode().lower().split() + [b""] for i, t in texts.items()}
    counts = Counter(w for i, words in tokens.items() if i % 4 for w in words)
    total, kinds = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in scoring.scored(docs, F.col("doc_id") % 4 == 0, block_tokens=3000).collect()}
    assert set(got) == set(texts)
    for i, words in tokens.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert got[i].base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (total + kinds + 1)) for w in words))


def test_mix_takes_repeated_rows_one_by_one(spark):
    # Made-up texts; each row is delivered four times, and the columns' names clash with the mix's own.
    rows = [(i if i % 5 else None, f"w{i} " * (i % 9 + 1) if i % 7 else None, f"s{i % 2}", i, i, "x") for i in range(40)] * 4
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, mix int, taken int, row string")
    planned = mixing.mixed(table, block_words=4).agg(F.sum("taken")).first()[0]
    mix = mixing.mix_documents(table, block_words=4)
    assert mix.columns == table.columns
    assert mix.select(F.sum(F.regexp_count("text", F.lit(WORD.pattern)))).first()[0] == planned > 0


def plain_pair_model(trained, sweeps):
    """P(word | word before) by dictionaries; None stands for all unseen words."""
    key = lambda w: np.uint64(xxhash.xxh64_intdigest(w))
    stir = lambda x: scoring._stirred(np.array([x], np.uint64))
    seat = lambda n, new, discount, k, sweep: scoring.seated(np.array([n]), np.array([new]), discount, np.array(k, np.uint64).reshape(1), sweep)[0]
    d1, s1, d2, s2 = scoring.WORD_DISCOUNT, scoring.WORD_STRENGTH, scoring.PAIR_DISCOUNT, scoring.PAIR_STRENGTH
    seen = Counter(w for words in trained for w in words)
    pairs = Counter(p for words in trained for p in zip([b"", *words], words))
    tables, word_tables, states = dict.fromkeys(pairs, 1), dict.fromkeys(seen, 1), []
    for sweep in range(sweeps + 1):
        if sweep:
            opened, single = states[-1][1:]
            tables = {(u, w): seat(n, (s2 + d2 * opened[u]) * single[w], d2, stir(stir(key(u)) + key(w)), sweep) for (u, w), n in pairs.items()}
        opened, guests = Counter(), Counter()
        for (u, w), t in tables.items():
            opened[u] += t
            guests[w] += t
        if sweep:
            new = (s1 + d1 * sum(word_tables.values())) / (len(seen) + 1)
            word_tables = {w: seat(int(guests[w]), new, d1, key(w), sweep) for w in seen}
        base = (s1 + d1 * sum(word_tables.values())) / (len(seen) + 1)
        single = {w: (guests[w] - d1 * word_tables.get(w, 0) + base) / (s1 + sum(guests.values())) for w in [*seen, None]}
        states.append((tables, opened, single))

    def chance(u, w):
        return np.mean([(pairs[u, w] - d2 * t.get((u, w), 0) + (s2 + d2 * o[u]) * one.get(w, one[None])) / (s2 + seen[u]) for t, o, one in states[1:]])
    return chance, seen


def test_scores_match_a_plain_model_of_word_pairs(docs, texts):
    tokens = {i: (t or "").encode().lower().split() + [b""] for i, t in texts.items()}
    chance, seen = plain_pair_model([words for i, words in tokens.items() if i % 4], 2)
    for context in (b"", b"one", b"never seen", max(seen, key=seen.get)):
        assert sum(chance(context, w) for w in [*seen, None]) == pytest.approx(1)
    # Small blocks and parts, so that words and pairs meet again in other blocks.
    got = scoring.scored(docs, F.col("doc_id") % 4 == 0, block_tokens=3000, part_keys=500)
    for r in got.collect():
        words = tokens[r.doc_id]
        assert r.score == pytest.approx(sum(np.log10(chance(u, w)) for u, w in zip([b"", *words], words)))


def test_word_order_and_repeated_rows_change_scores(spark):
    line = "the small cat sat on a warm mat and slept until noon"
    mixed_up = " ".join(sorted(line.split()))
    rows = [(1, line), (1, line), (None, line), (2, mixed_up), (3, None)]
    held = F.coalesce(F.col("doc_id") == 2, F.lit(False))
    got = scoring.scored(spark.createDataFrame(rows, "doc_id long, text string"), held).collect()
    assert sorted((r.doc_id or 0) for r in got) == [0, 1, 1, 2, 3]
    scores = {r.doc_id: r.score for r in got}
    assert scores[1] == scores[None] > scores[2] + 3 and got[0].train_tokens == 3 * 13 + 1


def test_empty_tables_give_empty_results(docs, tokenizer):
    none = docs.limit(0)
    parser = language.fit(none)
    for result in (exact_dedup.exact_duplicates(none), simhash.near_duplicates(none), line_dedup.without_repeated_lines(none), quality.judged(none),
                   mixing.mixed(none), packing.packed(none, tokenizer), language.predicted(none, parser), private.pseudonymised(none, "k"),
                   scoring.scored(none, F.lit(False)), urls.judged_urls(none, url_col="text", id_col="doc_id", html_col="body")):
        assert result.count() == 0


@pytest.mark.parametrize("signs", ["abcdefgh ", "".join(map(chr, range(0x4E00, 0x5A00)))])
def test_phrases_are_the_longest_known_ones(signs):
    pick = random.Random(3)
    # Made up: two languages that share their signs, and texts with a sign that neither has.
    samples = {name: "".join(pick.choices(signs, k=3000)) for name in ("one", "two")}
    texts = ["", "?", *(samples["one"][i:i + 40] + "?" + "".join(pick.choices(signs, k=30)) for i in range(0, 200, 20)), samples["two"][:1500]]
    parser = language.CrossParser(samples)

    def phrases(text, known):
        count, phrase = 1, ""
        for i, char in enumerate(text):
            if i % 1024 == 0:  # a phrase ends with its run
                count, phrase = count + (i > 0), ""
            if phrase + char in known:
                phrase += char
            else:
                count, phrase = count + 1, char if char in known else ""
        return count if text else 0

    bits = [[phrases(t, samples[name]) * math.log2(3002) / max(len(t), 1) for name in ("one", "two")] for t in texts]
    assert parser.entropies(texts) == pytest.approx(np.array(bits))
    assert sum(part.size for arcs in parser.arcs for part in arcs) < 12 * 6000 + 20 * len(signs)
