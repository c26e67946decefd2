"""Corpus operators against brute-force versions on small texts made up for
the tests, odd rows included."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skyledger.llm import automaton, fingerprints, language, lines, rules, sampling, suffixes, tiling, token_counts, urls
from skyledger.llm.pieces import load_vocabulary

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RANDOM = np.random.default_rng(3)
VOCABULARY = [f"w{i}" for i in range(60)] + ["für", "naïve", "▁", "語"]


def prose(n):
    return " ".join(RANDOM.choice(VOCABULARY, n))


def texts():
    shared, line = prose(50), prose(12)
    found = [prose(int(n)) for n in RANDOM.integers(5, 150, 30)]
    found += [f"{prose(20)} {shared} {prose(9)}" for _ in range(6)] + [found[0], found[0], None, "", "  \n ", "a " * 300, "x" * 3000]
    return found + [f"{prose(8)}\n{line}\n{prose(6)}\n\n{line} {w}" for w in VOCABULARY[:8]]


TEXTS = texts()


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, f"extra {i}") for i, t in enumerate(TEXTS)], "doc_id long, text string, gram string").repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.where("false")


def by_id(rows):
    return {r.doc_id: r for r in rows.collect()}


def test_repeated_passages(documents, nothing):
    words = {i: WORD.findall(t or "") for i, t in enumerate(TEXTS)}
    times = Counter(tuple(w[j : j + 35]) for w in words.values() for j in range(len(w) - 34))
    found = by_id(automaton.remove_repeated_passages(documents))
    for i, w in words.items():
        gone = {k for j in range(len(w) - 34) if times[tuple(w[j : j + 35])] > 1 for k in range(j, j + 35)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (found[i].n_words, found[i].n_removed, found[i].kept) == (len(w), len(gone), kept)
        assert found[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert automaton.remove_repeated_passages(nothing).count() == 0


def test_repeated_bytes(documents, nothing):
    seen, found = set(), by_id(suffixes.remove_repeated_bytes(documents))
    for i, text in enumerate(TEXTS):
        data, gone = (text or "").encode(), set()
        for j in range(len(data) - 99):
            if data[j : j + 100] in seen:
                gone.update(range(j, j + 100))
            seen.add(data[j : j + 100])
        assert bytes(found[i].kept) == bytes(b for k, b in enumerate(data) if k not in gone)
        assert (found[i].n_removed, found[i].n_spans) == (len(gone), sum(k - 1 not in gone for k in gone))
    assert suffixes.remove_repeated_bytes(nothing).count() == 0


def test_bucket_order():
    data = np.frombuffer(b"abracadabra" * 9 + b"x" * 40 + b"abracadabrac" * 3, np.uint8)
    for size in (3, 8, 13, 30):
        buckets = suffixes.refined_buckets(data, size)[: len(data) - size + 1]
        runs = [data[i : i + size].tobytes() for i in range(len(buckets))]
        assert len(set(zip(buckets.tolist(), runs))) == len(set(buckets.tolist())) == len(set(runs))


def test_repeats_among_odd_rows(spark):
    """Equal rows are one document; other rows of one doc_id, or of none, are not."""
    words = [f"v{i}" for i in range(400)]
    passage = " ".join(words[:60])
    rows = [
        (1, f"{passage} one"), (1, f"{passage} one"), (2, f"two {passage}"),
        (3, " ".join(words[100:160])), (3, " ".join(words[100:150])),
        (None, " ".join(words[200:260])), (None, " ".join(words[200:250])), (None, None), (4, " ".join(words[200:245])),
        (5, " ".join(words[300:360])), (5, " ".join(words[300:360])),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("places", F.lit(1)).withColumn("version", F.lit("b"))
    found = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in automaton.remove_repeated_passages(documents).collect())
    assert found == [(0, 0, 0), (0, 50, 50), (0, 60, 50), (1, 61, 60), (1, 61, 60), (2, 61, 60), (3, 50, 50), (3, 60, 50), (4, 45, 45), (5, 60, 0), (5, 60, 0)]
    found = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in suffixes.remove_repeated_bytes(documents).collect())
    size = {key: len(" ".join(words[a:b])) for key, a, b in [("first", 0, 60), ("long", 100, 160), ("short", 100, 150), ("part", 200, 245)]}
    assert [r for r in found if r[0] in (1, 5)] == [(1, size["first"] + 4, 0)] * 2 + [(5, size["long"], 0)] * 2
    assert [r for r in found if r[0] == 2] == [(2, size["first"] + 4, size["first"])]
    assert sum(r[2] for r in found if r[0] == 3) == size["short"]
    assert [r[2] for r in found if r[0] == 4] == [0]
    assert all(r[2] >= size["part"] for r in found if r[0] == 0 and r[1])


def without_repeated_lines(rows):
    """Texts of (doc_id, text) rows, in order, without lines like an earlier one."""
    left, earlier = [], []
    for _, text in rows:
        kept = []
        for line in [] if text is None else text.split("\n"):
            words = set(WORD.findall(line))
            if not words or not any(len(words & other) >= 0.8 * len(words | other) for other in earlier):
                kept.append(line)
            if words:
                earlier.append(words)
        left.append(None if text is None else "\n".join(kept))
    return left


@pytest.mark.parametrize("hot", [20_000, 3])
def test_repeated_lines(documents, nothing, hot):
    found = by_id(lines.remove_repeated_lines(documents, hot=hot))
    for i, text in enumerate(without_repeated_lines(enumerate(TEXTS))):
        assert found[i].text == text
        assert found[i].gram == f"extra {i}"
    assert lines.remove_repeated_lines(nothing).count() == 0


def test_lines_with_changed_words(spark):
    words = [f"v{i}" for i in range(300)]
    made = [" ".join(RANDOM.choice(words, int(n), replace=False)) for n in RANDOM.integers(1, 40, 60)]
    for line in made[:40]:
        changed = line.split()
        for k in RANDOM.integers(0, len(changed), int(RANDOM.integers(1, 5))):
            changed[k] = RANDOM.choice(words)
        made.append(" ".join(changed))
    rows = list(enumerate(made))
    for hot in (20_000, 2):
        found = by_id(lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), hot=hot))
        assert [found[i].text for i, _ in rows] == without_repeated_lines(rows)
    twenty = " ".join(words[:20])
    found = by_id(lines.remove_repeated_lines(spark.createDataFrame([(1, twenty), (2, twenty.replace("v7 ", "other "))], "doc_id long, text string")))
    assert (found[1].text, found[2].text, found[2].lines_removed) == (twenty, "", 1)


def test_lines_of_repeated_rows_and_clashing_columns(spark):
    rows = [(1, "one line\nof its own", "a", 5), (1, "one line\nof its own", "b", 5), (1, "quite another text\nhere", "c", 5), (2, "here\none line\nlast", "d", 5), (None, "here", "e", 5)]
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, lines string, places int")).collect()
    assert {(r.lines, r.places, r.text) for r in found} == {("a", 5, rows[0][1]), ("b", 5, rows[1][1]), ("c", 5, rows[2][1]), ("d", 5, "last"), ("e", 5, "here")}


def fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(documents, nothing):
    marks = [fingerprint(t) for t in TEXTS]
    component = list(range(len(marks)))
    for _ in marks:
        component = [min(c for c, other in zip(component, marks) if (mark ^ other).bit_count() <= 3) for mark in marks]
    found = by_id(fingerprints.near_duplicates(documents))
    assert [(found[i].fingerprint, found[i].component_id) for i in range(len(marks))] == [(f"{m:016x}", c) for m, c in zip(marks, component)]
    assert fingerprints.near_duplicates(nothing).count() == 0


def test_dense_group_of_fingerprints(spark):
    spark.sparkContext.getCheckpointDir()
    bits = np.unique(np.concatenate([np.int64(7) ^ (np.int64(1) << RANDOM.integers(0, 62, 900)) ^ (np.int64(1) << RANDOM.integers(0, 62, 900)), RANDOM.integers(0, 1 << 62, 300)]))
    rows = spark.createDataFrame([(int(b), i) for i, b in enumerate(bits)], "bits long, id long")
    links = fingerprints.linked_pairs(rows, 3)
    found = {r.id: r.component for r in fingerprints.connected_components(links).collect()}
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 3
    label = np.arange(len(bits))
    for _ in range(20):
        label = np.where(near, label[None, :], len(bits)).min(axis=1)
    assert [found.get(i, i) for i in range(len(bits))] == label.tolist()


def test_benchmark_leaks(spark, documents, nothing):
    item = [f"b{i}" for i in range(40)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (4, prose(30))], "item_id long, text string")
    cases = [" ".join(item), f"{prose(30)} {' '.join(item[20:])}, {prose(4)} {' '.join(item[:20]).upper()}!", " ".join(item[:25]), prose(50), None]
    leaks = by_id(tiling.benchmark_leaks(spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string"), benchmark))
    assert [[x.item_id for x in leaks[i].leaks] for i in range(5)] == [[1], [1], [], [], []]
    assert tiling.benchmark_leaks(nothing, benchmark).count() == 0 and tiling.benchmark_leaks(documents, benchmark.where("false")).count() == len(TEXTS)


def test_text_stats(documents):
    found = by_id(rules.text_stats(documents))
    for i, text in enumerate(TEXTS):
        text = text or ""
        words, rows = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        times = Counter(tuple(words[j : j + 5]) for j in range(len(words) - 4))
        repeated = {k for j in range(len(words) - 4) if times[tuple(words[j : j + 5])] > 1 for k in range(j, j + 5)}
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(rows) - len(set(rows)), len(repeated))
        assert tuple(found[i][k] for k in rules.STATS) == expected


def test_quality_rules_learn_a_threshold(spark):
    cases = [(i, prose(60) + " ###" * (20 if i % 4 == 0 else 0)) for i in range(240)]
    docs = spark.createDataFrame(cases, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(120)], "doc_id long, quality int")
    judged = by_id(rules.judge_quality(docs, labels).where("not base_failed"))
    assert np.mean([r.kept == (i % 4 > 0) for i, r in judged.items()]) > 0.97
    assert rules.judge_quality(docs, labels.where("false")).where("not base_failed and not kept").count() == 0


def test_tokens_spell_the_text_and_are_reproducible(documents, nothing):
    vocabulary = load_vocabulary()
    tokens = sampling.tokenize(documents.withColumn("row seed", F.lit("kept")), vocabulary)
    assert tokens.select("row seed").first()[0] == "kept"
    first, again = by_id(tokens), by_id(sampling.tokenize(documents.repartition(2), vocabulary))
    assert all(r.lossless for r in first.values())
    assert {i: r.token_ids for i, r in first.items()} == {i: r.token_ids for i, r in again.items()}
    counts = by_id(token_counts.count_tokens(documents, vocabulary))
    for i, text in enumerate(TEXTS):
        assert counts[i].n_tokens <= first[i].n_tokens or not text
        assert counts[i].n_tokens == fewest(text or "", vocabulary)
    assert sampling.tokenize(nothing, vocabulary).count() == token_counts.count_tokens(nothing, vocabulary).count() == 0


def fewest(text, vocabulary):
    """Viterbi over one text, chunk by chunk."""
    scores, total = {p: s for p, s in zip(vocabulary.spellings, vocabulary.scores) if s == s}, 0
    for chunk in re.findall(r" *[^ ]+| +", text):
        data, best = chunk.encode(), [(0.0, 0)]
        lone = [c.encode() not in scores for c in chunk for _ in c.encode()]
        for end in range(1, len(data) + 1):
            ways = [(best[s][0] + scores[data[s:end]], best[s][1] - 1) for s in range(max(0, end - 48), end) if data[s:end] in scores]
            ways += [(best[-1][0] + vocabulary.raw_score, best[-1][1] - 1)] if lone[end - 1] else []
            best.append(max(ways, default=(-np.inf, 0)))
        total -= best[-1][1]
    return total


def test_language_of_held_out_texts(spark):
    words = {"aa": ["the", "and", "with", "house"], "bb": ["und", "der", "nicht", "straße"], "cc": ["les", "être", "pour", "maison"]}
    cases = [(i, " ".join(RANDOM.choice(words[k], 12)), k) for i, k in enumerate(list(words) * 30)]
    docs = spark.createDataFrame([*cases, (90, None, "aa"), (91, "12 34!", "aa"), (92, "", None)], "doc_id long, text string, lang string")
    found = by_id(language.identify(docs, language.train(docs.where("doc_id < 45"))))
    assert [found[i].lang_pred for i, *_ in cases] == [k for *_, k in cases]
    assert [found[i].lang_pred for i in (90, 91, 92)] == ["und"] * 3
    assert {r.lang_pred for r in language.identify(docs, language.train(docs.where("false"))).collect()} == {"und"}


def test_url_rules_and_model(spark):
    cases = [("https://A.Example.com/en/x?q", "example.com/en/", "block"), ("http://www.example.com/en/1", "www.example.com/en/", "allow"), ("http://shop.com/a#b", "com/", "allow"), ("http://b.net/fr/", "net/fr/", "block"), ("http://notexample.com", None, None), (None, None, "allow"), ("no scheme", None, "allow")]
    pages = spark.createDataFrame([(i, u) for i, (u, *_) in enumerate(cases)], "page_id long, url string")
    found = {r.page_id: r for r in urls.judge_urls(pages).collect()}
    assert [found[i].rule for i in range(len(cases))] == [rule for _, rule, _ in cases]
    assert all(found[i].verdict == v for i, (*_, v) in enumerate(cases) if v)
    assert (found[0].host, found[0].path, found[5].host) == ("a.example.com", "/en/x", "")
    assert urls.judge_urls(pages.where("false")).count() == 0
