"""Packing, filter audit and source divergence against plain versions on small
texts made up for the tests, odd rows included."""

import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm import byte_pairs, divergence, interactions, packing

RANDOM = np.random.default_rng(5)
WORDS = ["Für", "it's", "ABC", "naïve", "語", "a#b", "x", "12", "don't", *(f"w{chr(97 + i)}" for i in range(20))]
TEXTS = [" ".join(RANDOM.choice(WORDS, int(n))) for n in RANDOM.integers(1, 400, 60)]
TEXTS += [TEXTS[3], TEXTS[3], "", None, "  \n\n x   y\r\n", "x" * 3000, "word " * 5000, "<|endoftext|>", "$" * 50]


@pytest.fixture(scope="module")
def documents(spark):
    """Sources and languages repeat and may be null; ``key`` and ``part`` clash
    with names that the operators use."""
    rows = [(i, t, ["en", "de", None][i % 3], [f"s{i % 4}", None][i % 7 == 0], "k") for i, t in enumerate(TEXTS)]
    rows.append((900, "alone", "fr", "s1", "k"))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, key string").withColumn("part", F.lit("p")).repartition(4).cache()


def check_packing(rows, capacity):
    """Sequences are gapless and within capacity; returns their number."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_packed_documents(documents):
    content = byte_pairs.read_tokenizer()
    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True
    found = packing.pack_documents(documents, content, 64, with_ids=True).collect()
    pieces = defaultdict(list)
    for r in sorted(found, key=lambda r: r.piece):
        pieces[r.doc_id].append(r)
        assert len(r.ids) == r.length and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4"))
    for doc_id, text in [*enumerate(TEXTS), (900, "alone")]:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        own = pieces.pop(doc_id)
        assert [i for r in own for i in r.ids] == ids
        assert [r.start for r in own] == list(np.cumsum([0, *(r.length for r in own[:-1])]))
        assert all(r.length == 64 for r in own[1:])
    assert not pieces
    assert check_packing(found, 64) <= 1.02 * sum(r.length for r in found) / 64 + 1


@pytest.mark.parametrize("lengths", [[1] * 3000, [7] * 500 + [60] * 200, [33] * 40, [64] * 9, list(range(1, 65)) * 12])
def test_packing_of_ties(spark, lengths):
    """Many equal lengths, which no order tells apart, are still packed tightly."""
    pieces = spark.createDataFrame([(1, n, "old") for n in lengths], "doc_id int, length long, offset string")
    found = packing.pack(pieces, 64).collect()
    assert Counter(r.length for r in found) == Counter(lengths)
    best, free = 0, []
    for n in sorted(lengths, reverse=True):
        fitting = min((x for x in free if x >= n), default=None)
        if fitting is None:
            best, fitting = best + 1, 64
        else:
            free.remove(fitting)
        free.append(fitting - n)
    assert check_packing(found, 64) <= 1.02 * best + 1


def test_packing_of_nothing_and_of_wrong_lengths(spark):
    assert packing.pack(spark.createDataFrame([], "length int"), 8).count() == 0
    with pytest.raises(ValueError):
        packing.pack(spark.createDataFrame([(9,)], "length int"), 8)


def test_filter_audit(spark, documents):
    labels = spark.createDataFrame([(i, int(i % 2), int(i % 5 == 0)) for i in range(0, 60, 2)] + [(4, 1, 1), (77, 1, 1), (3, None, 1)], "doc_id long, quality int, toxic int")
    known = defaultdict(lambda: [False, False])
    for i, quality, toxic in labels.collect():
        known[i] = [known[i][0] or quality == 1, known[i][1] or toxic == 1]
    failed = defaultdict(list)
    rows = sorted(documents.collect())
    for k, r in enumerate(rows):
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 2 * len(set(words)) < len(words), "C": 50 * len(re.findall("[A-Z]", text)) > len(text), "D": bool(re.search(r"[#$%&*|]", text))}
        fails["E"] = any((other.text or "") == text for other in rows[:k])
        failed[r.source or ""].append(({name for name, x in fails.items() if x}, *known[r.doc_id]))
    expected = {}
    for part, docs in failed.items():
        total = Counter()
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                total[name] += len(gone)
                failing = sum(name in d[0] for d in docs)
                expected[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), sum(d[0] == {name} for d in docs), sum(d[1] for d in gone), sum(d[2] for d in gone), name]
        for key, row in expected.items():
            if key[0] == part:
                row[6] = total[row[6]]
    found = interactions.audit_quality_filters(documents, labels).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in found} == expected and len(found) == len(expected)
    assert interactions.audit_quality_filters(documents.where("false"), labels).count() == 0


def test_rows_without_id_are_no_copies(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "a"), (2, "a"), (2, "a"), (3, "a"), (3, "b")], "doc_id long, text string")
    found = interactions.with_copy_flag(rows, "text", "copy").select("doc_id", "text", "copy").collect()
    assert sorted(map(str, found)) == sorted(map(str, spark.createDataFrame([(None, "a", False)] * 2 + [(2, "a", False)] * 2 + [(3, "a", True), (3, "b", False)], "doc_id long, text string, copy boolean").collect()))


def plain_divergence(rows, least_docs, most_terms):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for r in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), r.text or ""))
        groups[r.lang or "", r.source or ""].update(terms)
        docs[r.lang or ""].update(set(terms))
    found = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        own = {source: counts for (other, source), counts in groups.items() if other == lang}
        whole = shares(sum(own.values(), Counter()))
        part = {source: shares(counts) for source, counts in own.items()}
        f = lambda p, q: (p - q) ** 2 // (p + q)
        for source, p in part.items():
            pairs = [(-sum(f(p[t], q[t]) for t in kept), item.encode()) for item, q in part.items() if item != source]
            terms = [(-f(p[t], whole[t]), t.encode()) for t in kept if own[source][t] and p[t] > whole[t]]
            for name, values, most in (("pair", pairs, None), ("term", terms, most_terms)):
                found += [(lang, source, name, item.decode(), -value, rank) for rank, (value, item) in enumerate(sorted(values)[:most], 1)]
    return sorted(found)


@pytest.mark.parametrize("least_docs", [1, 10, 1000])
def test_source_divergence(documents, least_docs, monkeypatch):
    # Small parts and blocks, so that several of each meet.
    monkeypatch.setattr(divergence, "GROUPS_IN_PART", 2)
    monkeypatch.setattr(divergence, "TERMS_IN_BLOCK", 7)
    found = divergence.source_divergence(documents, least_docs)
    assert sorted(map(tuple, found.collect())) == plain_divergence(documents.collect(), least_docs, 10)
    assert divergence.source_divergence(documents.where("false"), least_docs).count() == 0


def test_blocks_name_pairs_the_same_way_round():
    rows = pd.DataFrame([("en", s, 0, 0, 0, 2, 2, 5, 2, [0], [n]) for s, n in (("b", 5), ("a", 1), ("c", 3))],
                        columns=["lang", "source", "part", "low", "high", "width", "terms", "total", "block", "places", "times"])
    found = divergence.compare_groups(rows).values.tolist()
    assert [row[1:3] for row in found] == [["a", "b"], ["a", "c"], ["b", "c"]]
    assert divergence.compare_groups(rows[::-1]).values.tolist() == found
