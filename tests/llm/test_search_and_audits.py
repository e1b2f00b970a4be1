"""Exact duplicates, filter interactions and ranked search against plain Python versions, on made-up texts."""

import hashlib
import math
import random
import re
from itertools import permutations

import numpy as np
import pytest

from tradeflow.llm.exact_dedup import exact_duplicates, text_digests
from tradeflow.llm.filter_audit import check_texts, filter_interactions, missing_from
from tradeflow.llm.lexical_search import search
from tradeflow.llm.perfect_hash import build, numbers

DOCS = "doc_id long, text string, lang string, extra string"


def test_perfect_hash_numbers_every_key_once():
    for size in (0, 1, 2, 5000):
        keys = np.random.default_rng(size).integers(0, 2**63, (size, 2)).astype(np.uint64)
        assert sorted(numbers(build(keys), keys)) == list(range(size))
    assert (numbers(build(keys), keys + np.uint64(1)) < size).all()


def squeezed(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def expected_duplicates(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(squeezed(text), []).append((-len(text or ""), i is None, i))
    out = []
    for i, text in rows:
        group = groups[squeezed(text)]
        out.append((i, min(group, key=lambda x: (x[0], x[1], x[2] or 0))[2], len(group),
                    hashlib.sha256(squeezed(text).encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("shard_rows", [200_000, 40])
def test_exact_duplicates_match_brute_force(spark, shard_rows):
    rng = random.Random(3)
    rows = [(k, " ".join(["hot text"] * 2) + " " * rng.randrange(4)) for k in range(150)]  # one text holds a third of all rows
    rows += [(k, rng.choice("abcdé") + " " * rng.randrange(3) + str(rng.randrange(60))) for k in range(150, 450)]
    rows += [(900, None), (901, ""), (902, " \n"), (None, "z z"), (None, "zz"), (903, "x" * 100_000), (903, "x" * 100_000), (904, "a b"), (905, "ab")]
    frame = spark.createDataFrame([(i, t, None, "e") for i, t in rows], DOCS).repartition(5)
    got = exact_duplicates(spark, frame, shard_rows=shard_rows).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=repr) == expected_duplicates(rows)
    assert sum(r.kept for r in got) == len({squeezed(t) for _, t in rows})
    assert all(r.keep_id == r.doc_id for r in got if r.kept)


def test_texts_of_earlier_documents_are_not_kept_again(spark, tmp_path):
    text_digests(spark.createDataFrame([(1, "old text", "", ""), (2, "gone", "", "")], DOCS)).write.parquet(f"{tmp_path}/history")
    new = spark.createDataFrame([(10, "old  text!", "", ""), (11, "old   text", "", ""), (12, "new", "", ""), (13, "new ", "", "")], DOCS)
    got = {r.doc_id: (r.keep_id, r.kept) for r in exact_duplicates(spark, new, spark.read.parquet(f"{tmp_path}/history")).collect()}
    assert got == {10: (10, True), 11: (1, False), 12: (13, False), 13: (13, True)}


def test_missing_ids_either_way():
    rng = np.random.default_rng(1)
    for a, b in [(0, 5), (5, 0), (3, 200), (200, 3), (100, 100)]:
        a, b = (np.unique(rng.integers(0, 300, n)) for n in (a, b))
        assert list(missing_from(a, b)) == sorted(set(a.tolist()) - set(b.tolist()))


def test_filter_interactions_match_applying_every_order(spark):
    rng = random.Random(5)
    texts = ["A few words & more", None, "", "same text", "x " * 300, " ".join(f"w{k}" for k in range(250)), "LOUD " * 210]
    texts += [" ".join(f"w{rng.randrange(400)}" for _ in range(rng.choice((150, 260)))) + rng.choice(("", "#", " ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 3)) for _ in range(60)]
    # Ids are far apart, so that they fall into several ranges.
    docs = [(k * 20_000, rng.choice(texts), rng.choice(("en", "de", None))) for k in range(150)]
    good = {i for i, _, _ in docs if rng.random() < 0.4}
    fails, first = {}, {}
    for i, text, lang in docs:
        text = text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        found = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": text in first}
        first.setdefault(text, i)
        fails.setdefault(lang or "", {})[i] = {name for name, failed in found.items() if failed}
    expected, totals = {}, {}
    for part, rows in fails.items():
        for order in map("".join, permutations("ABCDE")):
            left = dict(rows)
            for step, name in enumerate(order, 1):
                gone = {i for i, failed in left.items() if name in failed}
                left = {i: failed for i, failed in left.items() if i not in gone}
                expected[part, order, step] = (len(left), len(gone), sum(name in f for f in rows.values()) - len(gone),
                                               sum(f == {name} for f in rows.values()), len(gone & good))
                totals[part, name] = totals.get((part, name), 0) + len(gone)
    checked = check_texts(spark, spark.createDataFrame([(i, t, lang, "e") for i, t, lang in docs], DOCS))
    marked = checked.join(spark.createDataFrame([(i, True) for i in good], "doc_id long, good boolean"), "doc_id", "left")
    got = filter_interactions(spark, marked, ["short", "repetitive", "capitals", "symbols", "repeated"], ["good"], "ABCDE").collect()
    assert len(got) == len(expected) == 3 * 120 * 5
    assert {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost) for r in got} == expected
    assert all(r.shapley == totals[r.part, r.filter_order[r.step - 1]] for r in got)
    assert filter_interactions(spark, checked.limit(0), ["short", "symbols"]).isEmpty()


def ranked(docs, queries, k):
    """Scores by the formula, for every document and query."""
    def split(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t)
                for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    held = [(i, split(t)) for i, t in docs]
    n_docs, n_terms = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    df = {term: sum(term in set(t) for _, t in held) for q in queries for term in split(q[1])}
    out = set()
    for item, text in queries:
        scores = []
        for i, found in held:
            m = 75 + 25 * len(found) * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * found.count(t) // (1000 * found.count(t) + 12 * m))
                        for t in split(text))
            if score > 0:
                scores.append((-score, i is None, i or 0))
        out |= {(item, rank, None if none else i, -score) for rank, (score, none, i) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("query_bytes", [32_000_000, 400])
def test_search_matches_full_evaluation(spark, query_bytes, monkeypatch):
    monkeypatch.setattr("tradeflow.llm.lexical_search.BLOCK_DOCS", 64)
    rng = random.Random(7)

    def text(n):
        return " ".join(f"{rng.choice(('T', 't', 'é'))}{min(int(rng.paretovariate(0.7)), 500)}" for _ in range(n)) + rng.choice((".", "!?"))
    docs = [(k, text(rng.randrange(1, 60))) for k in range(500)]
    docs += [(1000 + k, docs[3][1]) for k in range(40)]  # more equal scores than ranks
    docs += [(2000, None), (2001, ""), (2002, "... --"), (None, docs[3][1]), (2003, "t1 " * 50_000)]
    queries = [(f"q{k}", text(rng.randrange(1, 30))) for k in range(25)] + [("same", docs[3][1]), ("null", None), ("empty", ""), ("rare", "nowhere")]
    frame = spark.createDataFrame([(i, t, "", "e") for i, t in docs], DOCS).repartition(3)
    items = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id string, text string, score int")
    got = search(spark, frame, items, "item_id", 20, query_bytes)
    assert {tuple(r) for r in got.collect()} == ranked(docs, queries, 20)
    assert search(spark, frame.limit(0), items, "item_id").isEmpty()
    assert search(spark, frame, items.limit(0), "item_id").isEmpty()
