"""Text operators against plain Python versions, on rows that the tests make up.

Addresses, numbers and insults in them are invented for the tests.
"""

import gzip
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradeflow.llm import queries
from tradeflow.llm.bpe import encoder
from tradeflow.llm.decontamination import contamination, remove_contaminated
from tradeflow.llm.huffman import Code, code_lengths
from tradeflow.llm.line_dedup import remove_repeated_lines
from tradeflow.llm.mixing import mix_sources, poisson_count
from tradeflow.llm.near_dedup import likely_forest, near_duplicates
from tradeflow.llm.personal_data import find_personal_data
from tradeflow.llm.set_sketch import sketch
from tradeflow.llm.shingles import shingle_set
from tradeflow.llm.token_counts import count_tokens
from tradeflow.llm.toxicity import fit_texts, fit_toxicity, toxicity
from tradeflow.llm.web_archive import derive_records, derived_records, digest

DOCS = "doc_id long, text string"
ODD = [(None, None), (None, "alone"), (900, None), (901, ""), (902, " \n\t"), (903, "x" * 200_000), (903, "x" * 200_000)]


def prose(rng, words):
    return " ".join(rng.choice(("ba", "co", "du", "fe")) + str(rng.randrange(400)) for _ in range(words))


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block_weight, bucket_texts", [(400_000, 8_000), (3_000, 3)])
def test_near_duplicates_match_brute_force(spark, block_weight, bucket_texts):
    rng = random.Random(1)
    docs = []
    for _ in range(12):
        words = prose(rng, rng.randrange(30, 90)).split()
        for _ in range(rng.randrange(1, 12)):
            copy = list(words)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = "new" + str(rng.randrange(99))
            docs.append((len(docs), " ".join(copy)))
    docs += [(500, "One two"), (501, "one  TWO"), (502, "one two three")] + ODD
    ids = sorted({i for i, _ in docs if i is not None})
    sets, least = {i: shingles(t) for i, t in docs if i is not None}, {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
        if all(least[least[i]] == least[i] for i in ids):
            break
    frame = spark.createDataFrame(docs, DOCS).withColumn("component", F.lit("extra"))
    rows = near_duplicates(spark, frame, block_weight=block_weight, bucket_texts=bucket_texts).collect()
    assert len(rows) == len(docs)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in rows if r.doc_id is not None} == \
        {(i, len(sets[i]), least[i]) for i in ids}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_sketches_part_texts_of_common_boilerplate():
    rng = random.Random(8)
    notice = prose(rng, 60)
    texts = [f"{notice} {prose(rng, 60)}" for _ in range(300)]
    texts += [f"{text} end" for text in texts[:5]]
    sets = [shingle_set(text) for text in texts]
    edges = likely_forest(np.arange(305), np.array([len(s) for s in sets]), np.stack([sketch(s) for s in sets]), 85)
    assert sorted(tuple(sorted(edge)) for edge in edges) == [(k, 300 + k) for k in range(5)]


def test_rows_of_one_document_tie_their_texts_together(spark):
    rows = [(5, "a b c"), (7, "A b c"), (7, "d e f"), (9, "d e  f"), (7, None), (11, "g")]
    found = near_duplicates(spark, spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in found) == [
        (5, 5, True), (7, 5, False), (7, 5, False), (7, 5, False), (9, 5, False), (11, 11, True)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS + ", source string")
    assert near_duplicates(spark, empty).count() == 0
    assert remove_repeated_lines(spark, empty).count() == 0
    assert contamination(empty, empty.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert find_personal_data(empty).count() == 0
    assert mix_sources(empty).count() == 0
    assert queries.stored_tokens(spark, empty).count() == 0
    model = fit_toxicity(empty, spark.createDataFrame([], "doc_id long, toxic int"))
    assert spark.createDataFrame(ODD, DOCS).where(toxicity("text", model) < 0.5).count() == len(ODD)


def test_toxicity_on_held_out_texts():
    rng = random.Random(2)

    def words():
        return ["".join(rng.choices(("ba", "co", "du", "fe", "gi", "lo"), k=3)) for _ in range(100)]
    bad = [" ".join(rng.choice(["blorkhead", "vrixface", "snudgeling"]) if rng.random() < 0.05 else w for w in words())
           for _ in range(240)]
    good = [" ".join(words()) for _ in range(400)]
    model = fit_texts(bad[:160], good[:300])
    marked = [t for t in bad[160:] if re.search("blork|vrix|snudge", t)]
    assert (model.scores(marked) >= 0.5).mean() > 0.9
    assert (model.scores(good[300:]) >= 0.5).mean() < 0.1
    assert ((model.scores(["", "a", "é" * 99]) >= 0) & (model.scores(["", "a", "é" * 99]) <= 1)).all()


def test_toxicity_of_phrases_of_ordinary_words():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices(("ba", "co", "du", "fe", "gi", "lo", "mi"), k=3)) for _ in range(200)]
    phrases = [rng.sample(vocabulary, 6) for _ in range(6)]

    def text(toxic):  # either kind has the same words equally often; only their order differs
        parts = [rng.choice(phrases) if k % 4 == 0 else rng.choices(vocabulary, k=6) for k in range(20)]
        return " ".join(" ".join(p if toxic or k % 4 else rng.sample(p, 6)) for k, p in enumerate(parts))
    bad, good = [text(True) for _ in range(300)], [text(False) for _ in range(500)]
    model = fit_texts(bad[:200], good[:400])
    assert (model.scores(bad[200:]) >= 0.5).mean() > 0.9
    assert (model.scores(good[400:]) >= 0.5).mean() < 0.1


def test_personal_data_spans(spark):
    texts = ["é mail a.b@c-d.org.x_y@z.de, ip 1.2.3.4.5.6.7.8 999.1.1.1", "card 4111 1111 1111 1111 or 4111 1111 1111 1112",
             "call +49 (0)30-1234567.", "iban DE89 3704 0044 0532 0130 00, DE88 3704 0044 0532 0130 00", "", None, "1." * 5000]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), DOCS)).orderBy("doc_id").collect()
    found = [[(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.personal_data] for r in rows]
    assert found[:6] == [
        [("email", "a.b@c-d.org.x"), ("email", "_y@z.de"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")],
        [("card", "4111 1111 1111 1111")], [("phone", "+49 (0)30-1234567")],
        [("iban", "DE89 3704 0044 0532 0130 00")], [], []]
    assert len(found[6]) == 1250


def test_account_numbers_end_before_the_next_word(spark):
    numbers = ["ES9121000418450200051332", "AT61 1904 3002 3457 3201", "BE68539007547034", "NO93 8601 1117 947", "DE89370400440532013000"]
    texts = [f"{number} BIC CAIXESBB" for number in numbers] + [" ".join(numbers), "ES9121000418450200051332X", "ES91 2100 0418 4502 0005"]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), DOCS)).orderBy("doc_id").collect()
    found = [[texts[r.doc_id][s.start:s.end] for s in r.personal_data if s.kind == "iban"] for r in rows]
    assert found == [*([number] for number in numbers), numbers, [], []]


def test_decontamination_counts_words(spark):
    item = [f"w{k}" for k in range(12)]
    docs = [(1, "a " + " ".join(item[:10]).upper() + " b"), (2, " ".join(item[:9])), (3, "x " + " ".join(item) + " " + " ".join(item)),
            (4, "before short-one after"), *ODD]
    items = [(7, " ".join(item)), (10, "short, one!"), (11, ""), (12, None), (7, " ".join(item))]
    docs, items = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")
    rows = contamination(docs, items).collect()
    assert {(r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in rows if r.doc_id in (1, 2, 3, 4, 901)} == {
        (1, 12, 10, ("7",)), (2, 9, 0, ()), (3, 25, 24, ("7",)), (4, 4, 2, ("10",)), (901, 0, 0, ())}
    assert len(rows) == 4 + len(ODD)
    assert {r.doc_id for r in remove_contaminated(docs, items).collect()} == {2, None, 900, 901, 902, 903}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last = [i]
        for j, y in enumerate(b, 1):
            last.append(min(row[j] + 1, last[-1] + 1, row[j - 1] + (x != y)))
        row = last
    return row[-1]


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(3)
    bases = ["".join(rng.choice("abcdé ") for _ in range(rng.randrange(17, 30))) for _ in range(8)]

    def line():
        chars = list(rng.choice(bases))
        for _ in range(rng.randrange(5)):
            chars[rng.randrange(len(chars))] = rng.choice(["", "x", "yz"])
        return "".join(chars)
    docs = [(k, "\n".join(line() for _ in range(rng.randrange(6)))) for k in range(80)]
    earlier, want = [], {}
    for doc_id, text in docs:
        want[doc_id] = []
        for x in filter(str.strip, text.split("\n")):
            if x not in earlier:
                if not any(min(len(x), len(y)) >= 20 and distance(x, y) <= 2 for y in earlier):
                    want[doc_id].append(x)
                earlier.append(x)
    got = {r.doc_id: r.text for r in remove_repeated_lines(spark, spark.createDataFrame(docs, DOCS)).collect()}
    assert got == {k: "\n".join(v) for k, v in want.items()}
    assert remove_repeated_lines(spark, spark.createDataFrame(ODD, DOCS)).count() == len(ODD)


def test_mixture_reaches_its_weights(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 6 == 0, "rare").otherwise("common")
                                    .alias("source"), F.lit("t").alias("mixed_count"))
    weights = spark.createDataFrame([("rare", 3.0), ("common", 1.0)], "source string, weight double")
    mixed = mix_sources(docs, weights)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.columns == docs.columns
    assert counts["rare"] == pytest.approx(4500, rel=0.08) and counts["common"] == pytest.approx(1500, rel=0.08)
    drawn = spark.range(4000).select(*(poisson_count(F.lit(m), "id").alias(f"m{k}") for k, m in enumerate((0.5, 100.0))))
    some, many = (np.array(x, float) for x in zip(*drawn.collect()))
    assert some.mean() == pytest.approx(0.5, abs=0.05) and some.var() == pytest.approx(0.5, abs=0.07)
    assert many.mean() == pytest.approx(100, abs=1) and many.var() == pytest.approx(100, rel=0.12)


def test_token_counts_across_chunks():
    path = queries.tokenizer_file()
    plain, own, rng = Tokenizer.from_file(path), encoder(path), random.Random(4)
    parts = ["a", "b c", " ", "é", "  ", "\n", "<|endoftext|>", "word ", "0", "\0", "it's", "xyzxyzxyz", "　 "]
    for _ in range(300):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(80)))
        ids = plain.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids
        assert {count_tokens(text, own, *sizes) for sizes in ((10, 4), (30, 8), (7, 1), (999, 1))} == {len(ids)}


@pytest.mark.parametrize("symbols", [1, 2, 300, 50_000])
def test_huffman_round_trip(symbols):
    ids = np.minimum(np.random.default_rng(symbols).zipf(1.2, 50_000) - 1, symbols - 1).astype(np.uint32)
    lengths = code_lengths(np.bincount(ids))
    code = Code(lengths)
    assert lengths.max() <= 20 and (0.5 ** lengths[lengths > 0].astype(float)).sum() <= 1
    assert (code.decode(*code.encode(ids), len(ids)) == ids).all()


def test_stored_tokens_round_trip(spark):
    docs = [(5, "five five"), (3, "three"), (4, ""), (3, "three"), *ODD]
    plain = Tokenizer.from_file(queries.tokenizer_file())
    rows = sorted(queries.stored_tokens(spark, spark.createDataFrame(docs, DOCS)).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((i for i, _ in docs), key=lambda i: -1 if i is None else i)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    crcs = sorted(zlib.crc32(np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for _, t in docs)
    assert sorted(r.ids_crc32 for r in rows) == crcs


def test_archive_records_refer_to_their_response(spark):
    page = b"<html lang=en><title>A &amp; B</title><script>x</p></script><p>One <b>two</b></p><!-- no --><p>&eacute;</html>"
    responses = [("<urn:uuid:1>", "http://a.example/", "2026-03-02T00:00:00Z", b"HTTP/1.1 200 OK\r\nServer: s\r\n\r\n" + page),
                 (None, None, None, None)]
    rows = derive_records(spark.createDataFrame(responses, "record_id string, target_uri string, date string, block binary")).collect()
    meta, text = rows[:2]
    assert (meta.type, text.type, text.content) == ("metadata", "conversion", "One two\né")
    assert meta.refers_to == text.refers_to == "<urn:uuid:1>" and text.source_digest == digest(page)
    assert "title: A & B" in meta.content and text.source_headers == {"server": "s"}
    assert text.block_digest == digest(text.content.encode()) and f"Concurrent-To: {meta.record_id}".encode() in text.record
    assert len(rows) == 4


def test_archive_records_of_encoded_responses(spark):
    page = "<html lang=fr><title>Été</title><p>Un deux</p></html>".encode()

    def chunks(data):
        return b"".join(b"%X;x=1\r\n%s\r\n" % (len(x), x) for x in (data[:9], data[9:], b""))
    zipped, bare = gzip.compress(page[:20]) + gzip.compress(page[20:]), zlib.compressobj(wbits=-15)
    bodies = [("Content-Encoding: gzip", zipped), ("Transfer-Encoding: chunked", chunks(page)),
              ("Content-Encoding: GZIP\r\nTransfer-Encoding: chunked", chunks(zipped)), ("Transfer-Encoding: gzip, chunked", chunks(zipped)),
              ("Content-Encoding: deflate", zlib.compress(page)), ("Content-Encoding: deflate", bare.compress(page) + bare.flush()),
              ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", page)]  # undone by the capture, headers left
    own = {"WARC-Payload-Digest": "sha1:MADEUP", "WARC-IP-Address": "192.0.2.7"}
    responses = [(str(k), b"HTTP/1.1 200 OK\r\n" + head.encode() + b"\r\n\r\n" + body, own) for k, (head, body) in enumerate(bodies)]
    frame = spark.createDataFrame(responses, "record_id string, block binary, warc_headers map<string,string>")
    rows = derive_records(frame.withColumns({"target_uri": F.lit("u"), "date": F.lit("d")})).collect()
    assert [r.content for r in rows if r.type == "conversion"] == ["Un deux"] * len(bodies)
    assert all("title: Été\r\nlanguage: fr" in r.content for r in rows if r.type == "metadata")
    assert all(r.source_digest == "sha1:MADEUP" and r.source_warc_headers == own for r in rows)
    assert all(b"\r\nSource-WARC-IP-Address: 192.0.2.7\r\n" in r.record for r in rows)


@pytest.mark.parametrize("head, body, text", [
    ("Content-Type: image/png", b"\x89PNG\r\n\x1a\n\0\0", None), ("Content-Type: application/pdf", b"%PDF-1.7 (words)", None),
    ("Content-Type: text/html\r\nContent-Encoding: br", b"\x0b\x02\x80page", None), ("X-Type: none", b"PK\x03\x04\0", None),
    ("X-Type: none", b"<p>plain", "plain"), ("Content-Type: application/xhtml+xml", b"<p>strict</p>", "strict")])
def test_only_text_is_converted(head, body, text):
    block = f"HTTP/1.1 200 OK\r\n{head}\r\n\r\n".encode() + body
    rows = derived_records({"record_id": "<urn:a>", "target_uri": "u", "date": "d", "block": block})
    assert [row["content"] for row in rows if row["type"] == "conversion"] == ([] if text is None else [text])
    assert rows[0]["type"] == "metadata" and rows[0]["source_digest"] == digest(body)
