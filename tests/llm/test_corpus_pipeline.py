"""Stages of the corpus pipeline, on texts that the tests make up."""

import corpus_pipeline

DOCS = "doc_id long, text string, source string"


def test_texts_of_similarity_0_82_are_near_duplicates(spark):
    words = [f"w{k}" for k in range(104)]  # 100 shingles
    # With ten other words at the end, 90 of 110 shingles are shared (0.82); with 12, 88 of 112 (0.79).
    docs = [(1, words), (2, words[:-10] + [f"x{k}" for k in range(10)]),
            (11, [f"a{w}" for w in words]), (12, [f"a{w}" for w in words[:-12]] + [f"y{k}" for k in range(12)])]
    frame = spark.createDataFrame([(i, " ".join(w), "s") for i, w in docs], DOCS)
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, frame, "").collect()} == {1, 11, 12}


def test_copies_of_a_document_are_stored_apart(spark, tmp_path):
    docs = [(k, f"text {k}", "rare" if k < 20 else "common") for k in range(420)]  # rare ones come about ten times
    corpus_pipeline.mix(spark, spark.createDataFrame(docs, DOCS), "").write.parquet(f"{tmp_path}/mixed")
    stored = corpus_pipeline.tokenize(spark, spark.read.parquet(f"{tmp_path}/mixed"), "").orderBy("start").collect()
    ids = [r.doc_id for r in stored]
    assert sum(i < 20 for i in ids) > 150
    assert sum(a == b for a, b in zip(ids, ids[1:])) < 30
