"""Versioned trade table: SQL on stored topics, and batches that are merged twice, with deletions."""

import datetime as dt

from tradeflow import schemas
from tradeflow.streaming import versions as V
from tests.support import assert_same_frames, assert_same_rows


def test_versions_match_sql(spark, odd_dir, sf_small):
    for base in (odd_dir, sf_small):
        assert_same_rows(V.trade_versions(spark, base), base, V.TRADE_VERSIONS_SQL)


def test_batches_give_the_table_of_one_batch(spark, tmp_path):
    # Made-up records: corrections, a redelivery, a return to earlier values, a deletion and a trade that comes back.
    steps = [("a", 10), ("a", 10), ("b", 5), ("a", 11), ("a", 10), ("b", None), ("b", None), ("b", 5), ("c", None), ("c", 1)]
    rows = [(k.encode(), None if p is None else f'{{"symbol":"{k}","aggTradeId":1,"price":{p},"quantity":1}}'.encode(),
             "t", 0, n, dt.datetime(2026, 3, 2, 0, n)) for n, (k, p) in enumerate(steps)]
    records = [spark.createDataFrame(rows[a:b], schemas.TOPIC_RECORDS) for a, b in ((0, 4), (4, 7), (7, 10), (0, 10))]
    for batch in (0, 0, 1, 2, 2):
        V.merge_records(spark, str(tmp_path / "batches"), records[batch], buckets=2)
    V.merge_records(spark, str(tmp_path / "whole"), records[3], buckets=2)
    got = V.read_versions(spark, str(tmp_path / "batches"))
    assert_same_frames(got, V.read_versions(spark, str(tmp_path / "whole")))
    found = sorted((r.key, r.version, int(r.price), r.valid_from.minute, r.valid_to and r.valid_to.minute) for r in got.collect())
    assert found == [("a", 1, 10, 0, 3), ("a", 2, 11, 3, 4), ("a", 3, 10, 4, None), ("b", 1, 5, 2, 5), ("b", 2, 5, 7, None), ("c", 1, 1, 9, None)]
