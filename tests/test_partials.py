"""Partial-bar jobs against DuckDB statements, and the merge laws."""

import pytest
from pyspark.sql import functions as F

from tradeflow.operators import bars as B
from tradeflow.plans import partials as P
from tests.support import assert_same_frames, assert_same_rows

CASES = [
    ("merge_partial_bars", P.merge_partial_bars, P.MERGE_PARTIAL_BARS_SQL),
    ("daily_partial_rollup", P.daily_partial_rollup, P.DAILY_PARTIAL_ROLLUP_SQL),
    ("partial_bar_validate", P.partial_bar_validate, P.PARTIAL_BAR_VALIDATE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_partial_job_matches_sql(spark, request, which, name, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), base, sql)


def test_daily_equals_merging_merged_5s_bars(spark, sf_small):
    shards = P.unique_shards(P.partial_bars(spark, sf_small))
    five = B.merge_stored_shards(shards).withColumn(
        "bucket_start_ms", F.col("bucket_start_ms") - F.pmod("bucket_start_ms", F.lit(86400000)))
    via_5s = B.finish_bars(B.merge_stored_shards(five)).withColumnRenamed("bucket_start_ms", "day_start_ms")
    direct = P.daily_partial_rollup(spark, sf_small)
    assert_same_frames(via_5s, direct)


def test_quarantine_writes_apart(spark, odd_dir, tmp_path):
    ok, bad = str(tmp_path / "ok"), str(tmp_path / "bad")
    P.quarantine_shards(spark, odd_dir, ok, bad)
    total = P.unique_shards(P.partial_bars(spark, odd_dir)).count()
    rejected = spark.read.parquet(bad)
    assert spark.read.parquet(ok).count() + rejected.count() == total
    assert rejected.where(F.col("reject_reason").isNull()).count() == 0
