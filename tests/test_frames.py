"""Frame jobs: DuckDB statements on stored tables, and hand-made frames."""

import pytest
from pyspark.sql import functions as F

from tradeflow.operators import frames as FR
from tradeflow.plans import frames as P
from tests.support import assert_same_rows

CASES = [
    ("frame_scan", P.frame_scan, P.FRAME_SCAN_SQL),
    ("frame_decode", P.frame_decode, P.FRAME_DECODE_SQL),
    ("frame_validate", P.frame_validate, P.FRAME_VALIDATE_SQL),
    ("frame_dedup", P.frame_dedup, P.FRAME_DEDUP_SQL),
    ("quarantine_report", P.quarantine_report, P.QUARANTINE_REPORT_SQL),
    ("land_trades", P.land_trades, P.LAND_TRADES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_frame_job_matches_sql(spark, request, which, name, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), base, sql)


SAMPLE = ('{"e":"aggTrade","E":1772409600150,"s":"XXXUSDQ","a":5200000417,"p":"12.50000000",'
          '"q":"0.40000000","f":71,"l":73,"T":1772409600125,"m":true,"M":true}')


def _variant(old, new):
    assert old in SAMPLE
    return SAMPLE.replace(old, new)


# Damaged frames below are made up for the test, each one change from the sample.
BAD_FRAMES = [
    ("", "malformed"),
    ("not json", "malformed"),
    ("{}", "malformed"),
    ('{"e":"aggTrade"}', "malformed"),
    (SAMPLE + "]", "malformed"),
    (SAMPLE + "] junk", "malformed"),
    (SAMPLE + "],[1", "malformed"),
    (SAMPLE + ",1", "malformed"),
    (SAMPLE + SAMPLE, "malformed"),
    (" " + SAMPLE + "\n", None),
    (_variant('"s":"XXXUSDQ",', ""), "bad_symbol"),
    (_variant('"s":"XXXUSDQ"', '"s":null'), "bad_symbol"),
    (_variant('"s":"XXXUSDQ"', '"s":""'), "bad_symbol"),
    (_variant('"a":5200000417,', ""), "bad_id"),
    (_variant('"a":5200000417', '"a":"5200000417"'), "bad_id"),
    (_variant('"p":"12.50000000",', ""), "bad_price"),
    (_variant('"p":"12.50000000"', '"p":"1,5"'), "bad_price"),
    (_variant('"q":"0.40000000"', '"q":"12345678901"'), "bad_quantity"),
    (_variant('"T":1772409600125,', ""), "bad_time"),
    (_variant('"p":"12.50000000"', '"p":1.5'), None),
    (_variant('"m":true', '"m":"true"'), None),
    (_variant('"s":"XXXUSDQ"', '"s" : "XXXUSDQ"'), None),
    (SAMPLE, None),
]


def test_reject_reasons(spark):
    rows = [(i, "btcusdt@aggTrade", None, f) for i, (f, _) in enumerate(BAD_FRAMES)]
    df = spark.createDataFrame(rows, "frame_seq long, stream string, received_at timestamp, frame string")
    got = {r["frame_seq"]: r["reject_reason"] for r in FR.decode_and_validate(df).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(BAD_FRAMES)}


def test_sample_frame_decodes(spark):
    df = spark.createDataFrame([(1, "s", None, SAMPLE)],
                               "frame_seq long, stream string, received_at timestamp, frame string")
    row = FR.decode_and_validate(df).collect()[0]
    assert (row.symbol, row.agg_trade_id, str(row.price), str(row.quantity), row.trade_ts_ms,
            row.buyer_is_maker) == ("XXXUSDQ", 5200000417, "12.50000000", "0.40000000",
                                    1772409600125, True)
    quoted_m = FR.decode_and_validate(df.withColumn("frame", F.lit(_variant('"m":true', '"m":"true"'))))
    assert quoted_m.collect()[0].buyer_is_maker is False


def test_land_trades_is_idempotent(spark, sf_small, tmp_path):
    target = str(tmp_path / "landing")
    first = P.land_trades(spark, sf_small, target).count()
    again = P.land_trades(spark, sf_small, target)
    assert again.count() == first
    assert again.select("seq").distinct().count() == first
    quarantine = spark.read.parquet(f"{target}/quarantine")
    assert quarantine.count() == quarantine.select("frame_seq").distinct().count() > 0


def test_fail_fast_names_first_rejected(spark, sf_small):
    checked = FR.decode_and_validate(P.frame_scan(spark, sf_small))
    with pytest.raises(P.FrameValidationError, match="rejected"):
        P.fail_fast(checked)
