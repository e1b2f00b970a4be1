"""Trade dedup and price-move alerts against DuckDB statements."""

import pytest

from tradeflow.plans import consumers as P
from tests.support import assert_same_rows

CASES = [
    ("trade_dedup", P.trade_dedup, P.TRADE_DEDUP_SQL),
    ("price_move_alerts", P.price_move_alerts, P.PRICE_MOVE_ALERTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_consumer_job_matches_sql(spark, request, which, name, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), base, sql)


def test_with_previous_crosses_chunks(spark):
    from pyspark.sql import functions as F
    from tradeflow.operators import sequences as S
    rows = [(i, "A" if i % 4 else "B", float(i) if i % 5 else None) for i in range(1, 120)]
    df = spark.createDataFrame(rows, "o long, k string, v double")
    out = {r.o: (r.prev_o, r.prev_v) for r in
           S.with_previous(df, ["k"], "o", ["v"], F.floor(F.col("o") / 9)).collect()}
    last = {}
    for o, k, v in rows:
        assert out[o] == last.get(k, (None, None)), o
        last[k] = (o, v)
