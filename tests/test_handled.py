"""Sets of handled numbers: against Python sets over random batches, with batches that die and days that stay unread."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tradeflow.operators import handled as H
from tradeflow.plans import frames as P

DAYS = [dt.date(2026, 3, k) for k in (1, 2, 3)]


def test_batches_see_each_number_once_also_when_run_again(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(H, "CHUNK", 50)
    rng, path, seen = random.Random(2), str(tmp_path / "handled"), set()
    for batch_id in range(4):
        days = rng.sample(DAYS, 2)
        rows = [(rng.choice(days), rng.randrange(300)) for _ in range(120)]
        batch = spark.createDataFrame(rows, "day date, seq long")
        for _ in range(1 + batch_id % 2):  # every other batch dies after its last write, and is run again
            handled = H.valid_intervals(spark, path, days, batch_id)
            new = H.unhandled(batch, handled, "seq").cache()
            assert sorted(map(tuple, new.collect())) == sorted(set(rows) - seen)
            H.add_handled(new, handled, "seq", path, batch_id)
        seen |= set(rows)
    stored = H.valid_intervals(spark, path, DAYS, 99).collect()
    assert sorted((r.day, n) for r in stored for n in range(r.low, r.high + 1)) == sorted(seen)
    merged = sorted((r.day, r.chunk, r.low, r.high) for r in stored)
    assert all(a[:2] != b[:2] or a[3] + 1 < b[2] for a, b in zip(merged, merged[1:]))



def test_only_touched_days_are_read(spark, tmp_path):
    path = str(tmp_path / "handled")
    everything = spark.createDataFrame([(day, n) for day in DAYS for n in range(5)], "day date, seq long")
    H.add_handled(everything, H.valid_intervals(spark, path, DAYS, 0), "seq", path, 0)
    one_day = H.valid_intervals(spark, path, DAYS[1:2], 1)
    assert one_day.agg(F.sum(F.col("high") - F.col("low") + 1)).first()[0] == 5
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan or "PartitionFilters: [(day" in plan

    everything.withColumnRenamed("day", "arrival_date").write.partitionBy("arrival_date").parquet(str(tmp_path / "landed"))
    landed = P.landed_on(spark, str(tmp_path / "landed"), DAYS[1:2])
    assert landed.count() == 5
    assert "PartitionFilters: [isnotnull(arrival_date" in landed._jdf.queryExecution().executedPlan().toString()
