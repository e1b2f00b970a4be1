"""Feed frames to bars over both jobs, with records that the first one sends again."""

import shutil

from tradeflow.plans import topics as PT
from tradeflow.streaming import dataflow
from tradeflow.streaming.ingest import run_ingest
from tests.support import assert_same_rows


def test_feed_to_bars_counts_resent_records_once(spark, odd_dir, tmp_path):
    run_ingest(spark, odd_dir, str(tmp_path / "feed"))
    records = tmp_path / "feed" / "records"
    shutil.copytree(records / "batch_id=0", records / "batch_id=7")  # the first batch once more, as after a failure
    for _ in range(2):  # a second run has nothing to add
        bars = dataflow.publish_frame_bars(spark, str(records), str(tmp_path / "enriched"))
        assert_same_rows(bars, odd_dir, dataflow.FEED_TO_BARS_SQL)


def test_one_lost_copy_is_found(spark):
    rows = [(f"k{n}".encode(), f"v{n % 7}".encode(), "t") for n in range(500)]
    sent = spark.createDataFrame(rows + rows[:3], "key binary, value binary, topic string")
    back = spark.createDataFrame(rows + rows[:2], "key binary, value binary, topic string")
    assert PT.differing_buckets(sent, sent) == []
    assert PT.failed_sends(sent, sent).isEmpty()
    assert [tuple(r) for r in PT.failed_sends(sent, back).collect()] == [(b"k2", b"v2", "t")]
