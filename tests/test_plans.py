"""Physical plans: the shapes the jobs are designed to have."""

import pytest

from tradeflow.plans import analytics, bar_analytics, bars, consumers, frames, markets, partials, topics


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, sf_small):
    plan = _plan(bars.enriched_bars(spark, sf_small))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    assert "PushedFilters: [IsNotNull(symbol), IsNotNull(price), IsNotNull(quantity)]" in plan
    assert "agg_trade_id" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "Python" not in plan


JOBS = [bars.enriched_bars, bars.deduplicated_bars, bars.bar_rollup_levels, frames.frame_dedup,
        frames.quarantine_report, topics.delivery_audit, topics.redelivery_report,
        topics.topic_partition_stats, topics.publish_lag_stats, partials.merge_partial_bars,
        analytics.activity_sessions, analytics.arrival_latency_stats, analytics.candle_gap_fill,
        analytics.cumulative_volume_delta, analytics.feed_gaps, analytics.out_of_order_trades,
        analytics.sliding_vwap, analytics.trade_vwap_slippage, analytics.trailing_volume,
        analytics.trade_id_gaps, bar_analytics.direction_streaks, bar_analytics.momentum_pattern_events,
        bar_analytics.volume_anomaly_scores, consumers.price_move_alerts, markets.return_correlation]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_pair_explosion_or_row_udf(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert node not in plan
    # Nothing is broadcast on the planner's estimates; adaptive execution may
    # still broadcast a side after measuring it.
    assert "BroadcastExchange" not in plan


@pytest.mark.parametrize("job", [frames.frame_dedup, frames.quarantine_report, partials.merge_partial_bars,
                                 analytics.activity_sessions],
                         ids=["frame_dedup", "quarantine_report", "merge_partial_bars", "activity_sessions"])
def test_hash_aggregates_only(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "SortAggregate" not in plan and "MergingSessions" not in plan
