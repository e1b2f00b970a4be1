"""Analytics jobs against DuckDB statements, plus brute-force checks where SQL cannot state them."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tradeflow.plans import analytics as A
from tradeflow.plans import bar_analytics as BA
from tradeflow.plans import bars as PB
from tests.support import assert_same_rows, duckdb_rows

CASES = [
    ("activity_sessions", A.activity_sessions, A.ACTIVITY_SESSIONS_SQL),
    ("arrival_latency_stats", A.arrival_latency_stats, A.ARRIVAL_LATENCY_STATS_SQL),
    ("ohlc_candles", A.ohlc_candles, A.OHLC_CANDLES_SQL),
    ("candle_gap_fill", A.candle_gap_fill, A.CANDLE_GAP_FILL_SQL),
    ("cumulative_volume_delta", A.cumulative_volume_delta, A.CUMULATIVE_VOLUME_DELTA_SQL),
    ("feed_gaps", A.feed_gaps, A.FEED_GAPS_SQL),
    ("late_trade_report", A.late_trade_report, A.LATE_TRADE_REPORT_SQL),
    ("market_share", A.market_share, A.MARKET_SHARE_SQL),
    ("order_flow_imbalance", A.order_flow_imbalance, A.ORDER_FLOW_IMBALANCE_SQL),
    ("out_of_order_trades", A.out_of_order_trades, A.OUT_OF_ORDER_TRADES_SQL),
    ("sliding_vwap", A.sliding_vwap, A.SLIDING_VWAP_SQL),
    ("symbol_daily_summary", A.symbol_daily_summary, A.SYMBOL_DAILY_SUMMARY_SQL),
    ("top_symbols_by_notional", A.top_symbols_by_notional, A.TOP_SYMBOLS_BY_NOTIONAL_SQL),
    ("trade_size_histogram", A.trade_size_histogram, A.TRADE_SIZE_HISTOGRAM_SQL),
    ("trade_vwap_slippage", A.trade_vwap_slippage, A.TRADE_VWAP_SLIPPAGE_SQL),
    ("trailing_volume", A.trailing_volume, A.TRAILING_VOLUME_SQL),
    ("trade_id_gaps", A.trade_id_gaps, A.TRADE_ID_GAPS_SQL),
    ("effective_spread", A.effective_spread, A.EFFECTIVE_SPREAD_SQL),
    ("vwap_bands", A.vwap_bands, A.VWAP_BANDS_SQL),
    ("bar_gap_report", BA.bar_gap_report, BA.BAR_GAP_REPORT_SQL),
    ("direction_streaks", BA.direction_streaks, BA.DIRECTION_STREAKS_SQL),
    ("momentum_pattern_events", BA.momentum_pattern_events, BA.MOMENTUM_PATTERN_EVENTS_SQL),
    ("realized_volatility", BA.realized_volatility, BA.REALIZED_VOLATILITY_SQL),
    ("volume_anomaly_scores", BA.volume_anomaly_scores, BA.VOLUME_ANOMALY_SCORES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_analytics_job_matches_sql(spark, request, which, name, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), base, sql)


def test_approx_distinct_within_bounds(spark, odd_dir):
    got = {(r.symbol, r.day): (r.rows, r.distinct_ids) for r in A.approx_distinct_trades(spark, odd_dir).collect()}
    _, exact = duckdb_rows(odd_dir, "SELECT symbol, CAST(arrival_ts AS DATE), count(*), count(DISTINCT agg_trade_id) "
                                    "FROM trade_log WHERE symbol IS NOT NULL GROUP BY ALL")
    assert len(got) == len(exact)
    within_10 = 0
    for sym, day, rows, distinct in exact:
        g_rows, g_distinct = got[(sym, day)]
        assert g_rows == rows
        assert abs(g_distinct - distinct) <= 0.25 * distinct
        within_10 += abs(g_distinct - distinct) <= 0.10 * distinct
    assert within_10 >= 0.95 * len(exact)


def test_approx_quantiles_are_rank_close(spark, sf_small):
    got = A.approx_price_quantiles(spark, sf_small).collect()
    _, rows = duckdb_rows(sf_small, "SELECT symbol, date_trunc('hour', arrival_ts), price FROM trade_log "
                                    "WHERE symbol IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL")
    groups = {}
    for sym, hour, price in rows:
        groups.setdefault((sym, hour.replace(tzinfo=None)), []).append(price)
    assert len(got) == len(groups)
    for r in got:
        prices = sorted(groups[(r.symbol, r.hour_start)])
        n = len(prices)
        assert r.trades == n
        for q, value in ((0.5, r.p50), (0.99, r.p99)):
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_ewma_matches_sequential_recurrence(spark, sf_small):
    alpha = 0.2
    got = BA.ewma_bar_price(spark, sf_small, alpha).toPandas()
    bars = PB.enriched_bars(spark, sf_small).where(F.col("quantity") > 0).toPandas()
    assert len(got) == len(bars)
    for sym, grp in bars.sort_values("bucket_start_ms").groupby("symbol"):
        state = None
        expected = []
        for v in grp["vwap"].astype(float):
            state = v if state is None else alpha * v + (1 - alpha) * state
            expected.append(state)
        mine = got[got.symbol == sym].sort_values("bucket_start_ms")["ewma"].tolist()
        assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(mine, expected))
        assert len(mine) == len(expected)


def test_running_sum_spans_chunks(spark):
    from tradeflow.operators import sequences as S
    rows = [(i, "A" if i % 3 else "B", float(i)) for i in range(1, 200)]
    df = spark.createDataFrame(rows, "seq long, k string, v double")
    out = S.running_sum(df, ["k"], "seq", "v", F.floor(F.col("seq") / 7), "total").toPandas()
    pdf = pd.DataFrame(rows, columns=["seq", "k", "v"]).sort_values("seq")
    pdf["expected"] = pdf.groupby("k")["v"].cumsum()
    merged = out.merge(pdf, on="seq")
    assert (merged["total"] == merged["expected"]).all()


def test_utc_days_do_not_follow_the_session_zone(spark, sf_small):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert_same_rows(A.market_share(spark, sf_small), sf_small, A.MARKET_SHARE_SQL)
        assert_same_rows(A.cumulative_volume_delta(spark, sf_small), sf_small,
                         A.CUMULATIVE_VOLUME_DELTA_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
