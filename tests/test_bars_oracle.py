"""Bar jobs against their DuckDB statements on the small and the odd tables."""

import pytest

from tradeflow.plans import bars as P
from tests.support import assert_same_rows

CASES = [
    ("enriched_bars", P.enriched_bars, P.ENRICHED_BARS_SQL),
    ("hourly_bars", P.hourly_bars, P.HOURLY_BARS_SQL),
    ("event_time_bars", P.event_time_bars, P.EVENT_TIME_BARS_SQL),
    ("deduplicated_bars", P.deduplicated_bars, P.DEDUPLICATED_BARS_SQL),
    ("bar_rollup_levels", P.bar_rollup_levels, P.BAR_ROLLUP_LEVELS_SQL),
    ("keyed_tumbling_window", P.keyed_tumbling_window, P.KEYED_TUMBLING_WINDOW_SQL),
    ("total_quantity", P.total_quantity, P.TOTAL_QUANTITY_SQL),
    ("total_notional", P.total_notional, P.TOTAL_NOTIONAL_SQL),
    ("side_volumes", P.side_volumes, P.SIDE_VOLUMES_SQL),
    ("last_price", P.last_price, P.LAST_PRICE_SQL),
    ("trade_time_span", P.trade_time_span, P.TRADE_TIME_SPAN_SQL),
    ("vwap", P.vwap, P.VWAP_SQL),
    ("dominant_direction", P.dominant_direction, P.DOMINANT_DIRECTION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_bar_job_matches_sql(spark, request, which, name, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), base, sql)
