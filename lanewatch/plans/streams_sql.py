"""DuckDB SQL equivalents of the final streaming outputs, run on views named after the tables."""

from lanewatch.plans.detection_sql import (
    FEATURE_LIST,
    ORDER_SCORES,
    RISK_LEVEL,
    score_threshold_sql,
    scores_sql,
)
from lanewatch.plans.loading_sql import LOADED_ORDERS
from lanewatch.plans.preprocessing_sql import USABLE_LINES

FIRST_LINES = f"""
SELECT order_id, line_id, ordered_at AS order_date, market, order_region, shipping_mode,
       delay_days, is_delayed
FROM ({USABLE_LINES}) WHERE is_first
"""

LIVE_SCORECARD = f"""
SELECT market, order_region, shipping_mode, count(*) AS total_orders,
       avg(delay_days) AS avg_delay_days, 100 * avg(is_delayed) AS late_rate,
       avg(quantity) AS avg_quantity
FROM ({USABLE_LINES}) GROUP BY ALL
"""

DAILY_LATE_RATE = f"""
SELECT market, shipped_at::DATE AS ship_day, count(*) AS n_lines,
       count(*) FILTER (is_delayed = 1) AS n_delayed, 100 * avg(is_delayed) AS late_pct,
       count(*) FILTER (received_at::DATE - shipped_at::DATE > 7) AS n_stragglers
FROM ({USABLE_LINES}) GROUP BY ALL
"""

LIVE_ORDERS = f"SELECT * EXCLUDE (created_at) FROM ({LOADED_ORDERS})"

LINE_ALERTS = f"""
WITH scores AS ({ORDER_SCORES}), lines AS ({USABLE_LINES})
SELECT *, {RISK_LEVEL} AS risk_level
FROM (
    SELECT line_id, order_id, raw_score - {score_threshold_sql("scores")} AS anomaly_score
    FROM ({scores_sql(f"SELECT line_id AS id, {FEATURE_LIST} AS x FROM lines")})
    JOIN lines ON line_id = id
)
WHERE anomaly_score < 0
"""
