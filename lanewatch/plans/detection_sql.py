"""DuckDB SQL equivalents of the saved-forest queries, over views named after the tables.

Scores are computed by traversing each tree for each row. Queries that fit a model have no SQL.
"""

from lanewatch.plans import DEFAULT_RUN_TIME
from lanewatch.schemas import FEATURES

FEATURE_LIST = f"[{', '.join(f'coalesce({name}, 0)::DOUBLE' for name in FEATURES)}]"
_FEATURE_NAMES = str(list(FEATURES))


def _average_path_length_sql(n_rows: str) -> str:
    return f"""CASE WHEN {n_rows} <= 2 THEN {n_rows} - 1
        ELSE 2 * (ln({n_rows} - 1) + 0.5772156649) - 2 * ({n_rows} - 1) / {n_rows} END"""


def scores_sql(features_query: str, n_trees: int | None = None) -> str:
    """Build SQL for id, mean_path and raw_score from a query with an id and a feature list x."""
    limit = f"LIMIT {n_trees}" if n_trees else ""
    return f"""
    WITH RECURSIVE walk AS (
        SELECT id, x, 1 AS node_no, unnest((
            SELECT list(tree_id) FROM (SELECT DISTINCT tree_id FROM saved_forest ORDER BY 1 {limit})
        )) AS tree_id FROM ({features_query})
        UNION ALL
        SELECT id, x, 2 * node_no + (x[feature_no + 1] > threshold)::INT, tree_id
        FROM walk JOIN saved_forest USING (tree_id, node_no) WHERE feature_no >= 0
    )
    SELECT id, sum((node_depth + {_average_path_length_sql("n_rows")})::DECIMAL(18, 14))::DOUBLE / count(*)
               AS mean_path,
           -pow(2, -mean_path / {_average_path_length_sql("256")}) AS raw_score
    FROM walk JOIN saved_forest USING (tree_id, node_no) WHERE feature_no < 0 GROUP BY id"""


def score_threshold_sql(scores_table: str, pct: int = 5) -> str:
    """Build SQL for the interpolated ``pct``-th percentile of raw scores in ``scores_table``."""
    return f"""(
    SELECT sorted[place // 100 + 1]
           + place % 100 / 100 * (sorted[(place + 99) // 100 + 1] - sorted[place // 100 + 1])
    FROM (
        SELECT list(raw_score ORDER BY raw_score) AS sorted, {pct} * (count(*) - 1) AS place
        FROM {scores_table}
    ))"""


RISK_LEVEL = """CASE WHEN anomaly_score < -0.15 THEN 'HIGH' WHEN anomaly_score < -0.08 THEN 'MEDIUM'
    WHEN anomaly_score < 0 THEN 'LOW' ELSE 'NORMAL' END"""

ORDER_POINTS = f"SELECT order_id AS id, {FEATURE_LIST} AS x FROM stored_orders"

ORDER_SCORES = (
    f"SELECT id AS order_id, mean_path, raw_score FROM ({scores_sql(ORDER_POINTS)})"
)

ORDER_TIERS = f"""
WITH scores AS ({ORDER_SCORES})
SELECT *, (anomaly_score < 0)::INT AS is_anomaly, {RISK_LEVEL} AS risk_level
FROM (SELECT order_id, raw_score - {score_threshold_sql("scores")} AS anomaly_score FROM scores)
"""

TIER_COUNTS = f"""
WITH tiers AS ({ORDER_TIERS})
SELECT risk_level, count(order_id) AS n_orders,
       (SELECT count(*) FROM tiers WHERE is_anomaly = 1) AS n_flagged,
       (SELECT 100 * avg(is_anomaly) FROM tiers) AS flagged_pct
FROM (SELECT unnest(['HIGH', 'MEDIUM', 'LOW', 'NORMAL']) AS risk_level)
LEFT JOIN tiers USING (risk_level) GROUP BY risk_level
"""

REPLACED_RESULTS = f"""
SELECT (SELECT greatest(max(result_id), 0) FROM stored_anomalies)
           + row_number() OVER (ORDER BY order_id) AS result_id,
       order_id, anomaly_score::DECIMAL(10, 6) AS anomaly_score, is_anomaly, risk_level,
       coalesce(delay_days, 0)::DECIMAL(10, 2) AS delay_days, coalesce(quantity, 0) AS quantity,
       coalesce(discount_rate, 0)::DECIMAL(8, 4) AS discount_rate,
       coalesce(profit_ratio, 0)::DECIMAL(8, 4) AS profit_ratio,
       TIMESTAMP '{DEFAULT_RUN_TIME}' AS detected_at
FROM ({ORDER_TIERS}) JOIN stored_orders USING (order_id) WHERE is_anomaly = 1
"""

RUN_CHANGES = f"""
SELECT order_id, earlier.risk_level AS old_level, fresh.risk_level AS new_level,
       CASE WHEN fresh.order_id IS NULL THEN 'gone' WHEN earlier.order_id IS NULL THEN 'new'
            WHEN fresh.is_anomaly = 0 THEN 'cleared' WHEN old_level = new_level THEN 'same'
            ELSE 'moved' END AS change_kind
FROM ({ORDER_TIERS}) fresh FULL JOIN (
    SELECT DISTINCT ON (order_id) * FROM stored_anomalies
    WHERE order_id IS NOT NULL ORDER BY result_id DESC
) earlier USING (order_id)
WHERE earlier.order_id IS NOT NULL OR fresh.is_anomaly = 1
"""

CONTAMINATION_SWEEP = f"WITH scores AS ({ORDER_SCORES}) " + " UNION ALL ".join(
    f"""SELECT {pct} AS contamination_pct, max(cut) AS score_offset,
            count(*) FILTER (gap < 0) AS n_flagged, count(*) FILTER (gap < -0.15) AS n_high,
            count(*) FILTER (gap >= -0.15 AND gap < -0.08) AS n_medium,
            count(*) FILTER (gap >= -0.08 AND gap < 0) AS n_low
        FROM (SELECT cut, raw_score - cut AS gap
              FROM (SELECT raw_score, {score_threshold_sql("scores", pct)} AS cut FROM scores))"""
    for pct in (1, 2, 5, 10)
)

SIZE_CONVERGENCE = f"WITH whole AS ({scores_sql(ORDER_POINTS)}) " + " UNION ALL ".join(
    f"""(WITH part AS ({scores_sql(ORDER_POINTS, n_trees)})
        SELECT {n_trees} AS n_trees, count(*) FILTER (by_part) AS n_flagged,
               count(*) FILTER (by_part AND by_whole) AS n_shared,
               avg(gap) AS mean_abs_diff, max(gap) AS max_abs_diff
        FROM (SELECT part.raw_score < {score_threshold_sql("part")} AS by_part,
                     whole.raw_score < {score_threshold_sql("whole")} AS by_whole,
                     abs(part.raw_score - whole.raw_score) AS gap
              FROM part JOIN whole USING (id)))""" for n_trees in (25, 50, 100, 150)
)

_FEATURE_VALUES = f"""
SELECT order_id, order_date, {FEATURE_LIST} AS x, unnest([1, 2, 3, 4]) AS place,
       unnest({_FEATURE_NAMES}) AS feature_name, unnest({FEATURE_LIST}) AS feature_value
FROM stored_orders
"""

FLAG_EXPLANATIONS = f"""
WITH scores AS ({ORDER_SCORES}), cases AS (
    SELECT * EXCLUDE (x), [order_id, place] AS id,
           x[:place - 1] || [typical_value] || x[place + 1:] AS x
    FROM (SELECT *, median(feature_value) OVER (PARTITION BY place) AS typical_value
          FROM ({_FEATURE_VALUES}))
    JOIN scores USING (order_id) WHERE raw_score < {score_threshold_sql("scores")}
)
SELECT order_id, feature_name, feature_value, typical_value,
       changed.raw_score - cases.raw_score AS score_gain,
       row_number() OVER (PARTITION BY order_id ORDER BY score_gain DESC, place) = 1
           AS is_main_cause
FROM cases JOIN ({scores_sql("FROM cases")}) changed USING (id)
"""

_Z_SCORE = """if(min({0}) OVER () = max({0}) OVER (), 0,
    ({0} - avg({0}) OVER ()) / stddev_pop({0}) OVER ()) AS z_{1}"""

STANDARDIZED_FEATURES = f"""
SELECT id AS order_id,
       {", ".join(_Z_SCORE.format(f"x[{i}]", name) for i, name in enumerate(FEATURES, start=1))}
FROM ({ORDER_POINTS})
"""

MONTHLY_DRIFT = f"""
WITH placed AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start, feature_name, feature_value,
           rank() OVER (PARTITION BY place ORDER BY feature_value) - 1 AS n_smaller,
           count(*) OVER (PARTITION BY place) AS n
    FROM ({_FEATURE_VALUES}) WHERE order_date IS NOT NULL
), binned AS (
    -- Edge k lies below a value exactly if at least k tenths of the values are smaller.
    SELECT *, 10 * n_smaller // n AS bin FROM placed
), overall AS (
    SELECT feature_name, bin, count(*) / any_value(n) AS overall_share FROM binned GROUP BY ALL
), months AS (
    SELECT month_start, feature_name, count(*) AS n_orders, avg(feature_value) AS mean_value
    FROM binned GROUP BY ALL
), cells AS (SELECT month_start, feature_name, bin, count(*) AS n_in_bin FROM binned GROUP BY ALL)
SELECT month_start, feature_name, n_orders, mean_value,
       sum(abs(coalesce(n_in_bin, 0) / n_orders - overall_share)) / 2 AS drift
FROM months JOIN overall USING (feature_name) LEFT JOIN cells USING (month_start, feature_name, bin)
GROUP BY ALL
"""
