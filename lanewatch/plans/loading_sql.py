"""DuckDB SQL equivalents of the loading queries, over views named after the tables."""

from lanewatch.functions.text import MISSING_MARKERS
from lanewatch.plans import DEFAULT_RUN_TIME
from lanewatch.plans.preprocessing_sql import SCORECARD, STAGED_ORDERS, round_metric_sql
from lanewatch.schemas import LANE_COLUMNS

_RUN_TIME = f"TIMESTAMP '{DEFAULT_RUN_TIME}'"
_STATE_COLUMNS = ("delay_days", "is_delayed", "late_delivery_risk", "delivery_status")
_STATE_LIST = ", ".join(_STATE_COLUMNS)
_METRICS = ("total_orders", "avg_delay_days", "late_rate", "avg_quantity")
_NORMALIZED_LANE = """[coalesce(nullif(left(market, 100), ''), 'Unknown'),
    coalesce(nullif(left(order_region, 100), ''), 'Unknown'),
    coalesce(nullif(left(shipping_mode, 50), ''), 'Unknown')]"""


def _numeric_text_sql(name: str, if_infinite: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({name}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN trim({name})
        WHEN trim({name}) IN ('inf', '-inf') THEN {if_infinite} ELSE '0' END"""


def _cast_double_sql(name: str) -> str:
    value = f"try_cast({_numeric_text_sql(name, 'NULL')} AS DOUBLE)"
    return f"if(isfinite({value}), {value}, NULL) AS {name}"


def _cast_decimal_sql(name: str, precision: int, scale: int) -> str:
    unrounded = f"try_cast({_numeric_text_sql(name, 'NULL')} AS DECIMAL(38, 19))"
    return f"try_cast(round({unrounded}, {scale}) AS DECIMAL({precision}, {scale})) AS {name}"


def _cast_integer_sql(name: str, max_abs: int | None = None) -> str:
    value = f"""try_cast(trunc(try_cast({_numeric_text_sql(name, "'0'")} AS DECIMAL(38, 19))) AS BIGINT)"""
    if max_abs:
        value = f"if({value} BETWEEN -{max_abs} AND {max_abs}, {value}, NULL)::INT"
    return f"{value} AS {name}"


def _truncate_text_sql(name: str, max_length: int) -> str:
    return f"nullif(left({name}, {max_length}), '') AS {name}"


def _cast_date_sql(name: str) -> str:
    return rf"""CASE WHEN regexp_full_match({name}_str, '\d{{4}}-\d\d-\d\d')
        AND {name}_str NOT LIKE '0000%' THEN try_cast({name}_str AS DATE) END AS {name}"""


def _conform_orders_sql(staged_table: str) -> str:
    return f"""
    SELECT *, list_count([order_date, ship_date]) = 2 AND list_count([
        ship_days_real, ship_days_sched, delay_days, is_delayed, late_delivery_risk, quantity,
        discount_rate, profit_ratio, order_year, order_month]) = 10 AS is_valid
    FROM (
        SELECT DISTINCT row_id, batch_id, order_id, supplier_id,
            {_cast_date_sql("order_date")}, {_cast_date_sql("ship_date")},
            {_cast_double_sql("ship_days_real")}, {_cast_double_sql("ship_days_sched")},
            {_cast_decimal_sql("delay_days", 10, 2)},
            {_cast_integer_sql("is_delayed", 9)}, {_cast_integer_sql("late_delivery_risk", 9)},
            {_truncate_text_sql("delivery_status", 50)}, {_truncate_text_sql("order_status", 50)}, {_cast_integer_sql("quantity")},
            {_cast_decimal_sql("discount_rate", 8, 4)}, {_cast_decimal_sql("profit_ratio", 8, 4)},
            {_truncate_text_sql("product_name", 200)}, {_truncate_text_sql("category_name", 100)}, {_truncate_text_sql("market", 100)},
            {_truncate_text_sql("order_region", 100)}, {_truncate_text_sql("shipping_mode", 50)},
            {_cast_integer_sql("order_year", 9999)}, {_cast_integer_sql("order_month", 99)}
        FROM {staged_table}
    )"""


def _upsert_sql(versions_query: str, key: str, update_columns: tuple[str, ...]) -> str:
    """Build SQL for each key's first version, with ``update_columns`` from its latest version."""
    latest_values = ", ".join(
        f"last_value({name}) OVER in_turn AS {name}" for name in update_columns
    )
    return f"""
    SELECT * EXCLUDE (batch_id, row_id) REPLACE ({latest_values}) FROM ({versions_query})
    WINDOW in_turn AS (
        PARTITION BY {key} ORDER BY batch_id NULLS FIRST, row_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
    QUALIFY row_number() OVER in_turn = 1"""


CONFORMED_ORDERS = f"""
SELECT * REPLACE (coalesce(supplier_id, 0) AS supplier_id) FROM ({_conform_orders_sql("staged_orders")})
"""

_KNOWN_SUPPLIERS = """
SELECT supplier_id FROM stored_suppliers UNION SELECT supplier_id FROM staged_suppliers
"""

ACCEPTED_ROWS = f"""
SELECT * EXCLUDE (is_valid) FROM ({_conform_orders_sql("staged_orders")})
WHERE is_valid AND supplier_id IN ({_KNOWN_SUPPLIERS})
"""

REJECTED_ROWS = f"""
SELECT row_id, batch_id, order_id,
       CASE WHEN order_date IS NULL OR ship_date IS NULL THEN 'bad_date'
            WHEN NOT is_valid THEN 'number_out_of_range'
            WHEN supplier_id IS NULL THEN 'missing_supplier' ELSE 'unknown_supplier' END AS reason
FROM ({_conform_orders_sql("staged_orders")}) ANTI JOIN ({ACCEPTED_ROWS}) USING (row_id)
"""

_ORDER_VERSIONS = f"""
SELECT * FROM stored_orders
UNION ALL BY NAME SELECT *, {_RUN_TIME} AS created_at FROM ({ACCEPTED_ROWS})
"""

LOADED_ORDERS = _upsert_sql(_ORDER_VERSIONS, "order_id", _STATE_COLUMNS)

_SUPPLIER_VERSIONS = f"""
SELECT * FROM stored_suppliers UNION ALL BY NAME
SELECT * REPLACE (
    {_truncate_text_sql("market", 100)}, {_truncate_text_sql("order_region", 100)}, {_truncate_text_sql("shipping_mode", 50)}
), {_RUN_TIME} AS created_at FROM staged_suppliers
"""

LOADED_SUPPLIERS = _upsert_sql(_SUPPLIER_VERSIONS, "supplier_id", _METRICS)

FIRST_LOAD_COUNTS = f"""
SELECT unnest([1, 2]) AS run_no, * FROM (
    SELECT 'suppliers' AS table_name, count(DISTINCT supplier_id) AS row_count FROM staged_suppliers
    UNION ALL
    SELECT 'orders', count(DISTINCT order_id) FROM ({_conform_orders_sql("staged_orders")})
    WHERE is_valid AND supplier_id IN (SELECT supplier_id FROM staged_suppliers)
    UNION ALL
    SELECT 'anomaly_results', 0
)
"""

_STORED_LANES = f"""
SELECT {_NORMALIZED_LANE} AS lane, min(supplier_id) AS stored_id FROM stored_suppliers GROUP BY ALL
"""


def _stable_id_sql(order_by: str) -> str:
    return f"""coalesce(stored_id, (SELECT coalesce(max(supplier_id), 0) FROM stored_suppliers)
        + row_number() OVER (PARTITION BY stored_id ORDER BY {order_by}))"""


MERGED_ORDERS = f"""
WITH lanes AS (
    SELECT lane, {_stable_id_sql("lane")} AS lasting_id
    FROM (SELECT DISTINCT {_NORMALIZED_LANE} AS lane FROM ({SCORECARD}))
    LEFT JOIN ({_STORED_LANES}) USING (lane)
), as_text AS (
    SELECT 0 AS row_id, 0 AS batch_id, order_id, lasting_id AS supplier_id,
           COLUMNS(* EXCLUDE (order_id, supplier_id))::VARCHAR
    FROM ({STAGED_ORDERS}) JOIN lanes ON lane = {_NORMALIZED_LANE}
), fresh AS (SELECT * FROM ({_conform_orders_sql("as_text")}) WHERE is_valid)
SELECT s.order_id, s.supplier_id, s.order_date, s.quantity,
       {", ".join(f"if(f.is_valid, f.{name}, s.{name}) AS {name}" for name in _STATE_COLUMNS)},
       if(f.is_valid, 'matched', 'untouched') AS load_action
FROM stored_orders s LEFT JOIN fresh f USING (order_id)
UNION ALL
SELECT order_id, supplier_id, order_date, quantity, {_STATE_LIST}, 'inserted'
FROM fresh ANTI JOIN stored_orders USING (order_id)
"""


def _key_violations_sql(table: str, key: str, batch_id: str = "NULL::BIGINT") -> str:
    return f"""SELECT '{table}.{key}' AS key_name, {batch_id} AS batch_id, {key} AS key_value,
        count(*) AS n_rows, count(DISTINCT whole_row) AS n_distinct_rows
    FROM {table} whole_row GROUP BY ALL HAVING count(*) > 1 OR {key} IS NULL"""


PRIMARY_KEY_VIOLATIONS = " UNION ALL ".join(
    [
        _key_violations_sql("stored_suppliers", "supplier_id"),
        _key_violations_sql("stored_orders", "order_id"),
        _key_violations_sql("stored_anomalies", "result_id"),
        _key_violations_sql("stored_anomalies", "order_id"),
        _key_violations_sql("staged_orders", "order_id", "batch_id"),
        _key_violations_sql("staged_suppliers", "supplier_id", "batch_id"),
    ]
)

FOREIGN_KEY_VIOLATIONS = f"""
SELECT 'stored_orders' AS child_table, order_id AS child_id, supplier_id AS missing_key
FROM stored_orders ANTI JOIN stored_suppliers USING (supplier_id) WHERE supplier_id IS NOT NULL
UNION ALL
SELECT 'stored_anomalies', result_id, order_id
FROM stored_anomalies ANTI JOIN stored_orders USING (order_id) WHERE order_id IS NOT NULL
UNION ALL
SELECT DISTINCT 'staged_orders', row_id, coalesce(supplier_id, 0)
FROM staged_orders ANTI JOIN ({_KNOWN_SUPPLIERS}) USING (supplier_id)
"""

DERIVED_COLUMN_VIOLATIONS = """
SELECT order_id, 'delay' AS rule_name FROM stored_orders
WHERE abs(delay_days - (ship_days_real - ship_days_sched)) > 0.006
UNION ALL
SELECT order_id, 'flag' FROM stored_orders
WHERE (delay_days > 0 AND is_delayed <> 1) OR (delay_days <= 0 AND is_delayed <> 0)
UNION ALL
SELECT order_id, 'period' FROM stored_orders
WHERE order_year <> year(order_date) OR order_month <> month(order_date)
UNION ALL
SELECT order_id, 'lane' FROM stored_orders o JOIN stored_suppliers s USING (supplier_id)
WHERE o.market <> s.market OR o.order_region <> s.order_region OR o.shipping_mode <> s.shipping_mode
"""

_STAGED_LANES = f"""
SELECT batch_id, supplier_id, arg_max({_NORMALIZED_LANE}, row_id) AS lane
FROM staged_suppliers GROUP BY ALL
"""

SUPPLIER_ID_DRIFT = f"""
SELECT batch_id, supplier_id, stored_id AS right_supplier_id, count(DISTINCT order_id) AS n_orders
FROM ({_STAGED_LANES})
JOIN (SELECT supplier_id, {_NORMALIZED_LANE} AS own_lane FROM stored_suppliers) USING (supplier_id)
LEFT JOIN ({_STORED_LANES}) USING (lane)
LEFT JOIN staged_orders USING (batch_id, supplier_id)
WHERE lane <> own_lane GROUP BY ALL
"""

STABLE_SUPPLIER_IDS = f"""
WITH named AS ({_STAGED_LANES}), lanes AS (
    SELECT lane, {_stable_id_sql("first_batch, lane")} AS stable_supplier_id,
           stored_id IS NULL AS is_new_lane
    FROM (SELECT lane, min(batch_id) AS first_batch FROM named GROUP BY lane)
    LEFT JOIN ({_STORED_LANES}) USING (lane)
)
SELECT DISTINCT row_id, order_id, stable_supplier_id, is_new_lane
FROM staged_orders LEFT JOIN named USING (batch_id, supplier_id) LEFT JOIN lanes USING (lane)
"""

_TRANSITIONS = f"""
SELECT order_id, batch_id, row_id, {_STATE_LIST}, row_number() OVER in_turn = 1 AS is_first,
       {" OR ".join(f"{name} IS DISTINCT FROM lag({name}) OVER in_turn" for name in _STATE_COLUMNS)}
           AS differs
FROM ({_ORDER_VERSIONS})
WINDOW in_turn AS (PARTITION BY order_id ORDER BY batch_id NULLS FIRST, row_id)
"""

CHANGE_COUNTS = f"""
SELECT batch_id, count(*) AS n_rows, count(*) - count(DISTINCT row_id) AS n_copies,
       count(DISTINCT row_id) FILTER (is_first IS NULL) AS n_rejected,
       count(DISTINCT row_id) FILTER (is_first) AS n_inserted,
       count(DISTINCT row_id) FILTER (NOT is_first AND differs) AS n_changed,
       count(DISTINCT row_id) FILTER (NOT is_first AND NOT differs) AS n_unchanged
FROM staged_orders LEFT JOIN ({_TRANSITIONS}) USING (batch_id, row_id) GROUP BY batch_id
"""

DELIVERY_HISTORY = f"""
SELECT order_id, (row_number() OVER in_turn)::INT AS version_no, {_STATE_LIST},
       batch_id AS from_batch_id, lead(batch_id) OVER in_turn AS to_batch_id
FROM ({_TRANSITIONS}) WHERE is_first OR differs
WINDOW in_turn AS (PARTITION BY order_id ORDER BY batch_id NULLS FIRST, row_id)
"""


def _refresh_metric_sql(name: str, agg_expr: str, precision: int) -> str:
    recomputed = f"try_cast({round_metric_sql(agg_expr)} AS DECIMAL({precision}, 2))"
    return f"if(count(order_id) = 0, any_value({name}), {recomputed}) AS {name}"


REFRESHED_SUPPLIERS = f"""
SELECT supplier_id, s.market, s.order_region, s.shipping_mode,
    if(count(order_id) = 0, any_value(total_orders), count(order_id)) AS total_orders,
    {_refresh_metric_sql("avg_delay_days", "sum(delay_days * 100)::DOUBLE / (count(delay_days) * 100)", 10)},
    {_refresh_metric_sql("late_rate", "sum(is_delayed)::DOUBLE / count(is_delayed) * 100", 6)},
    {_refresh_metric_sql("avg_quantity", "sum(quantity)::DOUBLE / count(quantity)", 10)}, s.created_at
FROM stored_suppliers s LEFT JOIN stored_orders USING (supplier_id) GROUP BY ALL
"""

PUBLISHED_FEATURES = """
SELECT order_id, delay_days, quantity, discount_rate, profit_ratio FROM stored_orders
WHERE supplier_id IS NULL OR supplier_id IN (SELECT supplier_id FROM stored_suppliers)
"""


def _nullify_markers_sql(*names: str) -> str:
    return ", ".join(
        f"if({name} IN {MISSING_MARKERS}, NULL, {name}) AS {name}" for name in names
    )


ROUND_TRIP_ORDERS = f"""
SELECT order_id, supplier_id, strftime(order_date, '%Y-%m-%d') AS order_date_str,
       strftime(ship_date, '%Y-%m-%d') AS ship_date_str, ship_days_real, ship_days_sched,
       delay_days, is_delayed, late_delivery_risk,
       {_nullify_markers_sql("delivery_status", "order_status")}, quantity, discount_rate, profit_ratio,
       {_nullify_markers_sql("product_name", "category_name", *LANE_COLUMNS)}, order_year, order_month
FROM stored_orders
"""
