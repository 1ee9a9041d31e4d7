"""DuckDB SQL equivalents of the preprocessing queries, run on views named after the tables."""

_LANE_COLUMNS = "market, order_region, shipping_mode"
_FILLED_LANE = """coalesce(market, 'Unknown') AS market,
    coalesce(order_region, 'Unknown') AS order_region,
    coalesce(shipping_mode, 'Unknown') AS shipping_mode"""
_DOUBLE_COLUMNS = (
    "ship_days_real",
    "ship_days_sched",
    "quantity",
    "discount_rate",
    "profit_ratio",
)
_INTEGER_COLUMNS = ("order_id", "late_delivery_risk", "customer_id")
_LABEL_COLUMNS = (
    "delivery_status",
    "order_status",
    "product_name",
    "category_name",
    "customer_segment",
)


def _parse_export_timestamp_sql(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d')
        AND {text} NOT LIKE '%/0000 %' THEN try_strptime({text}, '%m/%d/%Y %H:%M') END"""


def round_metric_sql(value: str) -> str:
    """Return SQL that rounds half to even at two decimal places, using double arithmetic."""
    return f"round_even(({value}) * 100, 0) / 100"


_LINES = f"""
SELECT *, CASE
    WHEN order_id IS NULL OR order_date IS NULL OR ship_date IS NULL OR delay_days IS NULL
        THEN 'incomplete'
    WHEN ordered_at IS NULL OR shipped_at IS NULL THEN 'bad_date' END AS reason
FROM (
    SELECT *, {_parse_export_timestamp_sql("order_date")} AS ordered_at, {_parse_export_timestamp_sql("ship_date")} AS shipped_at,
           ship_days_real - ship_days_sched AS delay_days,
           (ship_days_real > ship_days_sched)::INT AS is_delayed
    FROM (
        SELECT * REPLACE ({", ".join(f"if(isnan({x}), NULL, {x}) AS {x}" for x in _DOUBLE_COLUMNS)})
        FROM order_lines
    )
)
"""

COMPLETE_LINES = f"SELECT * FROM ({_LINES}) WHERE reason IS DISTINCT FROM 'incomplete'"

USABLE_LINES = f"""
SELECT * REPLACE ({_FILLED_LANE}), line_id = min(line_id) OVER (PARTITION BY order_id) AS is_first
FROM ({_LINES}) WHERE reason IS NULL
"""

CLEAN_LINES = f"""
WITH complete AS ({COMPLETE_LINES})
SELECT line_id, order_id, ordered_at AS order_date, shipped_at AS ship_date,
       ship_days_real, ship_days_sched, late_delivery_risk, delivery_status,
       coalesce(quantity, (SELECT median(quantity) FROM complete)) AS quantity,
       coalesce(discount_rate, (SELECT median(discount_rate) FROM complete)) AS discount_rate,
       coalesce(profit_ratio, (SELECT median(profit_ratio) FROM complete)) AS profit_ratio,
       product_name, category_name, market, order_region, order_status, shipping_mode,
       customer_id, customer_segment, delay_days, is_delayed,
       year(ordered_at)::INT AS order_year, month(ordered_at)::INT AS order_month
FROM (
    SELECT * REPLACE ({", ".join(f"coalesce({name}, 'Unknown') AS {name}" for name in _LABEL_COLUMNS)})
    FROM ({USABLE_LINES})
)
"""

SCORECARD = f"""
SELECT row_number() OVER (ORDER BY {_LANE_COLUMNS}) AS supplier_id, {_LANE_COLUMNS}, count(*) AS total_orders,
       {round_metric_sql("avg(delay_days)")} AS avg_delay_days,
       {round_metric_sql("sum(is_delayed)::DOUBLE / count(*) * 100")} AS late_rate,
       {round_metric_sql("avg(quantity)")} AS avg_quantity
FROM ({CLEAN_LINES}) GROUP BY {_LANE_COLUMNS}
"""

STAGED_ORDERS = f"""
SELECT order_id, supplier_id, strftime(order_date, '%Y-%m-%d') AS order_date_str,
       strftime(ship_date, '%Y-%m-%d') AS ship_date_str, ship_days_real, ship_days_sched,
       delay_days, is_delayed, late_delivery_risk, delivery_status, order_status, quantity,
       discount_rate, profit_ratio, product_name, category_name, {_LANE_COLUMNS}, order_year, order_month
FROM ({CLEAN_LINES}) JOIN ({SCORECARD}) USING ({_LANE_COLUMNS})
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_id) = 1
"""

CLEANING_AUDIT = f"""
SELECT count(*) AS rows_read,
       count(*) FILTER (reason = 'incomplete') AS dropped_incomplete,
       count(*) FILTER (reason = 'bad_date') AS dropped_bad_date,
       count(*) FILTER (reason IS NULL) - count(DISTINCT order_id) FILTER (reason IS NULL)
           AS dropped_further_lines,
       count(DISTINCT order_id) FILTER (reason IS NULL) AS orders_kept
FROM ({_LINES})
"""

DROPPED_LINES = f"""
SELECT line_id, order_id, reason,
       CASE reason WHEN 'incomplete' THEN concat_ws(',',
           if(order_id IS NULL, 'order_id', NULL), if(order_date IS NULL, 'order_date', NULL),
           if(ship_date IS NULL, 'ship_date', NULL),
           if(ship_days_real IS NULL, 'ship_days_real', NULL),
           if(ship_days_sched IS NULL, 'ship_days_sched', NULL))
       ELSE concat_ws(',',
           if(ordered_at IS NULL, 'order_date', NULL), if(shipped_at IS NULL, 'ship_date', NULL))
       END AS bad_columns,
       if(order_id IS NULL, NULL, bool_and(reason IS NOT NULL) OVER (PARTITION BY order_id))
           AS is_order_lost
FROM ({_LINES}) QUALIFY reason IS NOT NULL
"""

FILL_MEDIANS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, median({name}) AS median_value, count({name}) AS n_present,
               count(*) - count({name}) AS n_filled FROM ({COMPLETE_LINES})"""
    for name in ("quantity", "discount_rate", "profit_ratio")
)

DELIVERY_KPIS = f"""
SELECT count(*) FILTER (is_first) AS n_orders, count(DISTINCT ({_LANE_COLUMNS})) AS n_suppliers,
       round_even(1000 * sum(is_delayed) FILTER (is_first) / n_orders, 0) / 10 AS late_pct,
       round_even(100 * sum(delay_days) FILTER (is_first) / n_orders, 0) / 100 AS avg_delay_days
FROM ({USABLE_LINES})
"""

LINES_WITH_SUPPLIERS = f"""
SELECT line_id, order_id, {_LANE_COLUMNS}, min(supplier_id) AS supplier_id
FROM (SELECT line_id, order_id, {_FILLED_LANE} FROM order_lines)
LEFT JOIN (SELECT supplier_id, {_FILLED_LANE} FROM stored_suppliers) USING ({_LANE_COLUMNS})
GROUP BY ALL
"""


def _column_profile_sql(
    name: str, number: str = "NULL::DOUBLE", text: str = "NULL::VARCHAR"
) -> str:
    return f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS n_missing,
        count(DISTINCT {name}) AS n_distinct, min({number}) AS min_value,
        max({number}) AS max_value, max(length({text}))::INT AS max_length FROM lines"""


_TEXT_COLUMNS = ("order_date", "ship_date", *_LABEL_COLUMNS, *_LANE_COLUMNS.split(", "))
LINE_PROFILE = f"WITH lines AS ({_LINES}) " + " UNION ALL ".join(
    [_column_profile_sql(name) for name in _INTEGER_COLUMNS]
    + [_column_profile_sql(name, number=name) for name in _DOUBLE_COLUMNS]
    + [_column_profile_sql(name, text=name) for name in _TEXT_COLUMNS]
)

FIRST_LINE_LOSS = f"""
SELECT order_id, count(*) AS n_lines, count(DISTINCT ({_LANE_COLUMNS})) AS n_lanes,
       max(quantity) FILTER (is_first) AS first_quantity, sum(quantity) AS total_quantity,
       max(delay_days) FILTER (is_first) AS first_delay, max(delay_days) AS max_delay,
       max_delay > 0 AND NOT first_delay > 0 AS hides_delay
FROM ({USABLE_LINES}) GROUP BY order_id HAVING count(*) > 1
"""

LATE_RATE_BY_GRAIN = f"""
SELECT {_LANE_COLUMNS}, count(*) AS n_lines, 100 * avg(is_delayed) AS line_late_pct,
       count(*) FILTER (is_first) AS n_orders,
       100 * avg(is_delayed) FILTER (is_first) AS order_late_pct
FROM ({USABLE_LINES}) GROUP BY {_LANE_COLUMNS}
"""

CUSTOMER_EXPOSURE = f"""
WITH placed AS (
    SELECT customer_id, delay_days, is_delayed,
           row_number() OVER (PARTITION BY customer_id ORDER BY ordered_at, order_id) AS place
    FROM ({USABLE_LINES}) WHERE is_first AND customer_id IS NOT NULL
), runs AS (
    SELECT *, place - max(if(is_delayed = 1, 0, place))
                      OVER (PARTITION BY customer_id ORDER BY place) AS run_length
    FROM placed
)
SELECT customer_id, count(*) AS n_orders, count(*) FILTER (is_delayed = 1) AS n_late,
       sum(is_delayed * delay_days) AS days_lost, max(run_length) AS longest_late_run
FROM runs GROUP BY customer_id
"""

SPELLING_VARIANTS = f"""
SELECT *, (sum(n_lines) OVER relatives)::BIGINT AS family_lines,
       first_value(market) OVER relatives AS usual_market,
       first_value(order_region) OVER relatives AS usual_region,
       first_value(shipping_mode) OVER relatives AS usual_mode
FROM (SELECT {_FILLED_LANE}, count(*) AS n_lines FROM order_lines GROUP BY ALL)
WINDOW relatives AS (
    PARTITION BY lower(trim(market, ' ')), lower(trim(order_region, ' ')),
                 lower(trim(shipping_mode, ' '))
    ORDER BY n_lines DESC, {_LANE_COLUMNS} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY count(*) OVER relatives > 1
"""

DUPLICATE_LINES = f"""
SELECT min(line_id) AS first_line_id, order_id, {_LANE_COLUMNS}, count(*) - 1 AS n_repeats,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM order_lines GROUP BY {", ".join((*_INTEGER_COLUMNS, *_DOUBLE_COLUMNS, *_TEXT_COLUMNS))} HAVING count(*) > 1
"""

DUPLICATE_FILES = """
SELECT file_id, file_name, octet_length(content)::INT AS n_bytes,
       min(file_id) OVER (PARTITION BY content) AS first_file_id
FROM order_files WHERE octet_length(content) > 0 QUALIFY file_id > first_file_id
"""
