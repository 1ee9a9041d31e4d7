"""DuckDB SQL equivalents of the reports, run on views named after the tables."""

_LATEST_RESULTS = (
    "SELECT DISTINCT ON (order_id) * FROM stored_anomalies ORDER BY result_id DESC"
)

_LABEL_COLUMNS = (
    "market",
    "order_region",
    "shipping_mode",
    "delivery_status",
    "category_name",
    "product_name",
)
_ORDERS = f"""
SELECT * REPLACE ({", ".join(f"coalesce({name}, 'Unknown') AS {name}" for name in _LABEL_COLUMNS)}),
       EXISTS (FROM stored_anomalies a WHERE a.order_id = o.order_id) AS is_flagged
FROM stored_orders o
"""

ANOMALY_DETAIL = """
SELECT result_id,
       row_number() OVER (ORDER BY anomaly_score NULLS LAST, order_id NULLS LAST, result_id)
           AS rank_no,
       order_id, anomaly_score, risk_level, a.delay_days, a.quantity, a.discount_rate,
       a.profit_ratio, order_date, product_name, delivery_status, supplier_id,
       s.market, s.order_region, s.shipping_mode, late_rate
FROM stored_anomalies a LEFT JOIN stored_orders USING (order_id)
LEFT JOIN stored_suppliers s USING (supplier_id)
"""

SUPPLIER_RISK = f"""
SELECT s.supplier_id, s.market, s.order_region, s.shipping_mode,
       count(o.order_id) AS n_orders, count(result_id) AS n_flagged,
       count(*) FILTER (risk_level = 'HIGH') AS n_high,
       count(*) FILTER (risk_level = 'MEDIUM') AS n_medium,
       count(*) FILTER (risk_level = 'LOW') AS n_low,
       n_orders - n_flagged AS n_normal, 100 * n_flagged / nullif(n_orders, 0) AS flagged_pct
FROM stored_orders o LEFT JOIN ({_LATEST_RESULTS}) USING (order_id)
FULL JOIN stored_suppliers s ON s.supplier_id = o.supplier_id
GROUP BY s.supplier_id, s.market, s.order_region, s.shipping_mode
"""

LATE_RANKING = """
SELECT supplier_id, row_number() OVER (ORDER BY late_rate DESC NULLS LAST, supplier_id) AS rank_no,
       s.market, s.order_region, s.shipping_mode, late_rate,
       count(order_id) AS n_orders, count(*) FILTER (is_delayed = 1) AS n_late
FROM stored_suppliers s LEFT JOIN stored_orders USING (supplier_id)
GROUP BY supplier_id, s.market, s.order_region, s.shipping_mode, late_rate
"""

NORMALIZED_SCORES = """
SELECT result_id, order_id, anomaly_score,
       (high - anomaly_score)::DOUBLE / if(high = low, 1, high - low) AS unit_score
FROM (SELECT *, max(anomaly_score) OVER () AS high, min(anomaly_score) OVER () AS low
      FROM stored_anomalies)
"""

# A score is at or below percentile p if and only if at most p * (n - 1) scores are smaller.
PERCENTILE_TIERS = """
SELECT result_id, order_id, anomaly_score,
       CASE WHEN anomaly_score IS NULL THEN NULL WHEN 20 * n_smaller <= n - 1 THEN 'HIGH'
            WHEN 5 * n_smaller <= n - 1 THEN 'MEDIUM' ELSE 'LOW' END AS percentile_level
FROM (SELECT *, rank() OVER (ORDER BY anomaly_score NULLS LAST) - 1 AS n_smaller,
             count(anomaly_score) OVER () AS n FROM stored_anomalies)
"""

WORST_PER_SUPPLIER = f"""
SELECT supplier_id,
       (row_number() OVER (PARTITION BY supplier_id ORDER BY anomaly_score, order_id))::INT
           AS rank_no,
       order_id, anomaly_score, risk_level
FROM stored_orders JOIN ({_LATEST_RESULTS}) USING (order_id)
WHERE anomaly_score IS NOT NULL AND supplier_id IS NOT NULL QUALIFY rank_no <= 5
"""

PRODUCT_LIFT = f"""
SELECT category_name, product_name, count(*) AS n_orders, count(*) FILTER (is_flagged) AS n_flagged,
       n_flagged / n_orders / nullif(any_value(overall_share), 0) AS lift,
       n_flagged / n_orders / nullif(any_value(category_share), 0) AS category_lift
FROM (SELECT *, avg(is_flagged::INT) OVER () AS overall_share,
             avg(is_flagged::INT) OVER (PARTITION BY category_name) AS category_share
      FROM ({_ORDERS}))
GROUP BY category_name, product_name
"""

MONTHLY_TREND = f"""
WITH months AS (
    SELECT market, order_year, order_month, count(*) AS n_orders, 100 * avg(is_delayed) AS late_pct,
           avg(delay_days) AS avg_delay_days, 12 * order_year + order_month AS month_no
    FROM ({_ORDERS}) WHERE order_year IS NOT NULL AND order_month BETWEEN 1 AND 12 GROUP BY ALL
)
SELECT m.* EXCLUDE (month_no), a.late_pct AS prev_month_late_pct, b.late_pct AS prev_year_late_pct
FROM months m
LEFT JOIN months a ON a.market = m.market AND a.month_no = m.month_no - 1
LEFT JOIN months b ON b.market = m.market AND b.month_no = m.month_no - 12
"""

DELIVERY_ROLLUP = f"""
SELECT (3 - grouping(market) - grouping(order_region) - grouping(shipping_mode))::INT
           AS rollup_depth,
       market, order_region, shipping_mode, count(*) AS n_orders,
       count(*) FILTER (is_flagged) AS n_flagged, 100 * avg(is_delayed) AS late_pct,
       avg(delay_days) AS avg_delay_days
FROM ({_ORDERS}) GROUP BY ROLLUP (market, order_region, shipping_mode)
"""

FLAG_AGREEMENT = f"""
SELECT shipping_mode, delivery_status,
       count(*) FILTER (late_delivery_risk = 1 AND is_delayed = 1) AS n_both,
       count(*) FILTER (late_delivery_risk = 1 AND is_delayed = 0) AS n_flag_only,
       count(*) FILTER (late_delivery_risk = 0 AND is_delayed = 1) AS n_delay_only,
       count(*) FILTER (late_delivery_risk = 0 AND is_delayed = 0) AS n_neither,
       count(*) - n_both - n_flag_only - n_delay_only - n_neither AS n_unknown,
       100 * (n_both + n_neither) / nullif(count(*) - n_unknown, 0) AS agreement_pct
FROM ({_ORDERS}) GROUP BY shipping_mode, delivery_status
"""

ROLLING_LATE_RATE = """
SELECT DISTINCT supplier_id, order_date,
       count(*) OVER (PARTITION BY supplier_id, order_date) AS n_orders,
       count(*) OVER last_30 AS n_orders_30d,
       100 * avg((delay_days > 0)::INT) OVER last_30 AS late_pct_30d,
       avg(delay_days) OVER last_30 AS avg_delay_30d
FROM stored_orders
WHERE supplier_id IS NOT NULL AND order_date IS NOT NULL AND delay_days IS NOT NULL
WINDOW last_30 AS (PARTITION BY supplier_id ORDER BY order_date RANGE INTERVAL 29 DAYS PRECEDING)
"""

DELAY_PERCENTILES = """
SELECT supplier_id, count(*) AS n_orders,
       round(quantile_cont(delay_days::DOUBLE, 0.5), 4) AS p50_delay,
       round(quantile_cont(delay_days::DOUBLE, 0.9), 4) AS p90_delay,
       round(quantile_cont(delay_days::DOUBLE, 0.99), 4) AS p99_delay,
       max(delay_days)::DOUBLE AS max_delay
FROM stored_orders WHERE supplier_id IS NOT NULL AND delay_days IS NOT NULL GROUP BY supplier_id
"""

OVERDUE_BACKLOG = """
SELECT supplier_id, due + days_overdue::INT AS backlog_date, count(*) AS n_overdue,
       sum(coalesce(quantity, 0))::BIGINT AS overdue_quantity,
       max(days_overdue)::INT AS max_days_overdue
FROM (
    SELECT *, unnest(generate_series(1, ship_date - due)) AS days_overdue
    FROM (SELECT *, order_date + floor(least(ship_days_sched, 1e7))::INT AS due FROM stored_orders
          WHERE supplier_id IS NOT NULL AND ship_days_sched >= 0)
)
GROUP BY ALL
"""

DISRUPTIONS = """
WITH weeks AS (
    SELECT supplier_id, date_trunc('week', order_date)::DATE AS monday, usual,
           count(*) AS n, sum(is_late) AS late
    FROM (SELECT *, (delay_days > 0)::INT AS is_late,
                 sum(is_late) OVER own / count(*) OVER own AS usual
          FROM stored_orders
          WHERE supplier_id IS NOT NULL AND order_date IS NOT NULL AND delay_days IS NOT NULL
          WINDOW own AS (PARTITION BY supplier_id))
    GROUP BY ALL HAVING late / n > usual
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY supplier_id ORDER BY monday) AS spell
    FROM (SELECT *, lag(monday) OVER (PARTITION BY supplier_id ORDER BY monday)
                    IS DISTINCT FROM monday - 7 AS starts FROM weeks)
), spells AS (
    SELECT supplier_id, min(monday) AS first_day, max(monday) + 6 AS last_day,
           sum(n)::BIGINT AS n_orders, sum(late)::BIGINT AS n_late, usual
    FROM numbered GROUP BY supplier_id, spell, usual
)
SELECT * EXCLUDE (usual), 100 * n_late / n_orders AS late_pct, 100 * usual AS usual_late_pct,
       list_sum([exp(lgamma(n_orders + 1) - lgamma(j + 1) - lgamma(n_orders - j + 1)
                     + j * ln(usual) + (n_orders - j) * ln(1 - usual))
                 FOR j IN range(n_late, n_orders + 1)]) AS p_value
FROM spells WHERE p_value <= 1e-5
"""
