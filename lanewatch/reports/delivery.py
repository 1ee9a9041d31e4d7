"""Delivery delay reports on the stored orders, by supplier, by market and over time.

The window functions here run on rows pre-aggregated by day or month, so partition size is bounded
by the date range regardless of how many orders a supplier or market has.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.functions.chances import binomial_tail
from lanewatch.functions.numbers import mean_of_hundredths, percentage
from lanewatch.functions.sql import literal, nulls_last
from lanewatch.operators.cleaning import fill_unknown_text
from lanewatch.operators.frames import (
    aggregate,
    derive,
    explode_rows,
    create_single_row,
    project,
)
from lanewatch.operators.ordered import number_rows
from lanewatch.operators.percentiles import compute_percentiles_by_key
from lanewatch.reports.anomalies import add_anomaly_flag
from lanewatch.schemas import LANE_COLUMNS


def supplier_late_ranking(suppliers: DataFrame, orders: DataFrame) -> DataFrame:
    """Rank all suppliers by stored late rate, highest first, and include their order counts."""
    counts = aggregate(
        orders, ["supplier_id"], n_orders="count(*)", n_late="count_if(is_delayed = 1)"
    )
    with_counts = suppliers.join(counts, "supplier_id", "left").fillna(
        0, ["n_orders", "n_late"]
    )
    ranked = number_rows(
        with_counts, [*nulls_last("-late_rate"), "supplier_id"], "rank_no"
    )
    columns = [
        "supplier_id",
        "rank_no",
        *LANE_COLUMNS,
        "late_rate",
        "n_orders",
        "n_late",
    ]
    return project(ranked, *columns).orderBy("rank_no")


def monthly_trend(orders: DataFrame) -> DataFrame:
    """Compute monthly late rate and mean delay by market, with prior-month and prior-year rates."""
    valid_orders = fill_unknown_text(
        orders.where("order_year IS NOT NULL AND order_month BETWEEN 1 AND 12"),
        ["market"],
    )
    monthly_metrics = aggregate(
        valid_orders,
        ["market", "order_year", "order_month"],
        n_orders="count(*)",
        late_pct="avg(is_delayed) * 100",
        avg_delay_days=mean_of_hundredths("sum(delay_days)", "count(delay_days)"),
    )

    def lag_late_pct(n_months: int) -> str:
        return f"""max(late_pct) OVER (PARTITION BY market ORDER BY order_year * 12L + order_month
            RANGE BETWEEN {n_months} PRECEDING AND {n_months} PRECEDING)"""

    return derive(
        monthly_metrics,
        prev_month_late_pct=lag_late_pct(1),
        prev_year_late_pct=lag_late_pct(12),
    )


def rollup(orders: DataFrame, results: DataFrame) -> DataFrame:
    """Roll up delay and anomaly metrics by market, region and lane, with a grand total."""
    agg_exprs = {
        "orders": "count(*)",
        "flagged": "count_if(is_flagged)",
        "late": "sum(is_delayed)",
        "with_flag": "count(is_delayed)",
        "delay": "sum(delay_days)",
        "with_delay": "count(delay_days)",
    }
    lane_totals = aggregate(
        fill_unknown_text(add_anomaly_flag(orders, results)), LANE_COLUMNS, **agg_exprs
    )
    # Spark's rollup returns no rows for empty input; a row of zeros guarantees a grand total.
    zero_row = create_single_row(orders.sparkSession, orders="0L", flagged="0L")
    rollup_totals = (
        lane_totals.unionByName(zero_row, allowMissingColumns=True)
        .rollup(*LANE_COLUMNS)
        .agg(
            F.expr(f"{len(LANE_COLUMNS)} - bit_count(grouping_id()) AS rollup_depth"),
            *(F.expr(f"sum({name}) AS {name}") for name in agg_exprs),
        )
    )
    return project(
        rollup_totals.where("orders > 0 OR rollup_depth = 0"),
        "rollup_depth",
        *LANE_COLUMNS,
        n_orders="orders",
        n_flagged="flagged",
        late_pct=percentage("late", "with_flag"),
        avg_delay_days=mean_of_hundredths("delay", "with_delay"),
    )


def compute_late_flag_agreement(orders: DataFrame) -> DataFrame:
    """Compare the source system's late flag with the measured delay, by mode and status."""
    keys = ["shipping_mode", "delivery_status"]
    cases = {
        "n_both": (1, 1),
        "n_flag_only": (1, 0),
        "n_delay_only": (0, 1),
        "n_neither": (0, 0),
    }
    count_exprs = {
        name: f"count_if(late_delivery_risk = {flag} AND is_delayed = {delayed})"
        for name, (flag, delayed) in cases.items()
    }
    n_known = f"({' + '.join(cases)})"
    return project(
        aggregate(
            fill_unknown_text(orders, keys), keys, n_orders="count(*)", **count_exprs
        ),
        *keys,
        *cases,
        n_unknown=f"n_orders - {n_known}",
        agreement_pct=percentage("n_both + n_neither", n_known),
    )


def compute_rolling_late_rate(orders: DataFrame, n_days: int = 30) -> DataFrame:
    """Compute late rate and mean delay over the trailing ``n_days`` per supplier and order date."""
    daily_totals = aggregate(
        orders.where(
            "supplier_id IS NOT NULL AND order_date IS NOT NULL AND delay_days IS NOT NULL"
        ),
        ["supplier_id", "order_date"],
        n_orders="count(*)",
        n_late="count_if(delay_days > 0)",
        delay="sum(delay_days)",
    )
    rolling_window = f"""OVER (PARTITION BY supplier_id ORDER BY unix_date(order_date)
        RANGE {n_days - 1} PRECEDING)"""
    n_orders = f"sum(n_orders) {rolling_window}"
    metric_exprs = {
        f"n_orders_{n_days}d": n_orders,
        f"late_pct_{n_days}d": percentage(f"sum(n_late) {rolling_window}", n_orders),
        f"avg_delay_{n_days}d": mean_of_hundredths(
            f"sum(delay) {rolling_window}", n_orders
        ),
    }
    return project(
        daily_totals, "supplier_id", "order_date", "n_orders", **metric_exprs
    )


def compute_delay_percentiles(orders: DataFrame) -> DataFrame:
    """Compute the exact median, p90, p99 and maximum delay for each supplier."""
    quantiles = {
        "p50_delay": 0.5,
        "p90_delay": 0.9,
        "p99_delay": 0.99,
        "max_delay": 1.0,
    }
    percentiles = compute_percentiles_by_key(
        orders, ["supplier_id"], "delay_days", **quantiles
    )
    return project(
        percentiles,
        "supplier_id",
        n_orders="n",
        **{name: f"round({name}, 4)" for name in quantiles},
    )


def overdue_backlog(orders: DataFrame) -> DataFrame:
    """Compute each supplier's daily backlog of overdue orders awaiting shipment.

    Each overdue order emits an entry event and an exit event, so it produces two rows however
    long it is overdue. Running sums over these deltas give the backlog between events.
    """
    overdue_orders = derive(
        orders.where(
            "supplier_id IS NOT NULL AND ship_days_sched >= 0"
            " AND datediff(ship_date, order_date) > ship_days_sched"
        ),
        due="unix_date(order_date) + int(ship_days_sched)",
        shipped="unix_date(ship_date)",
        amount="coalesce(quantity, 0)",
    )
    entry_event = {
        "day": "due + 1",
        "orders": "1",
        "amount": "amount",
        "leaving_due": "int(NULL)",
    }
    exit_event = {
        "day": "shipped + 1",
        "orders": "-1",
        "amount": "-amount",
        "leaving_due": "due",
    }
    daily_deltas = aggregate(
        explode_rows(overdue_orders, ["supplier_id"], [entry_event, exit_event]),
        ["supplier_id", "day"],
        orders="sum(orders)",
        amount="sum(amount)",
        leaving_due="min(leaving_due)",
    )
    running_window = "OVER (PARTITION BY supplier_id ORDER BY day)"
    lookahead_window = """OVER (PARTITION BY supplier_id ORDER BY day DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    # While the backlog is non-empty, the earliest due date among future exits is already past.
    intervals = project(
        daily_deltas,
        "supplier_id",
        "day",
        next_day=f"lead(day) {running_window}",
        n_overdue=f"sum(orders) {running_window}",
        overdue_quantity=f"sum(amount) {running_window}",
        earliest_due=f"min(leaving_due) {lookahead_window}",
    )
    daily_backlog = derive(
        intervals.where("n_overdue > 0"),
        each_day="explode(sequence(day, next_day - 1))",
    )
    return project(
        daily_backlog,
        "supplier_id",
        "date_from_unix_date(each_day) AS backlog_date",
        "n_overdue",
        "overdue_quantity",
        max_days_overdue="each_day - earliest_due",
    )


def disruptions(orders: DataFrame, max_p_value: float = 1e-5) -> DataFrame:
    """Find streaks of consecutive weeks in which a supplier's late rate exceeded its baseline.

    p_value is the exact binomial probability of at least that many late orders at the supplier's
    overall late rate. Streaks above ``max_p_value`` are dropped as not significant. The threshold
    is strict to account for multiple comparisons: dozens of streaks are tested per supplier.
    """
    valid_orders = orders.where(
        "supplier_id IS NOT NULL AND order_date IS NOT NULL AND delay_days IS NOT NULL"
    )
    weekly_counts = aggregate(
        derive(valid_orders, week="trunc(order_date, 'WEEK')"),
        ["supplier_id", "week"],
        n_orders="count(*)",
        n_late="count_if(delay_days > 0)",
    )
    supplier_window = "OVER (PARTITION BY supplier_id)"
    with_baseline = derive(
        weekly_counts,
        usual=f"sum(n_late) {supplier_window} / sum(n_orders) {supplier_window}",
    )
    # Gaps and islands: the day number minus 7 * row_number is constant across consecutive weeks.
    streak_id_expr = "unix_date(week) - 7 * row_number() OVER (PARTITION BY supplier_id ORDER BY week)"
    streaks = aggregate(
        derive(with_baseline.where("n_late / n_orders > usual"), spell=streak_id_expr),
        ["supplier_id", "spell", "usual"],
        first_day="min(week)",
        last_day="date_add(max(week), 6)",
        n_orders="sum(n_orders)",
        n_late="sum(n_late)",
    )
    streak_metrics = derive(
        streaks,
        late_pct=percentage("n_late", "n_orders"),
        usual_late_pct="100 * usual",
        p_value=binomial_tail("n_orders", "n_late", "usual"),
    )
    return streak_metrics.where(f"p_value <= {literal(max_p_value)}").drop(
        "spell", "usual"
    )
