"""Predict the probability that an order ships late, using features known at order time.

The model is additive: the overall late rate plus effects for shipping mode, month of year and
lane. Each effect is the mean residual after the preceding effects, shrunk toward 0 by its
credibility weight (Bühlmann, 1967). A factor whose levels differ only by sampling noise therefore
drops out, and a level unseen in training contributes nothing.
Training aggregates the orders once; all later steps use counts per lane and month.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lanewatch.functions.sql import literal
from lanewatch.operators.cleaning import fill_unknown_text
from lanewatch.operators.frames import aggregate, derive, project
from lanewatch.operators.joins import Lookup
from lanewatch.schemas import LANE_COLUMNS
from lanewatch.workspace import checkpoint_with_metrics

FACTORS = (("shipping_mode",), ("season",), LANE_COLUMNS)

HOLDOUT_DAYS = 180


def _add_factor_columns(orders: DataFrame) -> DataFrame:
    return derive(fill_unknown_text(orders), season="month(order_date)")


def _apply_effect(df: DataFrame, factor: Sequence[str], effects: Lookup) -> DataFrame:
    probability_sql = "least(greatest(late_probability + coalesce(effect, 0), 0), 1)"
    return derive(effects.join_to(df, factor), late_probability=probability_sql).drop(
        "effect"
    )


def _fit_effects(cells: DataFrame, factor: Sequence[str]) -> Lookup:
    levels, metrics = checkpoint_with_metrics(
        aggregate(
            cells,
            factor,
            n="sum(n_orders)",
            excess="sum(n_late - n_orders * late_probability)",
            noise="sum(n_orders * late_probability * (1 - late_probability)) / sum(n_orders)",
        ),
        between_levels="greatest(sum(excess * excess / n - noise) / sum(n), 0)",
    )
    between_var = literal(metrics["between_levels"])
    return Lookup.of(
        project(
            levels,
            *factor,
            effect=f"try_divide(excess * {between_var}, n * {between_var} + noise)",
        )
    )


@dataclass(frozen=True)
class LateDeliveryModel:
    """The overall late rate, and a lookup table of effects for each factor in FACTORS."""

    late_share: float
    effects: Sequence[Lookup]

    @classmethod
    def fit(cls, orders: DataFrame) -> "LateDeliveryModel":
        """Fit on orders with order_date and delay_days. With no orders, the model predicts 0.5."""
        counts = aggregate(
            _add_factor_columns(orders),
            [*LANE_COLUMNS, "season"],
            n_orders="count(*)",
            n_late="count_if(delay_days > 0)",
        )
        counts, metrics = checkpoint_with_metrics(
            counts, share="coalesce(sum(n_late) / sum(n_orders), 0.5D)"
        )
        cells = derive(counts, late_probability=literal(metrics["share"]))
        effects = []
        for factor in FACTORS:
            effects.append(_fit_effects(cells, factor))
            cells = _apply_effect(cells, factor, effects[-1])
        return cls(metrics["share"], effects)

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add late_probability, which lies between 0 and 1 and is never null."""
        predictions = derive(
            _add_factor_columns(orders), late_probability=literal(self.late_share)
        )
        for factor, effects in zip(FACTORS, self.effects):
            predictions = _apply_effect(predictions, factor, effects)
        return predictions.drop("season")


def predict_holdout_orders(
    orders: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Return labels and predictions for the last ``holdout_days``, training on earlier orders."""
    labelled = orders.where("order_date IS NOT NULL AND delay_days IS NOT NULL")
    last_day = aggregate(labelled, day="unix_date(max(order_date))").first().day or 0
    is_held_out = f"order_date > date_from_unix_date({last_day - holdout_days})"
    predictions = LateDeliveryModel.fit(labelled.where(f"NOT {is_held_out}")).predict(
        labelled.where(is_held_out)
    )
    return project(
        predictions, "order_id", "int(delay_days > 0) AS is_late", "late_probability"
    )
