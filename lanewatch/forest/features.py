"""Feature preparation and standardization."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lanewatch.functions.numbers import nan_to_null
from lanewatch.functions.sql import literal
from lanewatch.operators.frames import aggregate, derive, project
from lanewatch.schemas import FEATURES, require_columns


def feature_value(column: str) -> str:
    """Return SQL that casts a column to double and replaces null or NaN with 0."""
    return f"coalesce({nan_to_null(f'double({column})')}, 0D)"


def build_feature_matrix(
    df: DataFrame, *columns: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Select ``columns`` and the features, casting features to double with missing values as 0."""
    require_columns(df, features, "model input")
    return project(df, *columns, **{name: feature_value(name) for name in features})


def standardize(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Add a z-score column z_<feature> per feature, using the population standard deviation.

    Missing values are filled with 0 before computing statistics. Constant features scale to 0.
    """
    return standardize_and_count(df, features)[0]


def standardize_and_count(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> tuple[DataFrame, int]:
    """Return the result of ``standardize`` and the row count, computed in the same pass."""
    require_columns(df, features, "model input")
    feature_exprs = {name: feature_value(name) for name in features}
    # Detect constant features with min/max, since rounding can give them a tiny nonzero stddev.
    stats_exprs = {
        name: f"""struct(
            avg({expr}) AS mean, IF(min({expr}) < max({expr}), stddev_pop({expr}), 0) AS sd)"""
        for name, expr in feature_exprs.items()
    }
    stats = aggregate(df, _n_rows="count(*)", **stats_exprs).first().asDict()
    n_rows = stats.pop("_n_rows")
    z_score_exprs = {
        f"z_{name}": (
            f"({feature_exprs[name]} - {literal(mean)}) / {literal(sd)}" if sd else "0D"
        )
        for name, (mean, sd) in stats.items()
    }
    return derive(df, **z_score_exprs), n_rows
