"""Score rows with isolation forests and flag the lowest scores as anomalies.

Models are broadcast to the executors when small enough, so scoring avoids a shuffle.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from lanewatch.forest.features import feature_value
from lanewatch.forest.trees import Forest, Nodes, as_matrix
from lanewatch.functions.risk import CONTAMINATION, is_anomaly, risk_level
from lanewatch.functions.sql import literal
from lanewatch.operators.frames import aggregate, derive, project
from lanewatch.operators.joins import Lookup
from lanewatch.operators.percentiles import compute_percentiles
from lanewatch.schemas import FEATURES, FOREST_NODE_SCHEMA, build_schema
from lanewatch.workspace import checkpoint_with_metrics, scratch_table

# About 35 MB, or fifty forests of the default size.
MAX_BROADCAST_NODES = 1_000_000

# When the forests exceed the broadcast limit, a task scores about this many rows with one forest.
ROWS_PER_CHUNK = 500_000


def can_broadcast(n_trees: int, sample_size: int) -> bool:
    """Return whether the worst-case node count fits ``load_forest`` and ``load_forests``."""
    return n_trees * (2 * sample_size - 1) <= MAX_BROADCAST_NODES


def _collect_nodes(nodes: DataFrame, *columns: str) -> pa.Table:
    table = (
        project(nodes, *columns, *FOREST_NODE_SCHEMA.names)
        .limit(MAX_BROADCAST_NODES + 1)
        .toArrow()
    )
    if table.num_rows > MAX_BROADCAST_NODES:
        raise ValueError(f"A model may have at most {MAX_BROADCAST_NODES:,} nodes")
    return table


def load_forest(nodes: DataFrame) -> Forest:
    """Collect a node table into a forest. Its size is bounded by its settings, not the data."""
    return Forest(Nodes.from_arrow(_collect_nodes(nodes)))


def load_forests(nodes: DataFrame, group_col: str) -> dict[Hashable, Forest]:
    """Load the output of ``fit_forests``, keyed by group. Missing groups get an empty forest."""
    table = _collect_nodes(nodes, group_col).sort_by(group_col)
    forests = defaultdict(lambda: Forest(Nodes.from_arrow(table.slice(0, 0))))
    start = 0
    for group in pc.value_counts(table[group_col]).to_pylist():
        forests[group["values"]] = Forest(
            Nodes.from_arrow(table.slice(start, group["counts"]))
        )
        start += group["counts"]
    return forests


def _feature_columns(features: Sequence[str]) -> list[Column]:
    return [F.expr(feature_value(feature)) for feature in features]


def _apply_feature_udf(
    score_fn: Callable[[np.ndarray], np.ndarray], features: Sequence[str]
) -> Column:
    @F.arrow_udf(DoubleType())
    def forest_score(*columns: pa.Array) -> pa.Array:
        return pa.array(score_fn(as_matrix(columns)))

    return forest_score(*_feature_columns(features))


def raw_score(forest: Forest, features: Sequence[str] = FEATURES) -> Column:
    """Score each row from -1 to 0; lower is more anomalous. ``features`` are SQL expressions."""
    return _apply_feature_udf(forest.raw_scores, features)


def mean_path(forest: Forest, features: Sequence[str] = FEATURES) -> Column:
    """Return each row's mean path length across the trees."""
    return _apply_feature_udf(forest.mean_paths, features)


def score_from_path_length(forest: Forest, path_length: str) -> str:
    """Return SQL that converts a mean path length to a raw score."""
    if not forest.usual_path:
        return "-0.5D"
    return f"-pow(2, -({path_length}) / {literal(forest.usual_path)})"


def score_rows(
    df: DataFrame, forest: Forest, *columns: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return ``columns`` and raw_score, materialized because thresholding takes several passes."""
    return scratch_table(
        df.select(*columns, raw_score(forest, features).alias("raw_score"))
    )


def score_offset(
    df: DataFrame, forest: Forest, contamination: float = CONTAMINATION
) -> float | None:
    """Return the score threshold at the ``contamination`` quantile, or None for empty input."""
    return compute_percentiles(score_rows(df, forest), ["raw_score"], contamination)[
        "raw_score"
    ]


def with_risk_levels(scored_df: DataFrame, offset: str) -> DataFrame:
    """Add anomaly_score (raw_score minus the ``offset`` threshold), is_anomaly and risk_level."""
    score = f"(raw_score - {offset})"
    return derive(
        scored_df,
        anomaly_score=score,
        is_anomaly=is_anomaly(score),
        risk_level=risk_level(score),
    )


def flag_anomalies(
    scored_df: DataFrame, contamination: float = CONTAMINATION
) -> DataFrame:
    """Apply ``with_risk_levels`` at the exact ``contamination`` quantile of all raw scores."""
    offset = compute_percentiles(scored_df, ["raw_score"], contamination)["raw_score"]
    return with_risk_levels(scored_df, literal(offset))


def score_by_group(
    df: DataFrame,
    nodes: DataFrame,
    group_col: str,
    key: str = "order_id",
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Add raw_score to each row using its group's forest from ``fit_forests``."""
    nodes, metrics = checkpoint_with_metrics(
        project(nodes, group_col, *FOREST_NODE_SCHEMA.names), n_nodes="count(*)"
    )
    if metrics["n_nodes"] <= MAX_BROADCAST_NODES:
        return _score_with_broadcast_forests(
            df, load_forests(nodes, group_col), group_col, features
        )
    return _score_in_chunks(df, nodes, group_col, key, features)


def _score_with_broadcast_forests(
    df: DataFrame,
    forest_by_group: dict[Hashable, Forest],
    group_col: str,
    features: Sequence[str],
) -> DataFrame:
    groups = list(forest_by_group)
    forests = list(forest_by_group.values())

    @F.arrow_udf(DoubleType())
    def group_score(*columns: pa.Array) -> pa.Array:
        forest_indices = pc.index_in(
            columns[0], pa.array(groups, columns[0].type)
        ).to_numpy()
        values = as_matrix(columns[1:])
        scores = np.empty(len(values))
        for forest_idx in np.unique(forest_indices):
            group_mask = forest_indices == forest_idx
            scores[group_mask] = forests[forest_idx].raw_scores(values[group_mask])
        return pa.array(scores)

    return df.withColumn(
        "raw_score", group_score(group_col, *_feature_columns(features))
    )


def _score_in_chunks(
    df: DataFrame, nodes: DataFrame, group_col: str, key: str, features: Sequence[str]
) -> DataFrame:
    chunk_counts = Lookup.of(
        aggregate(df, [group_col], _n_chunks=f"count(*) DIV {ROWS_PER_CHUNK} + 1")
    )
    feature_exprs = {f"_x{i}": feature_value(name) for i, name in enumerate(features)}
    columns = df.columns
    salted_df = project(
        chunk_counts.join_to(df, [group_col], "inner"),
        *columns,
        _chunk=f"pmod(xxhash64({key}), _n_chunks)",
        **feature_exprs,
    )
    replicated_nodes = derive(
        chunk_counts.join_to(nodes, [group_col], "inner"),
        _chunk="explode(sequence(0L, _n_chunks - 1))",
    )

    def score_chunk(chunk: pa.Table, forest_nodes: pa.Table) -> pa.Table:
        forest = Forest(Nodes.from_arrow(forest_nodes))
        scores = forest.raw_scores(as_matrix([chunk[name] for name in feature_exprs]))
        return chunk.select(columns).append_column("raw_score", pa.array(scores))

    cogrouped = salted_df.groupBy(group_col, "_chunk").cogroup(
        replicated_nodes.groupBy(group_col, "_chunk")
    )
    return cogrouped.applyInArrow(
        score_chunk, build_schema(df.schema, raw_score=DoubleType())
    )
