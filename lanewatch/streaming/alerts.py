"""Score streaming order lines with a fixed or periodically refitted forest."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from lanewatch.forest.features import build_feature_matrix
from lanewatch.forest.fitting import DEFAULT_SETTINGS, ForestSettings, fit_forest
from lanewatch.forest.scoring import (
    load_forest,
    raw_score,
    score_offset,
    with_risk_levels,
)
from lanewatch.forest.trees import Forest
from lanewatch.functions.risk import CONTAMINATION
from lanewatch.functions.sql import literal
from lanewatch.operators.cleaning import first_lines, get_usable_lines
from lanewatch.operators.frames import derive, create_single_row, project
from lanewatch.operators.joins import shuffle_join
from lanewatch.schemas import FEATURES, FOREST_NODE_SCHEMA, build_schema
from lanewatch.sources.versioned import VersionedTable
from lanewatch.streaming.job import StreamJob, micro_batch_idempotency_key
from lanewatch.workspace import checkpoint, scratch_scope, scratch_table

# Refit once the lines since the last fit reach this fraction of the data available at that fit.
# Refits become less frequent as they get more expensive, so total cost stays linear in data size.
REFIT_GROWTH = 0.25

_MODEL_METADATA_SCHEMA = build_schema(
    model_no=IntegerType(), n_train=LongType(), score_offset=DoubleType()
)
_SCORED_LINE_SCHEMA = build_schema(
    build_schema(
        line_id=LongType(), order_id=LongType(), **dict.fromkeys(FEATURES, DoubleType())
    ),
    _MODEL_METADATA_SCHEMA,
    raw_score=DoubleType(),
    anomaly_score=DoubleType(),
    risk_level=StringType(),
)


def _score_and_tier_lines(
    lines: DataFrame, forest: Forest, offset: float | None
) -> DataFrame:
    features_df = build_feature_matrix(get_usable_lines(lines), "line_id", "order_id")
    return with_risk_levels(
        features_df.withColumn("raw_score", raw_score(forest)), literal(offset)
    )


@scratch_scope()
def _load_or_compute_offset(
    stored_orders: DataFrame, forest: Forest, output_dir: str
) -> float | None:
    """Load the score threshold, or compute and save it, so that it stays fixed across restarts."""
    spark = stored_orders.sparkSession
    table = VersionedTable(
        spark, f"{output_dir}/cut_off", build_schema(score_offset=DoubleType())
    )
    if table.exists():
        return table.read().first().score_offset
    offset = score_offset(stored_orders, forest)
    if offset is not None:
        table.replace(create_single_row(spark, score_offset=literal(offset)))
    return offset


def start_alert_stream(
    lines: DataFrame, forest: Forest, stored_orders: DataFrame, output_dir: str
) -> StreamJob:
    """Build a job that appends an alert, with its risk level, for each anomalous usable line.

    A line is anomalous if it scores below the threshold computed from the stored orders.
    """
    offset = _load_or_compute_offset(stored_orders, forest, output_dir)
    anomalies = _score_and_tier_lines(lines, forest, offset).where("anomaly_score < 0")
    alerts = project(anomalies, "line_id", "order_id", "anomaly_score", "risk_level")
    path = f"{output_dir}/alerts"
    writer = alerts.writeStream.format("parquet").option("path", path)
    reader = lines.sparkSession.read.schema(alerts.schema)
    return StreamJob(
        lines.sparkSession, writer, output_dir, lambda: reader.parquet(path)
    )


class RefittingScorer:
    """Scores each micro-batch with a model fitted only on stored orders and earlier micro-batches.

    The model is persisted as a table, so a restart resumes with the latest one. Lines that arrive
    before there is any training data have no score threshold, and therefore no anomaly score.
    """

    def __init__(
        self,
        stored_orders: DataFrame,
        output_dir: str,
        settings: ForestSettings = DEFAULT_SETTINGS,
        contamination: float = CONTAMINATION,
    ) -> None:
        spark = stored_orders.sparkSession
        self.stored_orders = build_feature_matrix(stored_orders, "order_id")
        self.output_dir = output_dir
        self.settings = settings
        self.contamination = contamination
        self.model = VersionedTable(
            spark,
            f"{output_dir}/model",
            build_schema(
                FOREST_NODE_SCHEMA, _MODEL_METADATA_SCHEMA, n_lines_known=LongType()
            ),
        )
        self.scores = VersionedTable(spark, f"{output_dir}/scores", _SCORED_LINE_SCHEMA)

    def follow(self, lines: DataFrame) -> StreamJob:
        """Build a job that scores a stream of order lines."""
        writer = lines.writeStream.foreachBatch(self.score_increment)
        return StreamJob(
            lines.sparkSession,
            writer,
            self.output_dir,
            lambda: self.scores.read().drop(*FEATURES),
        )

    @scratch_scope()
    def score_increment(self, lines: DataFrame, increment_no: int) -> None:
        """Refit the model if needed, then score ``lines`` and append the results."""
        label = micro_batch_idempotency_key(increment_no)
        if self.scores.has_label(label):
            return
        forest, metadata = self._current_model()
        metadata_exprs = {
            name: literal(metadata[name]) for name in _MODEL_METADATA_SCHEMA.names
        }
        self.scores.append(
            derive(
                _score_and_tier_lines(lines, forest, metadata.score_offset),
                **metadata_exprs,
            ),
            label,
        )

    def _current_model(self) -> tuple[Forest, Row]:
        nodes = self.model.read()
        scored_lines = self.scores.read()
        metadata = nodes.drop(*FOREST_NODE_SCHEMA.names).first()
        n_lines = scored_lines.count()
        if not metadata:
            return self._refit(scored_lines, n_lines, model_no=1)
        if n_lines - metadata.n_lines_known >= REFIT_GROWTH * max(
            metadata.n_train, metadata.n_lines_known
        ):
            return self._refit(scored_lines, n_lines, metadata.model_no + 1)
        return load_forest(nodes), metadata

    def _refit(
        self, scored_lines: DataFrame, n_lines: int, model_no: int
    ) -> tuple[Forest, Row]:
        training_df = self.stored_orders
        if n_lines:
            streamed_orders = first_lines(scored_lines, *FEATURES)
            new_orders = shuffle_join(
                streamed_orders, training_df, ["order_id"], "left_anti"
            )
            training_df = training_df.unionByName(
                scratch_table(new_orders.drop("line_id"))
            )
        nodes = checkpoint(fit_forest(training_df, settings=self.settings))
        forest = load_forest(nodes)
        metadata = {
            "model_no": model_no,
            "n_train": training_df.count(),
            "score_offset": score_offset(training_df, forest, self.contamination),
            "n_lines_known": n_lines,
        }
        self.model.replace(
            derive(nodes, **{name: literal(value) for name, value in metadata.items()})
        )
        return forest, Row(**metadata)
