"""Materialize intermediate results to shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lanewatch.session import is_local, tuned
from lanewatch.sources.files import escape_glob, resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_WRITE_CONF = {
    # The JVM does not JIT-compile methods over 8000 bytes. Converting twenty columns generates
    # such a method, which runs three times slower unless Spark is configured to split it.
    "spark.sql.codegen.hugeMethodLimit": 8000,
    # Shuffle files are not read again once the table is written, so delete them to free disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
}

_scratch_cleanup: ContextVar[ExitStack | None] = ContextVar(
    "scratch_cleanup", default=None
)


def _get_process_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="lanewatch-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be configured unless the session is local."""
    sc = spark.sparkContext
    if checkpoint_dir := sc.getCheckpointDir():
        return checkpoint_dir
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not configured_dir and not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(configured_dir or _get_process_temp_dir())
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def observe_metrics(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, Callable[[], dict[str, Any]]]:
    """Attach SQL aggregates to ``rows``; the callable returns them once ``rows`` is written."""
    observation = Observation()
    aggregates = [F.expr(f"{sql} AS {name}") for name, sql in metrics.items()]
    return rows.observe(observation, *aggregates), lambda: observation.get


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``. Use for aggregates and narrow tables."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute SQL aggregates in the same pass."""
    observed_df, get_metrics = observe_metrics(rows, **metrics)
    return checkpoint(observed_df), get_metrics()


def scratch_table(
    rows: DataFrame, partition_by: str | None = None, compression: str | None = None
) -> DataFrame:
    """Materialize ``rows`` as Parquet. Use for large tables that benefit from column pruning."""
    spark = rows.sparkSession
    scratch_dir = new_scratch_path(spark, "scratch")
    with tuned(spark, _WRITE_CONF):
        rows.write.parquet(scratch_dir, "errorifexists", partition_by, compression)
    if cleanup := _scratch_cleanup.get():
        file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        cleanup.callback(file_system.delete, hadoop_path, True)
    return spark.read.schema(rows.schema).parquet(escape_glob(scratch_dir))


def write_scratch_table_with_metrics(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Write ``rows`` to a scratch table and compute SQL aggregates in the same pass."""
    observed_df, get_metrics = observe_metrics(rows, **metrics)
    return scratch_table(observed_df), get_metrics()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables created in the ``with`` block or decorated function."""
    with ExitStack() as cleanup:
        cleanup.callback(_scratch_cleanup.reset, _scratch_cleanup.set(cleanup))
        yield
