"""A single entry point for the preprocess, load and detect jobs, which share a work directory."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from lanewatch.forest.fitting import DEFAULT_SETTINGS, ForestSettings
from lanewatch.functions.dates import EXPORT_TIME_FORMAT
from lanewatch.functions.risk import CONTAMINATION
from lanewatch.jobs.detect import detect
from lanewatch.jobs.load import load_files
from lanewatch.jobs.preprocess import preprocess_files, preprocess_lines
from lanewatch.sources.files import MissingInputError
from lanewatch.sources.store import Store

STAGES = ("preprocess", "load", "detect")


def get_staging_dir(work_dir: str) -> str:
    """Return the staging directory under ``work_dir``."""
    return f"{work_dir}/staged"


def get_store(spark: SparkSession, work_dir: str) -> Store:
    """Return the store under ``work_dir``."""
    return Store(spark, f"{work_dir}/store")


def run_stages(
    spark: SparkSession,
    source: DataFrame | str | None,
    work_dir: str,
    run_time: dt.datetime,
    stages: Collection[str] = STAGES,
    settings: ForestSettings = DEFAULT_SETTINGS,
    contamination: float = CONTAMINATION,
    rewrite: bool = True,
    date_format: str = EXPORT_TIME_FORMAT,
) -> Store:
    """Run ``stages`` in pipeline order, and return the store in ``work_dir``.

    ``source`` is a DataFrame of order lines or a directory of raw exports; only preprocessing
    needs it. A stage fails if its upstream output is missing, and any stage can be rerun.
    """
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(
            f"Unknown stages {sorted(unknown_stages)}; there are {list(STAGES)}"
        )
    staging_dir = get_staging_dir(work_dir)
    store = get_store(spark, work_dir)

    if "preprocess" in stages:
        if source is None:
            raise MissingInputError(
                "Preprocessing needs order lines or a folder of exports"
            )
        if isinstance(source, DataFrame):
            preprocess_lines(source, staging_dir, date_layout=date_format)
        else:
            preprocess_files(spark, source, staging_dir, date_format)
    if "load" in stages:
        load_files(store, staging_dir, run_time, rewrite)
    if "detect" in stages:
        detect(store, run_time, settings, contamination)
    return store
