"""Input helpers for the operators: id deduplication, bounded sampling and unique column names."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.functions.sql import comma_separated
from lanewatch.operators.frames import aggregate, project
from lanewatch.operators.joins import Lookup

log = logging.getLogger(__name__)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per non-null id, for operators that require a unique key.

    Duplicates are resolved deterministically by content hash, and the number of dropped rows is
    logged. The id column is checked first, so a table with unique, non-null ids is not shuffled.
    """
    key_counts = aggregate(df.select(key), [key], n="count(*)")
    n_dropped = aggregate(key_counts, n=f"sum(IF({key} IS NULL, n, n - 1))").first().n
    if not n_dropped:
        return df
    log.warning("Left out %d rows whose %s is null or repeated", n_dropped, key)
    rank_col = unique_column_name(df, "place")
    window = Window.partitionBy(key).orderBy(F.md5(F.to_json(F.struct("*"))))
    ranked_df = df.where(f"{key} IS NOT NULL").withColumn(
        rank_col, F.row_number().over(window)
    )
    return ranked_df.where(f"{rank_col} = 1").drop(rank_col)


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_df`` on doc_id, broadcasting a small id set."""
    lookup = Lookup.of(excluded_df.select("doc_id"))
    ids_df = F.broadcast(lookup.rows) if lookup.is_small else lookup.rows
    return docs.join(ids_df, docs["doc_id"] == ids_df["doc_id"], "left_anti")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select doc_id and text, cast to the types the operators expect."""
    return project(docs, doc_id="bigint(doc_id)", text="string(text)")


def bounded_sample(
    df: DataFrame, max_rows: int, *keys: str, seed: int = 0
) -> DataFrame:
    """Sample up to ``max_rows`` rows uniformly by lowest key hash, independent of partitioning."""
    return df.orderBy(
        F.expr(f"xxhash64({seed}, {comma_separated(keys)})"), *keys
    ).limit(max_rows)


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return doc_id and label for documents whose labels in ``label_col`` are all 0 or all 1."""
    valid_df = project(
        labels, doc_id="bigint(doc_id)", label=f"int({label_col})"
    ).where("doc_id IS NOT NULL AND label IN (0, 1)")
    label_ranges = aggregate(
        valid_df, ["doc_id"], label="min(label)", highest="max(label)"
    )
    return label_ranges.where("label = highest").drop("highest")
