"""Join group aggregates back to skewed data, where one group may hold a third of the rows.

A window function would sort such a group in a single task. Both helpers pre-aggregate before the
shuffle, and salt the join back so that a large group's rows are spread over many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lanewatch.operators import joins
from lanewatch.operators.frames import aggregate, derive, project
from lanewatch.workspace import write_scratch_table_with_metrics

N_SALTS = 256


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, /, **aggregates: str
) -> DataFrame:
    """Add the named aggregates of each row's group.

    Rows are salted by the column ``salt_by``, and a group's aggregates are replicated to each salt
    present in that group. Evaluation is lazy; ``df`` is read twice.
    """
    salted = derive(df, _salt=f"pmod(xxhash64({salt_by}), {N_SALTS})")
    groups = aggregate(salted, keys, _salts="collect_set(_salt)", **aggregates)
    replicated = project(groups, *keys, *aggregates, _salt="explode(_salts)")
    return salted.join(replicated, [*keys, "_salt"]).drop("_salt")


def find_duplicate_key_rows(df: DataFrame, key: str, /, **aggregates: str) -> DataFrame:
    """Return the rows whose key occurs more than once, with the named aggregates of their group.

    Intended for large tables with mostly unique keys. Writes a scratch table; ``df`` is read twice.
    """
    groups = aggregate(df, [key], _size="count(*)", **aggregates).where("_size > 1")
    groups, metrics = write_scratch_table_with_metrics(groups, size="max(_size)")
    return salted_join(df, groups.drop("_size"), [key], metrics["size"] or 0)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    max_per_key: int,
    how: str = "inner",
) -> DataFrame:
    """Join with hot-key salting, unless ``max_per_key`` rules out hot keys in ``facts``."""
    if max_per_key <= joins.HOT_KEY_ROWS:
        return facts.join(lookup, list(keys), how)
    return joins.salted_join(facts, lookup, keys, how)
