"""Deduplication and upserts by key.

All of these use aggregates, so partial aggregation reduces skewed keys before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lanewatch.functions.sql import struct
from lanewatch.operators.frames import aggregate, derive, estimate_bytes, project
from lanewatch.operators.joins import Lookup

INSERTED = "inserted"
MATCHED = "matched"
UNTOUCHED = "untouched"

# Below this changes-to-target size ratio, it is worth excluding unaffected rows from the shuffle.
MAX_SPARSE_SHARE = 0.2


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    value_struct = struct(column for column in df.columns if column not in keys)
    sort_key = struct(order) if len(order) > 1 else order[0]
    deduped_df = aggregate(df, keys, _row=f"{agg_func}({value_struct}, {sort_key})")
    return project(
        deduped_df, *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``, which must not be null."""
    return _select_row_per_key(df, keys, order, "min_by")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``, which must not be null."""
    return _select_row_per_key(df, keys, order, "max_by")


def first_and_last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return two rows per key, the first and the last. An upsert needs no other changes."""
    return first_per_key(df, keys, order).unionByName(last_per_key(df, keys, order))


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    update_columns: Sequence[str],
    order: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``changes`` into ``target`` as if applied in sequence, adding a ``load_action`` column.

    A change with a new key is inserted in full. One with an existing key, stored or just inserted,
    overwrites ``update_columns``, even with nulls. Only the first and last change per key affect
    the result, so one aggregation and one join are enough. Without ``order``, keys in ``changes``
    must be unique. The ``within`` columns are added to the join key, so two tables that are
    already partitioned by them are not shuffled again.
    """
    keys = [*within, key]
    insert_only_columns = [
        name for name in target.columns if name not in (*keys, *update_columns)
    ]
    insert_struct = struct(insert_only_columns)
    update_struct = struct(update_columns)
    if order:
        net_changes = aggregate(
            changes,
            keys,
            _first=f"min_by({insert_struct}, {struct(order)})",
            _last=f"max_by({update_struct}, {struct(order)})",
        )
    else:
        net_changes = project(changes, *keys, _first=insert_struct, _last=update_struct)

    merge_exprs = {name: name for name in keys}
    merge_exprs |= {
        name: f"IF(_is_stored, {name}, _first.{name})" for name in insert_only_columns
    }
    merge_exprs |= {
        name: f"IF(_last IS NULL, {name}, _last.{name})" for name in update_columns
    }
    return project(
        project(target, "*", _is_stored="true").join(net_changes, keys, "full"),
        **{name: merge_exprs[name] for name in target.columns},
        load_action=f"""CASE
            WHEN _last IS NULL THEN '{UNTOUCHED}'
            WHEN _is_stored THEN '{MATCHED}'
            ELSE '{INSERTED}'
        END""",
    )


def is_sparse_update(target: DataFrame, changes: DataFrame) -> bool:
    """Return whether ``changes`` is small relative to ``target``, based on size estimates."""
    return estimate_bytes(changes) < MAX_SPARSE_SHARE * estimate_bytes(target)


def split_by_affected_keys(
    target: DataFrame, changes: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``target`` into rows that ``changes`` may affect and rows that it cannot affect.

    The split does not shuffle the target. It is skipped if the changes are large relative to the
    target or have too many keys to broadcast.
    """
    if is_sparse_update(target, changes):
        keys = Lookup.of(project(changes, key).distinct())
        if keys.is_small:
            return keys.join_to(target, [key], "left_semi"), keys.join_to(
                target, [key], "left_anti"
            )
    return target, target.where("false")


def sparse_upsert(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    update_columns: Sequence[str],
    order: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Run ``upsert`` on a large target, passing unaffected rows through without a shuffle."""
    affected_df, unaffected_df = split_by_affected_keys(target, changes, key)
    merged_df = upsert(affected_df, changes, key, update_columns, order, within)
    return merged_df.unionByName(derive(unaffected_df, load_action=f"'{UNTOUCHED}'"))
