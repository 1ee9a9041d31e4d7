"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from lanewatch.functions.sql import comma_separated
from lanewatch.operators.frames import aggregate, derive, project
from lanewatch.workspace import checkpoint_with_metrics

MAX_BROADCAST_BYTES = 64 << 20

# A key with more rows than this is a hot key and is spread over several tasks.
HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 100_000
MAX_SALTS = 4096

_BYTES_PER_FIELD = 16


def _byte_size_sql(value: str, kind: DataType) -> str:
    if isinstance(kind, StructType):
        return " + ".join(_byte_size_sql(f"{value}.{f.name}", f.dataType) for f in kind)
    if isinstance(kind, ArrayType):
        element_size = _byte_size_sql("it", kind.elementType)
        return f"coalesce(aggregate({value}, 0L, (total, it) -> total + {element_size}), 0)"
    if isinstance(kind, StringType | BinaryType):
        return f"{_BYTES_PER_FIELD}L + coalesce(octet_length({value}), 0)"
    return f"{_BYTES_PER_FIELD}L"


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table, expected to be small, with its row count and size."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        row_size = " + ".join(
            _byte_size_sql(field.name, field.dataType) for field in df.schema
        )
        df, metrics = checkpoint_with_metrics(
            df, n_rows="count(*)", n_bytes=f"sum({row_size})"
        )
        return cls(df, metrics["n_rows"], metrics["n_bytes"] or 0)

    @property
    def is_small(self) -> bool:
        return self.n_bytes <= MAX_BROADCAST_BYTES

    def join_to(
        self, fact_df: DataFrame, keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Use a broadcast join if the lookup is small enough, and a salted join otherwise."""
        if self.is_small:
            return fact_df.join(F.broadcast(self.rows), list(keys), how)
        return salted_join(fact_df, self.rows, keys, how)


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``fact_df`` to a lookup table that is expected, but not guaranteed, to be small."""
    return Lookup.of(lookup_df).join_to(fact_df, keys, how)


@dataclass(frozen=True)
class HotKeys:
    """The skewed keys of a table, including null, that have too many rows for one task.

    Keys are identified by hash and limited to the MAX_HOT_KEYS most frequent, so the list can
    always be broadcast. Any other key has a negligible share of the rows and is not treated as hot.
    """

    _key_hash: str
    _sizes: DataFrame
    n_rows: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], max_rows: int) -> "HotKeys":
        typed_keys = (
            f"CAST({key} AS {df.schema[key].dataType.simpleString()})" for key in keys
        )
        key_hash = f"xxhash64({comma_separated(typed_keys)})"
        key_counts_df = aggregate(
            project(df, _key_hash=key_hash), ["_key_hash"], _key_rows="count(*)"
        )
        sorted_keys_df = key_counts_df.where(f"_key_rows > {max_rows}").orderBy(
            F.desc("_key_rows")
        )
        hot_keys_df, metrics = checkpoint_with_metrics(
            sorted_keys_df.limit(MAX_HOT_KEYS), n_rows="sum(_key_rows)"
        )
        return cls(key_hash, hot_keys_df, metrics["n_rows"] or 0)

    def mark(self, df: DataFrame) -> DataFrame:
        """Add _key_rows, which holds the row count for hot keys and null for other keys."""
        join_condition = F.expr(f"_key_hash = {self._key_hash}")
        return df.join(F.broadcast(self._sizes), join_condition, "left").drop(
            "_key_hash"
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with hot keys and all other rows."""
        marked_df = self.mark(df)
        hot_df = marked_df.where("_key_rows IS NOT NULL")
        non_hot_df = marked_df.where("_key_rows IS NULL")
        return hot_df.drop("_key_rows"), non_hot_df.drop("_key_rows")


def shuffle_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Sort-merge join two potentially large tables, never broadcasting either side.

    Spark estimates a key column's size as a fraction of a wide table's compressed files, so it
    could otherwise broadcast ten million keys as if they were a few megabytes.
    """
    return left.join(right.hint("merge"), list(keys), how)


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``fact_df`` to a large table with few rows per key; ``how`` is inner or a left join.

    Fact rows with a hot key are spread over several salts, and only that key's lookup rows are
    replicated for each salt. ``fact_df`` is scanned twice, the first time for its keys only.
    """
    hot_keys = HotKeys.of(fact_df, keys, HOT_KEY_ROWS)
    if not hot_keys.n_rows:
        return shuffle_join(fact_df, lookup_df, keys, how)
    n_salts = f"int(least(coalesce(_key_rows, 0) DIV {HOT_KEY_ROWS} + 1, {MAX_SALTS}))"
    # Salt by partition ID rather than row hash, so that identical rows are also spread out.
    salted_df = derive(
        hot_keys.mark(fact_df), _salt=f"spark_partition_id() % {n_salts}"
    )
    replicated_df = derive(
        hot_keys.mark(lookup_df), _salt=f"explode(sequence(0, {n_salts} - 1))"
    )
    join_inputs = salted_df.drop("_key_rows"), replicated_df.drop("_key_rows")
    return shuffle_join(*join_inputs, [*keys, "_salt"], how).drop("_salt")
