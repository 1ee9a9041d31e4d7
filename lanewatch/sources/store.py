"""Persistent store for suppliers, orders and anomaly results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from lanewatch.functions.sql import literal
from lanewatch.operators.frames import derive, project, union_all
from lanewatch.operators.keyed import UNTOUCHED, sparse_upsert
from lanewatch.schemas import (
    ANOMALY_RESULT_SCHEMA,
    DELIVERY_STATE_COLUMNS,
    LOAD_ORDER,
    LOAD_POSITION_SCHEMA,
    ORDER_SCHEMA,
    REJECTED_ORDER_SCHEMA,
    SUPPLIER_SCHEMA,
    build_schema,
)
from lanewatch.sources import files
from lanewatch.sources.ranged import (
    DEFAULT_MERGE_TASKS,
    RangePartitionedTable,
    MergeTasks,
)
from lanewatch.sources.versioned import VersionedTable

# Appended changes are applied in write order, then in load order within each write.
_CHANGE_ORDER = ("write_no", *LOAD_ORDER)


def open_rejected_orders_table(spark: SparkSession, base_dir: str) -> VersionedTable:
    """Open the quarantine table for staged orders. Rows rejected repeatedly are deduplicated."""
    path = f"{base_dir}/rejected_orders"
    return VersionedTable(
        spark,
        path,
        REJECTED_ORDER_SCHEMA,
        merge=lambda df, new_df: df.union(new_df).distinct(),
    )


def _upsert_staged_rows(
    orders: DataFrame, staged: DataFrame, tasks: MergeTasks = DEFAULT_MERGE_TASKS
) -> DataFrame:
    orders = tasks.deal(orders)
    staged = tasks.deal(staged)
    return sparse_upsert(
        orders, staged, "order_id", DELIVERY_STATE_COLUMNS, _CHANGE_ORDER, tasks.keys
    )


class Store:
    """The supplier, order and anomaly result tables, plus auxiliary tables, under one directory.

    The keyword arguments supply existing tables as read-only initial data. Initial orders are not
    copied until a load rewrites their partition, so pass them every time the store is opened.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        suppliers: DataFrame | None = None,
        orders: DataFrame | None = None,
        anomaly_results: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.suppliers = VersionedTable(
            spark, f"{path}/suppliers", SUPPLIER_SCHEMA, suppliers
        )
        self.orders = RangePartitionedTable(
            spark,
            f"{path}/orders",
            ORDER_SCHEMA,
            orders,
            merge=_upsert_staged_rows,
            increment_schema=build_schema(
                LOAD_POSITION_SCHEMA, ORDER_SCHEMA, write_no=LongType()
            ),
            change_order=_CHANGE_ORDER,
        )
        self.anomaly_results = VersionedTable(
            spark, f"{path}/anomaly_results", ANOMALY_RESULT_SCHEMA, anomaly_results
        )
        self.rejected_orders = open_rejected_orders_table(spark, path)
        self.last_result_id = VersionedTable(
            spark, f"{path}/last_result_id", build_schema(result_id=LongType())
        )

    @property
    def tables(self) -> dict[str, VersionedTable]:
        """The three main tables by name, in dependency order (referenced tables first)."""
        return {
            "suppliers": self.suppliers,
            "orders": self.orders,
            "anomaly_results": self.anomaly_results,
        }

    def create_tables(self) -> None:
        """Create the main tables if they do not exist."""
        for table in self.tables.values():
            table.create_if_absent()

    def upsert_orders(self, changes: DataFrame) -> DataFrame:
        """Upsert converted rows, rewriting only the affected range partitions.

        Returns the written orders with a load_action column.
        """
        written_df = self.orders.apply(derive(changes, write_no="0L"))
        return written_df.fillna(UNTOUCHED, "load_action")

    def append_orders(self, changes: DataFrame, label: str | None = None) -> None:
        """Upsert converted rows without rewriting the table. Changes merge on read, in load order."""
        self.orders.append(
            derive(changes, write_no=literal(self.orders.next_write_no())), label
        )

    def require_orders(self) -> None:
        """Raise ``MissingInputError`` if the orders table does not exist yet."""
        if not self.orders.exists():
            raise files.MissingInputError(
                f"There is no order table in {self.path}; load first"
            )

    def row_counts(self) -> DataFrame:
        """Return the table_name and current row_count of each main table."""
        return union_all(
            project(table.read(), table_name=literal(name), row_count="count(*)")
            for name, table in self.tables.items()
        )
