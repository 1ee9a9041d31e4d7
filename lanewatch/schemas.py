"""Column names, schemas and storage limits for the tables shared between jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str], input_name: str) -> None:
    """Fail fast with an error listing all required columns missing from ``df``."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{input_name}: missing required columns {', '.join(missing)}"
        )


def build_schema(*parts: Iterable[StructField], **types: DataType) -> StructType:
    """Build a schema from the fields in ``parts``, followed by one nullable field per keyword."""
    fields = [field for part in parts for field in part]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in types.items()]
    )


# Shipping lane key. Exports have no vendor field, so numbered lanes act as proxies for suppliers.
LANE_COLUMNS = ("market", "order_region", "shipping_mode")

# Input features of the anomaly model. A forest's feature_no is an index into this tuple.
FEATURES = ("delay_days", "quantity", "discount_rate", "profit_ratio")

# The only columns updated when an upsert matches an existing row.
DELIVERY_STATE_COLUMNS = (
    "delay_days",
    "is_delayed",
    "late_delivery_risk",
    "delivery_status",
)
SUPPLIER_METRICS = ("total_orders", "avg_delay_days", "late_rate", "avg_quantity")

# Staged rows are applied in this order.
LOAD_ORDER = ("batch_id", "row_id")

# Maps raw export headers to column names. Other headers are dropped.
RAW_HEADERS = {
    "Order Id": "order_id",
    "order date (DateOrders)": "order_date",
    "shipping date (DateOrders)": "ship_date",
    "Days for shipping (real)": "ship_days_real",
    "Days for shipment (scheduled)": "ship_days_sched",
    "Late_delivery_risk": "late_delivery_risk",
    "Delivery Status": "delivery_status",
    "Order Item Quantity": "quantity",
    "Order Item Discount Rate": "discount_rate",
    "Order Item Profit Ratio": "profit_ratio",
    "Product Name": "product_name",
    "Category Name": "category_name",
    "Market": "market",
    "Order Region": "order_region",
    "Order Status": "order_status",
    "Shipping Mode": "shipping_mode",
    "Customer Id": "customer_id",
    "Customer Segment": "customer_segment",
}

# Exports may omit these columns because no stored table uses them.
OPTIONAL_COLUMNS = ("customer_id", "customer_segment")

# Maximum stored string lengths, in code points.
TEXT_LIMITS = {
    "delivery_status": 50,
    "order_status": 50,
    "product_name": 200,
    "category_name": 100,
    "market": 100,
    "order_region": 100,
    "shipping_mode": 50,
    "risk_level": 10,
}

# Maximum number of digits stored in the small integer columns.
DIGIT_LIMITS = {
    "is_delayed": 1,
    "late_delivery_risk": 1,
    "order_year": 4,
    "order_month": 2,
}

ORDER_LINE_SCHEMA = build_schema(
    order_id=LongType(),
    order_date=StringType(),
    ship_date=StringType(),
    ship_days_real=DoubleType(),
    ship_days_sched=DoubleType(),
    late_delivery_risk=IntegerType(),
    delivery_status=StringType(),
    quantity=DoubleType(),
    discount_rate=DoubleType(),
    profit_ratio=DoubleType(),
    product_name=StringType(),
    category_name=StringType(),
    market=StringType(),
    order_region=StringType(),
    order_status=StringType(),
    shipping_mode=StringType(),
    customer_id=LongType(),
    customer_segment=StringType(),
)

STAGED_SUPPLIER_SCHEMA = build_schema(
    supplier_id=LongType(),
    market=StringType(),
    order_region=StringType(),
    shipping_mode=StringType(),
    total_orders=LongType(),
    avg_delay_days=DoubleType(),
    late_rate=DoubleType(),
    avg_quantity=DoubleType(),
)

STAGED_ORDER_SCHEMA = build_schema(
    order_id=LongType(),
    supplier_id=LongType(),
    order_date_str=StringType(),
    ship_date_str=StringType(),
    ship_days_real=DoubleType(),
    ship_days_sched=DoubleType(),
    delay_days=DoubleType(),
    is_delayed=IntegerType(),
    late_delivery_risk=IntegerType(),
    delivery_status=StringType(),
    order_status=StringType(),
    quantity=DoubleType(),
    discount_rate=DoubleType(),
    profit_ratio=DoubleType(),
    product_name=StringType(),
    category_name=StringType(),
    market=StringType(),
    order_region=StringType(),
    shipping_mode=StringType(),
    order_year=IntegerType(),
    order_month=IntegerType(),
)

SUPPLIER_SCHEMA = build_schema(
    supplier_id=LongType(),
    market=StringType(),
    order_region=StringType(),
    shipping_mode=StringType(),
    total_orders=LongType(),
    avg_delay_days=DecimalType(10, 2),
    late_rate=DecimalType(6, 2),
    avg_quantity=DecimalType(10, 2),
    created_at=TimestampNTZType(),
)

ORDER_SCHEMA = build_schema(
    order_id=LongType(),
    supplier_id=LongType(),
    order_date=DateType(),
    ship_date=DateType(),
    ship_days_real=DoubleType(),
    ship_days_sched=DoubleType(),
    delay_days=DecimalType(10, 2),
    is_delayed=IntegerType(),
    late_delivery_risk=IntegerType(),
    delivery_status=StringType(),
    order_status=StringType(),
    quantity=LongType(),
    discount_rate=DecimalType(8, 4),
    profit_ratio=DecimalType(8, 4),
    product_name=StringType(),
    category_name=StringType(),
    market=StringType(),
    order_region=StringType(),
    shipping_mode=StringType(),
    order_year=IntegerType(),
    order_month=IntegerType(),
    created_at=TimestampNTZType(),
)

ANOMALY_RESULT_SCHEMA = build_schema(
    result_id=LongType(),
    order_id=LongType(),
    anomaly_score=DecimalType(10, 6),
    is_anomaly=IntegerType(),
    risk_level=StringType(),
    delay_days=DecimalType(10, 2),
    quantity=LongType(),
    discount_rate=DecimalType(8, 4),
    profit_ratio=DecimalType(8, 4),
    detected_at=TimestampNTZType(),
)

LOAD_POSITION_SCHEMA = build_schema(batch_id=LongType(), row_id=LongType())

# staged_row holds the full staged row serialized as JSON.
REJECTED_ORDER_SCHEMA = build_schema(
    LOAD_POSITION_SCHEMA,
    order_id=LongType(),
    reason=StringType(),
    staged_row=StringType(),
)

# Node n has children 2n (value <= threshold) and 2n + 1. Leaves have feature_no -1.
FOREST_NODE_SCHEMA = build_schema(
    tree_id=LongType(),
    node_no=IntegerType(),
    node_depth=IntegerType(),
    feature_no=IntegerType(),
    threshold=DoubleType(),
    n_rows=IntegerType(),
)
