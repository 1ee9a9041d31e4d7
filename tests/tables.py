"""Small input tables of synthetic test data, much of it intentionally malformed."""

import csv
import datetime as dt
import io
import random
import shutil
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StringType, TimestampNTZType

from lanewatch import schemas
from lanewatch.schemas import RAW_HEADERS, build_schema

NAN = float("nan")
FIXED_TIMESTAMP = dt.datetime(2024, 3, 20, 12, 0)

_POSITION_SCHEMA = build_schema(row_id=LongType(), batch_id=LongType())
SCHEMAS = {
    "order_lines": build_schema(
        build_schema(line_id=LongType()),
        schemas.ORDER_LINE_SCHEMA,
        received_at=TimestampNTZType(),
    ),
    "order_files": build_schema(
        file_id=LongType(),
        file_name=StringType(),
        received_at=TimestampNTZType(),
        content=BinaryType(),
    ),
    "staged_orders": build_schema(
        _POSITION_SCHEMA,
        schemas.STAGED_ORDER_SCHEMA[:2],
        **dict.fromkeys(schemas.STAGED_ORDER_SCHEMA.names[2:], StringType()),
        staged_at=TimestampNTZType(),
    ),
    "staged_suppliers": build_schema(_POSITION_SCHEMA, schemas.SUPPLIER_SCHEMA[:-1]),
    "stored_orders": schemas.ORDER_SCHEMA,
    "stored_suppliers": schemas.SUPPLIER_SCHEMA,
    "stored_anomalies": schemas.ANOMALY_RESULT_SCHEMA,
}


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Create an Arrow table with an input table's schema, filling omitted columns with null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def create_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame, *sort_columns: str) -> list[dict]:
    return (df.orderBy(*sort_columns) if sort_columns else df).toArrow().to_pylist()


def write_data_dir(
    data_dir: Path, rows_by_table: dict[str, list[dict]], forest_dir: str
) -> str:
    """Write all input tables (empty if omitted) and copy the saved forest from ``forest_dir``."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    shutil.copyfile(
        f"{forest_dir}/saved_forest.parquet", data_dir / "saved_forest.parquet"
    )
    return str(data_dir)


def make_staged_order(
    row_id: int, order_id: int, batch_id: int = 1, **overrides
) -> dict:
    """Build a staged order row from valid defaults and apply ``overrides``."""
    row = dict.fromkeys(schemas.STAGED_ORDER_SCHEMA.names, "1")
    row |= {
        "order_date_str": "2024-01-05",
        "ship_date_str": "2024-01-08",
        "supplier_id": 1,
    }
    row |= {
        "row_id": row_id,
        "batch_id": batch_id,
        "order_id": order_id,
        "staged_at": FIXED_TIMESTAMP,
    }
    return row | overrides


def to_csv_bytes(
    records: list[list[str]],
    line_terminator: str = "\n",
    quoting: int = csv.QUOTE_MINIMAL,
) -> bytes:
    buffer = io.StringIO(newline="")
    csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(
        records
    )
    return buffer.getvalue().encode("latin-1")


# The second timestamp does not exist in time zones that start daylight saving on that date.
_VALID_TIMESTAMPS = [
    "1/5/2024 9:05",
    "3/10/2024 2:30",
    "02/29/2024 00:00",
    "12/31/2023 23:59",
    "10/1/2023 1:00",
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "2/29/2023 1:00",
    "1/5/2024 24:00",
    " 1/5/2024 9:05",
    "2024-01-05",
    "1/5/2024 9:05\n",
]
_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "N/A",
    "Unknown",
    'a "b", c',
    "line\r\nbreak",
    "back\\",
    "é" * 201,
    "📦" * 120,
]
_EDGE_CASE_NUMERIC_STRINGS = [
    None,
    "",
    "nan",
    "inf",
    "-inf",
    " 2 ",
    "-3.7",
    "-1.005",
    "1e1",
    "5e-05",
    "1,5",
    "99999.99995",
    "1e30",
]
_LANE_KEY_VALUES = {
    "market": (
        ["North", "Ésterune"],
        [None, "", "north", "North ", "Unknown", "ÉSTERUNE", "📦", "Ａ"],
    ),
    "order_region": (["Coast"], [None, "r" * 100, "r" * 101, "r" * 102]),
    "shipping_mode": (["Air", "Sea"], [None, " Air", ""]),
}


class _RandomValueGenerator(random.Random):
    def mostly(
        self, common_values: list, rare_values: list, rare_probability: float = 0.15
    ):
        return self.choice(
            rare_values if self.random() < rare_probability else common_values
        )

    def hot(self, n_keys: int) -> int:
        """Return a key from 1 to ``n_keys``, skewed so that key 1 has probability 1/3."""
        return self.mostly(range(2, n_keys + 1), [1], 1 / 3)

    def lane(self) -> dict:
        return {name: self.mostly(*values) for name, values in _LANE_KEY_VALUES.items()}

    def labels(self, *columns: str) -> dict:
        return {name: self.mostly(["a", "b"], _EDGE_CASE_STRINGS) for name in columns}

    def decimal(self, low: int, high: int, scale: int) -> Decimal | None:
        return self.mostly(
            [Decimal(self.randint(low, high)).scaleb(-scale)], [None], 0.1
        )

    def features(self) -> dict:
        return {
            "delay_days": self.mostly(
                [Decimal(days) for days in (-1, 0, 0, 1, 2)],
                [None, Decimal("0.01"), Decimal(55)],
            ),
            "quantity": self.mostly([1, 2, 3], [None, -4, 500, 10**12]),
            "discount_rate": self.decimal(0, 2, 1),
            "profit_ratio": self.mostly(
                [self.decimal(0, 4000, 4), Decimal("0.25")], [Decimal("-3.5")], 0.05
            ),
        }

    def metrics(self) -> dict:
        return {
            "total_orders": self.mostly([5, 70], [None]),
            "avg_delay_days": self.decimal(-100, 300, 2),
            "late_rate": self.decimal(1, 3, 0),
            "avg_quantity": self.decimal(100, 300, 2),
        }


def _generate_order_line(rng: _RandomValueGenerator) -> dict:
    return {
        "order_id": rng.mostly([rng.hot(150) * 3], [None], 0.05),
        "order_date": rng.mostly(_VALID_TIMESTAMPS, _INVALID_TIMESTAMPS, 0.08),
        "ship_date": rng.mostly(_VALID_TIMESTAMPS, _INVALID_TIMESTAMPS, 0.08),
        "ship_days_real": rng.mostly(
            [0.0, 1.0, 2.5, 4.0], [None, NAN, -0.0, 60.0, 2.125, 1e9]
        ),
        "ship_days_sched": rng.mostly([0.0, 2.0], [None, NAN], 0.05),
        "late_delivery_risk": rng.mostly([0, 1], [None, 10]),
        "quantity": rng.mostly([1.0, 2.0, 3.0, 4.0], [None, NAN, -2.5, 900.0], 0.3),
        "discount_rate": rng.mostly([0.0, 0.1], [None, NAN, 0.00005, 12345.0]),
        "profit_ratio": rng.mostly([round(rng.random(), 5)], [None, NAN, -0.0]),
        "customer_id": rng.mostly([rng.hot(6)], [None]),
        **rng.lane(),
        **rng.labels(
            "delivery_status",
            "order_status",
            "product_name",
            "category_name",
            "customer_segment",
        ),
    }


def _generate_export(rng: _RandomValueGenerator) -> bytes:
    header = rng.sample(
        [*RAW_HEADERS, 'Note, "free"\ntext', "order id"],
        rng.choice([17, 19, 20, 20, 20]),
    )
    edge_cases = [
        text
        for text in _EDGE_CASE_STRINGS
        + _EDGE_CASE_NUMERIC_STRINGS
        + _INVALID_TIMESTAMPS
        if text is not None and "📦" not in text
    ]
    edge_cases += [
        "\n\n",
        '"',
        "12.0",
        "9223372036854775807",
        "9223372036854775808",
        "2147483648",
    ]
    records = [header]
    for _ in range(rng.choice([0, 1, 12, 40])):
        fields = [
            rng.mostly(
                _VALID_TIMESTAMPS if "date" in name else [str(rng.hot(30))],
                edge_cases,
                0.1,
            )
            for name in header
        ]
        records.append(
            rng.mostly([fields], [[], [""], [" "], fields[:5], [*fields, ""]])
        )
    content = to_csv_bytes(
        records,
        rng.choice(["\n", "\r\n"]),
        rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    return rng.choice([content, b"\r\n\n" + content, content.rstrip(b"\r\n")])


def _generate_staged_order(rng: _RandomValueGenerator, row_id: int) -> dict:
    numeric_columns = [
        field.name
        for field in schemas.STAGED_ORDER_SCHEMA[4:]
        if field.dataType != StringType()
    ]
    date_choices = ["2024-02-29", "0001-01-01", "9999-12-31"], [
        None,
        "2023-02-29",
        "2024-1-5",
        "2024-01-05 00:00:00",
    ]
    return make_staged_order(
        row_id,
        order_id=rng.hot(60) * 7,
        batch_id=rng.choice([1, 2, 5, 9]),
        supplier_id=rng.mostly([rng.hot(14)], [None, 0, 99]),
        **{
            name: rng.mostly(*date_choices, 0.04)
            for name in ("order_date_str", "ship_date_str")
        },
        **{
            name: rng.mostly(["1", "1.0"], _EDGE_CASE_NUMERIC_STRINGS, 0.08)
            for name in numeric_columns
        },
        **rng.lane(),
        **rng.labels("delivery_status", "product_name"),
    )


def _generate_stored_order(rng: _RandomValueGenerator, order_id: int) -> dict:
    order_date = dt.date(2022, 11, 1) + dt.timedelta(rng.randrange(420))
    row = {
        "supplier_id": rng.mostly([rng.hot(8)], [99]),
        "order_date": order_date,
        "ship_date": order_date + dt.timedelta(rng.choice([-2, 0, 1, 3, 40])),
        "ship_days_real": rng.choice([1.0, 2.0, 2.005]),
        "ship_days_sched": rng.mostly([0.0, 1.0, 2.5], [-1.0, 1e300]),
        "is_delayed": rng.mostly([0, 1], [2, -1], 0.05),
        "late_delivery_risk": rng.mostly([0, 1], [9]),
        "order_year": order_date.year,
        "order_month": rng.mostly([order_date.month], [0, 13]),
        "created_at": FIXED_TIMESTAMP,
        **rng.features(),
        **rng.lane(),
        **rng.labels(
            "delivery_status", "order_status", "product_name", "category_name"
        ),
    }
    row_with_nulls = {
        name: rng.mostly([value], [None], 0.03) for name, value in row.items()
    }
    return _truncate_strings(row_with_nulls) | {"order_id": order_id}


def _truncate_strings(row: dict) -> dict:
    return {
        name: value[: schemas.TEXT_LIMITS[name]] if isinstance(value, str) else value
        for name, value in row.items()
    }


def _generate_anomaly_result(rng: _RandomValueGenerator, result_id: int) -> dict:
    return {
        "result_id": result_id,
        "order_id": rng.mostly([rng.hot(60)], [None, 5000]),
        "anomaly_score": rng.decimal(-20, -1, 2),
        "risk_level": rng.mostly(["HIGH", "MEDIUM", "LOW"], [None, "low", "NORMAL"]),
        **rng.features(),
    }


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, in random order."""
    rng = _RandomValueGenerator(seed)
    lines = [_generate_order_line(rng) for _ in range(400)]
    lines += [lines[3]] * 20 + lines[:10]
    contents = [_generate_export(rng) for _ in range(12)]
    contents += [contents[0], b"", b"", b"\n\r\n"]
    staged_orders = [
        _generate_staged_order(rng, row_id)
        for row_id in rng.sample(range(-50, 10**12), 300)
    ]
    staged_suppliers = [
        {
            "row_id": row_id,
            "batch_id": rng.choice([1, 2, 5]),
            "supplier_id": rng.hot(14),
            **rng.lane(),
            **rng.metrics(),
        }
        for row_id in range(60)
    ]
    rows_by_table = {
        "order_lines": [
            line
            | {
                "line_id": line_id,
                "received_at": FIXED_TIMESTAMP - dt.timedelta(rng.randrange(6)),
            }
            for line, line_id in zip(lines, rng.sample(range(-100, 5000), len(lines)))
        ],
        "order_files": [
            {
                "file_id": file_id - 2,
                "file_name": "export.csv",
                "received_at": FIXED_TIMESTAMP + dt.timedelta(file_id % 3),
                "content": content,
            }
            for file_id, content in enumerate(contents)
        ],
        "staged_orders": staged_orders + [staged_orders[0]] * 40 + staged_orders[:15],
        "staged_suppliers": staged_suppliers + staged_suppliers[:5],
        "stored_orders": [
            _generate_stored_order(rng, order_id) for order_id in range(-20, 381)
        ],
        "stored_suppliers": [
            _truncate_strings(
                {"supplier_id": supplier_id, **rng.lane(), **rng.metrics()}
            )
            for supplier_id in (-3, *range(1, 8), 9, 10)
        ],
        "stored_anomalies": [
            _generate_anomaly_result(rng, result_id) for result_id in range(100, 181)
        ],
    }
    for table_rows in rows_by_table.values():
        rng.shuffle(table_rows)
    return rows_by_table
