"""Naive reference implementations of logic with no SQL version, independent of the library's."""

import csv
import datetime as dt
import io
import math
import random
import re
from fractions import Fraction

import numpy as np
from pyspark.sql.types import DoubleType, IntegerType, StringType

from lanewatch.functions.text import MISSING_MARKERS
from lanewatch.schemas import FEATURES, ORDER_LINE_SCHEMA, RAW_HEADERS


def parse_csv_records(content: bytes) -> list[list[str]]:
    return [
        record
        for record in csv.reader(io.StringIO(content.decode("latin-1"), newline=""))
        if record
    ]


def _parse_value(text: str | None, data_type):
    if text is None or text in MISSING_MARKERS:
        return None
    if data_type == StringType():
        return text
    if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text):
        return None
    if data_type == DoubleType():
        return float(text) if math.isfinite(float(text)) else None
    value = Fraction(text)
    bound = 2 ** (31 if data_type == IntegerType() else 63)
    return int(value) if value.denominator == 1 and -bound <= value < bound else None


def parse_export_lines(file_id, content: bytes) -> list[dict]:
    """Parse an export into typed order lines using Python's CSV reader."""
    header, *records = parse_csv_records(content) or [[]]
    lines = []
    for record_no, record in enumerate(records, start=1):
        if len(record) <= len(header):
            fields = dict(zip(header, record))
            values = {
                name: _parse_value(
                    fields.get(raw_header), ORDER_LINE_SCHEMA[name].dataType
                )
                for raw_header, name in RAW_HEADERS.items()
            }
            lines.append({"file_id": file_id, "record_no": record_no, **values})
    return lines


def _is_valid_timestamp(text: str | None) -> bool:
    try:
        dt.datetime.strptime(text or "", "%m/%d/%Y %H:%M")
    except ValueError:
        return False
    return bool(re.fullmatch(r"\d\d?/\d\d?/\d{4} \d\d?:\d\d", text))


def is_usable(line: dict) -> bool:
    required_values = [
        line[name] for name in ("order_id", "ship_days_real", "ship_days_sched")
    ]
    is_complete = all(
        value is not None and not math.isnan(value) for value in required_values
    )
    return (
        is_complete
        and _is_valid_timestamp(line["order_date"])
        and _is_valid_timestamp(line["ship_date"])
    )


def counts_per_file(lines: list[dict]) -> list[tuple]:
    """Count each file's usable lines, unusable lines, and distinct orders among the usable lines."""
    counts = []
    for file_id in sorted({line["file_id"] for line in lines}):
        file_lines = [line for line in lines if line["file_id"] == file_id]
        order_ids = [line["order_id"] for line in file_lines if is_usable(line)]
        counts.append(
            (
                file_id,
                len(order_ids),
                len(file_lines) - len(order_ids),
                len(set(order_ids)),
            )
        )
    return counts


def matrix(rows: list[dict], features=FEATURES) -> np.ndarray:
    return np.array([[float(row[name] or 0) for name in features] for row in rows])


def average_path_length(n: int) -> float:
    return n - 1 if n <= 2 else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def compute_forest_scores(
    train: np.ndarray, points: np.ndarray, seed: int = 1
) -> np.ndarray:
    """Return raw scores for ``points`` from a standard recursive isolation forest fit on ``train``."""
    rng = random.Random(seed)
    sample_size = min(256, len(train))
    path_lengths = np.zeros(len(points))
    if sample_size == 1:
        return path_lengths - 0.5

    def accumulate_path_lengths(
        sample: np.ndarray, point_indices: np.ndarray, depth: int
    ) -> None:
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if not len(splittable_features) or depth == math.ceil(math.log2(sample_size)):
            path_lengths[point_indices] += depth + average_path_length(len(sample))
            return
        feature = splittable_features[rng.randrange(len(splittable_features))]
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for compare in (np.less_equal, np.greater):
            accumulate_path_lengths(
                sample[compare(sample[:, feature], threshold)],
                point_indices[compare(points[point_indices, feature], threshold)],
                depth + 1,
            )

    for _ in range(200):
        accumulate_path_lengths(
            train[rng.sample(range(len(train)), sample_size)], np.arange(len(points)), 0
        )
    return -(2 ** (-path_lengths / 200 / average_path_length(sample_size)))


def percentile(values, pct: int) -> float:
    ordered = sorted(values)
    index, remainder = divmod(pct * (len(ordered) - 1), 100)
    return ordered[index] + (
        remainder and (ordered[index + 1] - ordered[index]) * remainder / 100
    )


def get_risk_tier(anomaly_score: float) -> str:
    thresholds = [(-0.15, "HIGH"), (-0.08, "MEDIUM"), (0, "LOW"), (math.inf, "NORMAL")]
    return next(tier for threshold, tier in thresholds if anomaly_score < threshold)
