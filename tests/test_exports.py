import random

import pytest
from lanewatch.plans import preprocessing
from lanewatch.schemas import RAW_HEADERS
from lanewatch.sources.files import MissingInputError
from tests.brute_force import parse_csv_records, parse_export_lines
from tests.tables import read_rows, collect_rows, create_df


def read_export_contents(data_dir: str) -> dict[int, bytes]:
    return dict(
        sorted(
            (file["file_id"], file["content"])
            for file in read_rows(data_dir, "order_files")
        )
    )


def expected_lines(contents: dict) -> list[dict]:
    return [
        line for file in sorted(contents.items()) for line in parse_export_lines(*file)
    ]


def expected_report(contents: dict) -> list[dict]:
    report = []
    for file_id, content in sorted(contents.items()):
        header = next(iter(parse_csv_records(content)), [])
        missing_headers = [name for name in RAW_HEADERS if name not in header]
        report.append(
            {
                "file_id": file_id,
                "n_columns": len(header),
                "missing_headers": "|".join(missing_headers),
                "n_unused": sum(name not in RAW_HEADERS for name in header),
                "is_accepted": set(missing_headers)
                <= {"Customer Id", "Customer Segment"},
            }
        )
    return report


def test_sample_exports_match_python_csv_reader(spark, medium_dir):
    lines_df = preprocessing.ingest_order_files(spark, medium_dir)
    assert collect_rows(lines_df, "file_id", "record_no") == expected_lines(
        read_export_contents(medium_dir)
    )


def test_edge_case_exports_match_python_csv_reader(spark, awkward_dir, either_size):
    lines_df = preprocessing.ingest_order_files(spark, awkward_dir)
    assert collect_rows(lines_df, "file_id", "record_no") == expected_lines(
        read_export_contents(awkward_dir)
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_header_check(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    report_df = preprocessing.check_file_headers(spark, data_dir)
    assert collect_rows(report_df, "file_id") == expected_report(
        read_export_contents(data_dir)
    )


def test_ingest_warns_on_missing_headers_and_saves_overlong_records(
    spark, awkward_dir, tmp_path, task_warnings
):
    contents = read_export_contents(awkward_dir)
    preprocessing.ingest_order_files(spark, awkward_dir, str(tmp_path))
    warnings = task_warnings()

    files_missing_headers = [
        file for file in expected_report(contents) if file["missing_headers"]
    ]
    assert len(warnings) == len(files_missing_headers) > 0
    for file in files_missing_headers:
        assert any(
            f"File {file['file_id']} " in message and file["missing_headers"] in message
            for message in warnings
        )

    expected_overlong = [
        (file_id, record_no, record)
        for file_id, content in contents.items()
        for record_no, record in enumerate(parse_csv_records(content))
        if len(record) > len(parse_csv_records(content)[0])
    ]
    written_rows = sorted(
        spark.read.parquet(f"{tmp_path}/overlong_records/*").collect()
    )
    actual_overlong = [
        (*row[:2], parse_csv_records(row.record.encode("latin-1"))[0])
        for row in written_rows
    ]
    assert actual_overlong == expected_overlong != []
