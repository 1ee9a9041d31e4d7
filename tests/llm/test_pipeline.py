"""Pipeline tests using synthetic documents that each target a specific stage."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lanewatch.workspace import scratch_table
from tests.llm import corpus
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    replace_words,
    generate_text,
)
from tests.llm.test_packing import assert_complete_packing, ids_of

ITEM = generate_text(900, 25)
FOOTER = generate_text(901, 60)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "benchmark": {"item_id": [1], "text": [ITEM]},
        "labels": {"doc_id": range(100, 140), "toxic": [1] * 6 + [0] * 34},
        "documents": {
            "doc_id": [1, 2],
            "text": ["hello world"] * 2,
            "source": ["web"] * 2,
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_targeted_content(spark, data_dir):
    texts = {
        n: generate_text(n, 200) + " grozzle wibbet" * (n < 106)
        for n in range(100, 160)
    }
    texts |= {
        200: f"Grozzle! {generate_text(200, 50)} wibbet",
        201: f"{generate_text(201, 50)}\n{FOOTER}",
        202: f"{replace_words(FOOTER, 1, seed=0)}\n{generate_text(202, 50)}",
        203: texts[150],
        204: replace_words(texts[151], 3, seed=0),
        205: f"{generate_text(205, 50)} {ITEM.upper()}, {generate_text(206, 50)}",
    }
    docs = create_documents_df(spark, [*corpus.EDGE_CASE_ROWS, *texts.items()])
    docs = corpus.with_conflicting_columns(
        docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    )
    remaining_ids, expected_dtypes = {
        *texts,
        *corpus.EDGE_CASE_TEXTS,
        None,
    }, docs.dtypes
    dropped_ids_by_stage = [{*range(100, 106), 200}, {None, 7, 203}, {204}, {205}]

    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs = scratch_table(stage(spark, docs, data_dir))
        remaining_ids -= dropped_ids
        assert docs.dtypes == expected_dtypes
        assert {row.doc_id for row in docs.select("doc_id").collect()} == remaining_ids

    expected = corpus.EDGE_CASE_TEXTS | texts | {202: generate_text(202, 50)}
    for doc_id, row in collect_by_id(docs).items():
        assert row.text == expected[doc_id] and row.n_chars in (
            None,
            len(row.text or ""),
        )
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    assert_complete_packing(
        pieces, ids_of({n: expected[n] for n in remaining_ids}), 4096
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, data_dir, stage):
    assert (
        stage(spark, scratch_table(create_documents_df(spark, [])), data_dir).collect()
        == []
    )


def test_pipeline_outputs_token_ids(spark, data_dir):
    [piece] = corpus_pipeline.run(spark, data_dir).collect()
    assert {piece.doc_id: np.frombuffer(piece.ids, "<u4").tolist()} == ids_of(
        {1: "hello world"}
    )
