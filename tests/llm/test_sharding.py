import zlib
from collections import Counter

import pytest

from lanewatch.llm import queries
from lanewatch.llm.sharding import ShardTable, slot_offset_and_step
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, create_documents_df


def test_assigns_slots_round_robin_in_preference_order():
    shards, owners = [3, 5, 8], {}
    for i in range(31):
        offset, step = slot_offset_and_step(shards[i % 3], 31)
        preferred_slots = [(offset + n * step) % 31 for n in range(31)]
        owners[next(slot for slot in preferred_slots if slot not in owners)] = shards[
            i % 3
        ]
    assert ShardTable.of([8, 3, 5], 31).owners == tuple(
        owners[slot] for slot in range(31)
    )


def test_slot_counts_are_balanced_or_proportional_to_weights():
    assert set(Counter(ShardTable.of(range(64)).owners).values()) == {1024, 1025}
    slot_counts = Counter(ShardTable.of({0: 1, 1: 2.5, 2: 0.5}, 4001).owners)
    assert [slot_counts[n] for n in range(3)] == pytest.approx([1000, 2500, 500], abs=2)


def test_adding_or_removing_a_shard_remaps_few_keys():
    table = ShardTable.of(range(64))
    assert 1 / 66 < table.moved_share(ShardTable.of(range(65))) < 1.5 / 65
    assert 1 / 65 < table.moved_share(ShardTable.of(range(1, 64))) < 1.5 / 64


@pytest.mark.parametrize(
    "shards, n_slots", [([], 7), ([1], 8), (range(9), 7), ({1: 0}, 7)]
)
def test_rejects_invalid_parameters(shards, n_slots):
    with pytest.raises(ValueError):
        ShardTable.of(shards, n_slots)


def test_assigns_shards_by_lookup_without_shuffle(spark, capsys):
    table = ShardTable.of(range(4), 101)
    sharded_df = table.place(spark.range(4000), "id")
    sharded_df.explain()
    assert "Exchange hash" not in capsys.readouterr().out
    rows_by_id = collect_by_id(sharded_df, "id")
    assert all(row.shard == table.owners[row.slot] for row in rows_by_id.values())
    assert min(Counter(row.shard for row in rows_by_id.values()).values()) > 880
    string_key_df = table.place(spark.range(50).selectExpr("string(id) AS id"), "id")
    assert all(
        row.shard == rows_by_id[int(row.id)].shard for row in string_key_df.collect()
    )


def test_edge_case_rows_round_trip_through_shard_files(spark, tmp_path):
    docs = corpus.create_edge_case_documents_df(spark)
    table = ShardTable.of(range(4), 101)
    written_df = table.write(docs, str(tmp_path / "shards"))
    data_columns = [
        f"`{name}`" for name in docs.columns if name not in ("slot", "shard")
    ]
    assert Counter(written_df.select(data_columns).collect()) == Counter(
        docs.select(data_columns).collect()
    )
    assert (
        written_df.select("doc_id", "shard").distinct().count()
        == len(corpus.EDGE_CASE_TEXTS) + 1
    )
    assert (
        table.write(create_documents_df(spark, []), str(tmp_path / "none")).collect()
        == []
    )


def test_query_returns_checksum_and_shard_for_every_document(
    spark, small_dir, tmp_path
):
    docs = corpus.read(small_dir, "documents")
    rows_by_id = collect_by_id(
        queries.document_shards(spark, small_dir, str(tmp_path / "shards"))
    )
    checksums = {
        n: zlib.crc32(text.encode()) for n, text in zip(docs.doc_id, docs.text)
    }
    assert {n: row.text_crc32 for n, row in rows_by_id.items()} == checksums
    partition_dirs = {path.name for path in (tmp_path / "shards").glob("shard=*")}
    assert partition_dirs == {f"shard={row.shard}" for row in rows_by_id.values()}
