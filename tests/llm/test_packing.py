import os
import zlib
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lanewatch.llm import packing, queries, tokenizing
from lanewatch.llm.mixture import Mixture
from tests.llm import corpus
from tests.llm.corpus import create_documents_df, generate_text


def ids_of(texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    encoded = tokenizer.encode_batch(
        [t or "" for t in texts.values()], add_special_tokens=False
    )
    return {doc_id: [*encoding.ids, 2] for doc_id, encoding in zip(texts, encoded)}


def assert_complete_packing(pieces, expected_ids, sequence_length):
    """Assert that each token is packed exactly once and all sequences but the last are full."""
    doc_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = expected_ids[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (doc_offsets[piece.doc_id], len(ids))
        piece_tokens = np.array(ids[piece.start : piece.start + piece.length], "<u4")
        assert piece.length > 0 and piece.ids_crc32 == zlib.crc32(
            piece_tokens.tobytes()
        )
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in expected_ids.items()}
    tokens_per_sequence = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == tokens_per_sequence[piece.sequence_id]
        tokens_per_sequence[piece.sequence_id] += piece.length
    assert {tokens_per_sequence[n] for n in range(len(tokens_per_sequence) - 1)} <= {
        sequence_length
    }
    assert max(tokens_per_sequence.values()) <= sequence_length


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(monkeypatch, vocabulary):
    monkeypatch.setattr(tokenizing, "MAX_WORDS_REMEMBERED", 30)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], vocabulary).read_text("utf-8")
    encoder = tokenizing.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = [*"ab'sΣİ7,́ \n\x0b\x1c\x85  ", "<|endoftext|>", "'ll"]

    @settings(deadline=None, database=None)
    @given(
        st.lists(
            st.text() | st.lists(st.sampled_from(fragments)).map("".join), min_size=1
        )
    )
    def assert_encodings_match(texts):
        ids, bounds = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == expected

    assert_encodings_match()


@pytest.mark.parametrize("n_remembered", [1, 5000])
def test_similar_words_do_not_collide_in_encoder_cache(monkeypatch, n_remembered):
    monkeypatch.setattr(tokenizing, "MAX_WORDS_REMEMBERED", n_remembered)
    tokenizer_json = Path(queries.tokenizer_file()).read_text("utf-8")
    encoder = tokenizing.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    # Synthetic edge-case words.
    words = [
        "a" * n + suffix
        for n in (*range(27), 256, 257)
        for suffix in ("", "b", "\0", "É", ".")
    ]
    words += [
        f"{chr(n)}A{chr(n)}{suffix}"
        for n in range(0x530)
        for suffix in ("", ".", "!'s", "\u030c")
    ]
    words += ["<|endoftext|>", "<|EndOfText|>", "End<|endoftext|>.", "End|>"]
    expected = [tokenizer.encode(word, add_special_tokens=False).ids for word in words]
    for _ in range(2):
        ids, bounds = encoder.encode(pa.array(words))
        assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == expected
    assert [
        encoder.encode(pa.array([word]))[0].tolist() for word in words[:145]
    ] == expected[:145]


def test_case_and_punctuation_variants_hit_encoder_cache(monkeypatch):
    encoder = tokenizing.Encoder(Path(queries.tokenizer_file()).read_text("utf-8"))
    cache_misses = []
    expected = encoder.encode(pa.array(["late , école . late ?!"]))[0].tolist()
    for name in ("_encode_plain", "_encode_any"):
        original = getattr(encoder, name)
        monkeypatch.setattr(
            encoder,
            name,
            lambda words, encode=original: cache_misses.extend(words) or encode(words),
        )
    assert encoder.encode(pa.array(["Late, École. LATE?!"]))[0].tolist() == expected
    assert cache_misses == []


@pytest.mark.parametrize("end_id, id_type", [(65_535, "<u2"), (65_536, "<u4")])
def test_uses_uint16_only_when_all_token_ids_fit(spark, end_id, id_type):
    assert tokenizing.narrowest_id_type(queries.tokenizer_file(), end_id) == id_type
    piece = packing.pack_documents(
        create_documents_df(spark, ["Late again"]), queries.tokenizer_file(), end_id
    ).first()
    assert np.frombuffer(piece.ids, "<u4").tolist() == [
        *ids_of({0: "Late again"})[0][:-1],
        end_id,
    ]


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(
        st.tuples(st.integers(0, 4000), st.integers(0, 1000)), min_size=1, max_size=6
    ),
    st.integers(1, 40),
)
def test_mixture_plan_assigns_each_token_a_unique_position(queues, window):
    sizes, weights = np.array(queues).T
    plan = Mixture.plan(sizes, weights.astype(float), window)
    output_positions = []
    for queue in np.flatnonzero(sizes):
        positions = np.arange(sizes[queue])
        windows = plan.window_of(queue, positions)
        start, end, offset = plan.share_of(queue, windows)
        assert (start <= positions).all() and (positions < end).all()
        output_positions += (windows * window + offset + positions - start).tolist()
    assert sorted(output_positions) == list(range(sizes.sum()))


def test_token_deficits_carry_over_across_a_billion_windows():
    weights = np.array([0.5, 0.3, 0.1999, 0.0001])
    plan = Mixture.plan((weights * 4096e9).astype(np.int64), weights, 4096)
    assert len(plan.offsets) < 1100
    windows = 900_000_000 + np.arange(1000)
    for queue, weight in enumerate(weights):
        start, end, _ = plan.share_of(queue, windows)
        assert np.abs(end - start - weight * 4096).max() < 2
        assert end[-1] - start[0] == pytest.approx(weight * 4096 * 1000, abs=10)


def test_sequences_match_source_weights_regardless_of_partitioning(spark, monkeypatch):
    rows = [
        (n, generate_text(n, 20 + n % 50), None, ["a", "b", "c", None][n % 4])
        for n in range(200)
    ]
    docs = create_documents_df(spark, rows)
    weights = {"a": 7, "b": 2.5, "c": 0.5, "absent": 3}

    def pack_and_collect(df):
        pieces_df = packing.pack_documents(
            df, queries.tokenizer_file(), 2, window=64, weights=weights
        )
        return sorted(queries.piece_digests(pieces_df, "source").collect())

    pieces = pack_and_collect(docs)
    assert_complete_packing(pieces, ids_of({row[0]: row[1] for row in rows}), 64)
    token_counts = Counter()
    for piece in pieces:
        token_counts[piece.sequence_id, piece.source] += piece.length
    for sequence_id in range(max(n for n, source in token_counts if source == "a")):
        assert all(
            abs(token_counts[sequence_id, source] - 6.4 * weights[source]) < 2
            for source in "abc"
        )
        assert not token_counts[sequence_id, None]

    monkeypatch.setattr(packing, "TOKENS_PER_SLICE", 300)
    assert pack_and_collect(docs.repartition(7)) == pieces


@pytest.mark.parametrize("has_weights", [False, True])
def test_sequences_preserve_proportions_with_many_sources(spark, has_weights):
    rows = [
        (n, generate_text(n, 40 if n < 200 else 1), None, f"s{n // 2}")
        for n in range(210)
    ]
    expected = ids_of({row[0]: row[1] for row in rows})
    tokens_per_source = Counter()
    for doc_id, _, _, source in rows:
        tokens_per_source[source] += len(expected[doc_id])
    weights = tokens_per_source if has_weights else None
    pieces_df = packing.pack_documents(
        create_documents_df(spark, rows), queries.tokenizer_file(), 2, 512, weights
    )
    pieces = queries.piece_digests(pieces_df, "source").toPandas()
    assert_complete_packing(list(pieces.itertuples()), expected, 512)
    token_counts = pieces.pivot_table(
        "length", "sequence_id", "source", "sum", fill_value=0
    )
    assert (
        token_counts[:-2] - token_counts.sum() / tokens_per_source.total() * 512
    ).abs().max(axis=None) < 3


def test_handles_edge_case_rows_and_more_sources_than_queues(spark, monkeypatch):
    monkeypatch.setattr(packing, "MAX_QUEUES", 2)
    pieces_df = packing.pack_documents(
        corpus.create_edge_case_documents_df(spark), queries.tokenizer_file(), 2
    )
    digests = queries.piece_digests(pieces_df).collect()
    assert_complete_packing(digests, ids_of(corpus.EDGE_CASE_TEXTS), 4096)
    assert (
        packing.pack_documents(
            create_documents_df(spark, []), queries.tokenizer_file(), 2
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "n_documents, last", [(11, [2, 2, 2, 9, 9, 9, 9, 9]), (12, [2, 2, 2, 2])]
)
def test_pads_short_sequence_unless_length_is_power_of_two(spark, n_documents, last):
    pieces_df = packing.pack_documents(
        create_documents_df(spark, [""] * n_documents),
        queries.tokenizer_file(),
        2,
        window=8,
    )
    sequences = sorted(
        packing.assemble_sequences(pieces_df, pad_id=9, window=8).collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == [
        [2] * 8,
        last,
    ]
    assert sorted(sequences[0].doc_ids + sequences[1].doc_ids) == list(
        range(n_documents)
    )


def test_query_packs_all_tokens_and_preserves_source_proportions(spark, small_dir):
    docs = corpus.read(small_dir, "documents")
    pieces = queries.packed_pieces(spark, small_dir).toPandas()
    expected = ids_of(dict(zip(docs.doc_id, docs.text)))
    assert_complete_packing(list(pieces.itertuples()), expected, 4096)
    token_counts = pieces.pivot_table(
        "length", "sequence_id", "source", "sum", fill_value=0
    )
    assert (
        token_counts[:-1] - token_counts.sum() / pieces.length.sum() * 4096
    ).abs().max(axis=None) < 2
