import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from lanewatch.llm import context_mixing as mixing
from lanewatch.llm import queries, unigrams
from lanewatch.llm.context_counts import (
    SMOOTHING,
    build_frequent_key_table,
    log_odds,
    sum_by_key,
)
from lanewatch.llm.context_mixing import ContextMixer
from lanewatch.llm.unigrams import unigram_scores
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, create_documents_df, generate_text


def get_bit_contexts(text):
    """Yield each byte's (contexts, bit) pairs. All five contexts include the byte's preceding bits."""
    data = b"\xff" * 8 + text.encode().lower() + b"\xff"
    for offset in range(8, len(data)):
        word = re.search(rb"(?s).[^\x00-\x20]{0,7}\Z", data[offset - 8 : offset])[0]
        contexts = [*(data[offset - order : offset] for order in mixing.ORDERS), word]
        bits = f"{data[offset]:08b}"
        yield [
            ([(*c, bits[:n]) for c in enumerate(contexts)], int(bits[n]))
            for n in range(8)
        ]


def run_reference_bit_model(text, counts):
    """Return the code length of ``text`` in bits, using plain loops and no hashing."""
    weights = np.tile(mixing.INITIAL_WEIGHTS, (4, 1))
    slopes = np.array(mixing.INITIAL_SLOPES)
    layers = [(weights, mixing.MIXER_RATE), (slopes, mixing.REFINER_RATE)]
    squared_grad_sums = [
        np.full_like(params, mixing.GRADIENT_FLOOR) for params, _ in layers
    ]
    contexts_by_byte = list(get_bit_contexts(text))
    total_bits = 0
    for start in range(0, len(contexts_by_byte), mixing.BYTES_PER_STEP):
        gradients = [np.zeros_like(params) for params, _ in layers]
        for contexts, bit in sum(
            contexts_by_byte[start : start + mixing.BYTES_PER_STEP], []
        ):
            smoothed_counts = (
                np.array([[counts[c, b] for c in contexts] for b in (0, 1)]) + SMOOTHING
            )
            quantized_log_odds = np.rint(
                np.log(smoothed_counts[1] / smoothed_counts[0]) / mixing.LOG_ODDS_UNIT
            )
            inputs = quantized_log_odds * mixing.LOG_ODDS_UNIT
            gate = (abs(inputs[-2:]) >= mixing.CONFIDENT_LOG_ODDS) @ [1, 2]
            clipped_logits = np.clip(
                weights[gate] @ inputs, np.negative(mixing.KNOTS), mixing.KNOTS
            )
            prob_one = 1 / (1 + math.exp(-slopes @ clipped_logits))
            total_bits -= math.log2(prob_one if bit else 1 - prob_one)
            gradients[0][gate] += (bit - prob_one) * inputs
            gradients[1] += (bit - prob_one) * clipped_logits
        for (params, learning_rate), gradient, squared_grad_sum in zip(
            layers, gradients, squared_grad_sums
        ):
            squared_grad_sum += gradient**2
            params += learning_rate * gradient / np.sqrt(squared_grad_sum)
    return total_bits


def compute_unigram_baseline(texts, train_texts):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return {
        doc_id: (
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            counts.total(),
            pytest.approx(
                sum(
                    math.log10((counts[t] + 0.5) / smoothed_total)
                    for t in tokenize(text)
                ),
                rel=1e-10,
            ),
        )
        for doc_id, text in texts.items()
    }


def test_mixer_matches_reference_bit_model(spark):
    train_texts = [generate_text(n, 8) for n in range(4)] + ["Übung\nmacht"]
    counts = Counter(
        (context, bit)
        for text in train_texts
        for contexts, bit in sum(get_bit_contexts(text), [])
        for context in contexts
    )
    texts = ["", "a" * 127, "a" * 128, "ÜBUNG", train_texts[0], generate_text(9, 50)]
    model = ContextMixer.fit(create_documents_df(spark, train_texts), table_bits=19)
    scored = collect_by_id(model.score(create_documents_df(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert scored[doc_id].bits == pytest.approx(
            run_reference_bit_model(text, counts), rel=0.01
        )
        assert scored[doc_id].bits_per_byte == scored[doc_id].bits / (
            len(text.encode()) + 1
        )


def test_contexts_do_not_collide_regardless_of_broadcast_table_size(spark):
    # Synthetic text of random letters produces many distinct contexts from few bytes.
    rng = random.Random(0)
    letters = "abcdefghijklmnopqrstuvwxyz  "
    train_texts = ["".join(rng.choices(letters, k=2000)) for _ in range(10)]
    counts = Counter(
        (context, bit)
        for text in train_texts
        for byte_contexts in get_bit_contexts(text)
        for contexts, bit in byte_contexts
        for context in contexts
    )
    texts = [
        train_texts[0][:300],
        "".join(rng.choices(letters, k=300)),
        "0123456789 漢字",
    ]
    scores = []
    for table_bits in (4, 17):
        model = ContextMixer.fit(create_documents_df(spark, train_texts), table_bits)
        scores.append(
            [
                row.bits
                for row in sorted(
                    model.score(create_documents_df(spark, texts)).collect()
                )
            ]
        )
    assert scores[0] == pytest.approx(
        [run_reference_bit_model(text, counts) for text in texts], rel=1e-3
    )
    assert scores[0] == pytest.approx(scores[1], rel=1e-9)


def test_byte_probabilities_sum_to_one():
    counts = np.random.default_rng(0).integers(0, 9, mixing.N_PREDICTORS * 256) ** 3
    keys = np.arange(len(counts), dtype=np.uint64)
    logits = (
        log_odds(keys, counts, keys).view(np.int8).reshape(mixing.N_PREDICTORS, 256, 8)
    )
    bits = mixing._Mixers(256).code(logits)
    assert (2.0**-bits).sum() == pytest.approx(1, abs=1e-5)


def test_counts_and_scores_are_independent_of_chunk_size(monkeypatch):
    texts = pa.array(
        [
            None,
            "",
            "a" * 127,
            "漢字 🙂" * 40,
            *(generate_text(n, 9 * n) for n in range(20)),
        ]
    )

    def compute_counts_and_bits():
        keys, counts = sum_by_key(
            *map(np.concatenate, zip(*mixing._count_contexts(mixing._Tape.of(texts))))
        )
        logits = log_odds(keys, counts, keys)
        frequent_key_table = build_frequent_key_table(keys, counts, logits, 12)
        return counts, mixing._total_bits(
            texts, frequent_key_table, pd.Series(logits, keys)
        )

    counts, bits = compute_counts_and_bits()
    n_bytes = sum(len((text or "").encode()) + 1 for text in texts.to_pylist())
    assert counts.sum() == mixing.N_PREDICTORS * n_bytes

    monkeypatch.setattr(mixing, "_TEXTS_AT_ONCE", 5)
    monkeypatch.setattr(mixing, "_BYTES_COUNTED_AT_ONCE", 7)
    monkeypatch.setattr(mixing, "_BYTES_PER_RUN", 3 * mixing.BYTES_PER_STEP)
    monkeypatch.setattr(mixing, "_BYTES_LOOKED_AHEAD", 1000)
    chunked_counts, chunked_bits = compute_counts_and_bits()
    assert (chunked_counts == counts).all() and chunked_bits == pytest.approx(
        bits, rel=1e-9
    )


def test_handles_edge_case_rows_and_learns_online(spark):
    docs = corpus.create_edge_case_documents_df(spark)
    model = ContextMixer.fit(docs, table_bits=14)
    rows = model.score(docs).collect()
    assert len(rows) == len(corpus.EDGE_CASE_ROWS) and all(
        0 <= row.bits < math.inf for row in rows
    )
    bits_by_text = {row.text or "": row.bits for row in rows}
    assert all(row.bits == bits_by_text[row.text or ""] for row in rows)

    out_of_domain_text = generate_text(5, 2000, "ak ol im en ut")
    texts = [generate_text(5, 100), out_of_domain_text, out_of_domain_text[:100]]
    rows = sorted(model.score(create_documents_df(spark, texts)).collect())
    in_domain_bpb, adapted_bpb, unadapted_bpb = (row.bits_per_byte for row in rows)
    assert in_domain_bpb < 2.5 < adapted_bpb < 0.8 * unadapted_bpb


def test_untrained_model_uses_eight_bits_per_byte(spark):
    empty_docs = create_documents_df(spark, [])
    model = ContextMixer.fit(empty_docs, table_bits=8)
    assert [
        row.bits for row in model.score(create_documents_df(spark, ["abc"])).collect()
    ] == [32]
    assert model.score(empty_docs).collect() == []
    assert tuple(
        unigram_scores(create_documents_df(spark, ["a b"]), empty_docs).first()
    ) == (0, 3, 0, 0, 0)
    assert (
        unigram_scores(empty_docs, create_documents_df(spark, ["a b"])).collect() == []
    )


def test_unigram_scores_are_exact_when_vocabulary_exceeds_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(unigrams, "MAX_BROADCAST_WORDS", 20)
    train_texts = [
        None,
        generate_text(2, 40),
        generate_text(2, 40),
        generate_text(7, 3000).upper(),
    ]
    scored = collect_by_id(
        unigram_scores(
            corpus.create_edge_case_documents_df(spark),
            create_documents_df(spark, train_texts),
        )
    )
    assert {
        doc_id: row[1:] for doc_id, row in scored.items()
    } == compute_unigram_baseline(corpus.EDGE_CASE_TEXTS, train_texts)


def test_query_fits_only_on_training_fold(spark, small_dir):
    docs = corpus.read(small_dir, "documents")
    texts = dict(zip(docs.doc_id, docs.text))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    scored = collect_by_id(queries.language_model_scores(spark, small_dir))
    assert {doc_id for doc_id, row in scored.items() if row.held_out} == held_out_ids
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    assert {
        doc_id: row[2:6] for doc_id, row in scored.items()
    } == compute_unigram_baseline(texts, train_texts)
    assert np.median([scored[doc_id].bits_per_byte for doc_id in held_out_ids]) < 2.6
    assert all(row.score < 0 for row in scored.values())
