"""Queries that run the corpus operators on a data directory with production settings.

The directory contains documents (doc_id, text, lang, source, n_chars), labels (doc_id, quality,
toxic), benchmark (item_id, text) and embeddings (vec_id, embedding). Queries that train a model
hold out one fold, assigned by a checksum of doc_id, so the output also shows how it generalizes.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from lanewatch.llm import packing
from lanewatch.llm.context_mixing import ContextMixer
from lanewatch.llm.decontamination import find_contamination
from lanewatch.llm.language import LanguageIdentifier
from lanewatch.llm.line_dedup import dedup_lines
from lanewatch.llm.near_duplicates import near_duplicate_groups
from lanewatch.llm.neighbours import nearest_neighbours
from lanewatch.llm.quality import preferences_from_labels, rank_quality
from lanewatch.llm.rows import deduplicate_by_id
from lanewatch.llm.sharding import ShardTable
from lanewatch.llm.toxicity import train_toxicity_classifier
from lanewatch.llm.unigrams import unigram_scores
from lanewatch.operators.frames import project, repartition_if_small
from lanewatch.sources.tables import read_table
from lanewatch.workspace import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
N_SHARDS = 64
MIN_QUALITY = 0.7


def _holdout_predicate(n_folds: int, holdout_fold: int) -> str:
    return f"(crc32(string(doc_id)) % {n_folds} = {holdout_fold})"


_QUALITY_HOLDOUT = _HELD_OUT_OF_LANGUAGE = _holdout_predicate(4, 2)
_LANGUAGE_MODEL_HOLDOUT = _holdout_predicate(5, 1)
_TOXICITY_HOLDOUT = _holdout_predicate(5, 0)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id")


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production tokenizer. The directory defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity classifier's training labels, excluding the holdout fold."""
    return read_table(spark, data_dir, "labels").where(f"NOT {_TOXICITY_HOLDOUT}")


def piece_digests(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the position of each packed piece and a checksum of its token ids."""
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove document lines that duplicate an earlier line or differ from it by one word."""
    return dedup_lines(_read_documents(spark, data_dir).select("doc_id", "text"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token sequences that each match the corpus's source mix."""
    pieces = packing.pack_documents(
        _read_documents(spark, data_dir), tokenizer_file(tokenizer_dir), END_ID
    )
    return piece_digests(pieces, "source")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a ranker trained on preference pairs built from the labels."""
    labels = read_table(spark, data_dir, "labels").where(f"NOT {_QUALITY_HOLDOUT}")
    ranked = rank_quality(
        _read_documents(spark, data_dir),
        preferences_from_labels(labels),
        score_at_cut=MIN_QUALITY,
    )
    return ranked.selectExpr(
        "doc_id",
        f"{_QUALITY_HOLDOUT} AS held_out",
        "score",
        "int(kept) AS predicted",
        "merit",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context mixing, with a unigram baseline."""
    docs = deduplicate_by_id(_read_documents(spark, data_dir).select("doc_id", "text"))
    train_docs = docs.where(f"NOT {_LANGUAGE_MODEL_HOLDOUT}")
    baseline_scores = unigram_scores(docs, train_docs)
    mixer_scores = ContextMixer.fit(train_docs).score(docs).drop("text")
    return mixer_scores.join(baseline_scores, "doc_id").selectExpr(
        "doc_id",
        f"{_LANGUAGE_MODEL_HOLDOUT} AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "log10_probability AS score",
        "n_bytes",
        "bits_per_byte",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by word-bigram Jaccard similarity of at least 0.8."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=2, threshold=0.8
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to 64 shards and return a manifest read back from the files."""
    path = output_dir or new_scratch_path(spark, "shards")
    sharded_df = ShardTable.of(range(N_SHARDS)).write(
        read_table(spark, data_dir, "documents"), path
    )
    return project(
        sharded_df,
        "doc_id",
        "shard",
        "slot",
        n_bytes="bigint(octet_length(text))",
        text_crc32="crc32(text)",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag whether the prediction is reliable."""
    docs = _read_documents(spark, data_dir)
    identifier = LanguageIdentifier.fit(docs.where(f"NOT {_HELD_OUT_OF_LANGUAGE}"))
    return identifier.identify(docs).selectExpr(
        "doc_id",
        f"{_HELD_OUT_OF_LANGUAGE} AS held_out",
        "language AS lang_pred",
        "confidence AS score",
        "is_reliable",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a weakly supervised classifier."""
    docs = _read_documents(spark, data_dir)
    classifier = train_toxicity_classifier(docs, toxicity_labels(spark, data_dir))
    return project(
        classifier.score(docs),
        "doc_id",
        held_out=_TOXICITY_HOLDOUT,
        score="toxicity",
        predicted="int(toxicity >= 0.5)",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram that occurs in a benchmark item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return project(
        find_contamination(
            _read_documents(spark, data_dir), benchmark, window_words=10
        ),
        "doc_id",
        "n_words",
        "n_hit",
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
        contaminated="n_hit > 0",
    )
