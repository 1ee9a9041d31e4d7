"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory containing the labels and the benchmark. All stages except the last
preserve the columns of ``docs``, regardless of their names. Every stage retains null or empty text,
processes long text without truncation, and returns an empty result for empty input. From the second
stage on, rows with a null doc_id are dropped and the rest are deduplicated by doc_id.
"""

from pyspark.sql import DataFrame, SparkSession

from lanewatch.llm import packing, queries
from lanewatch.llm.decontamination import drop_contaminated
from lanewatch.llm.line_dedup import drop_repeated_lines
from lanewatch.llm.near_duplicates import drop_near_duplicates
from lanewatch.llm.toxicity import train_toxicity_classifier
from lanewatch.operators.frames import derive, repartition_if_small
from lanewatch.sources.tables import read_table
from lanewatch.workspace import scratch_table


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train the toxicity classifier on ``docs``, and drop the rows that score 0.5 or more."""
    return train_toxicity_classifier(
        docs, queries.toxicity_labels(spark, sf_dir)
    ).drop_toxic(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first, and update n_chars if present.

    A document is dropped if all of its lines appear earlier in the corpus.
    """
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in deduped_df.columns:
        return deduped_df
    return derive(deduped_df, n_chars="bigint(char_length(text))")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of their five-word shingles, keeping the lowest id."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or all of a shorter item."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each segment with its token ids."""
    segments = packing.pack_documents(docs, queries.tokenizer_file(), queries.END_ID)
    return queries.piece_digests(segments, "source", "ids")


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, repartition_if_small(docs, "doc_id"), sf_dir))
    return docs
