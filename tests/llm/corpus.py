"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    [("doc_id", "int64"), ("text", "string"), ("lang", "string"), ("source", "string")]
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "label slot slot_no shard bits guess verdict verdict_id survivor place lines removed words n it"
    " component kept score queue position draw line_no toxicity language Key a.b"
).split()


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne tu ra so vi pe du"
) -> str:
    """Generate ``n_words`` random words of two to four syllables each."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_words(text: str, n_edits: int, seed: int) -> str:
    """Return ``text`` with ``n_edits`` words replaced by random tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def create_df(spark, rows, schema):
    """Create a DataFrame of up to three partitions from tuples. Missing trailing fields are null."""
    schema = pa.schema(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)


def create_documents_df(spark, rows):
    """Create documents from (doc_id, text[, lang[, source]]) tuples, or from texts numbered from 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_df(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


LONG_TEXT = generate_text(1, 60_000)

# Null, empty, blank and very long texts; ties; duplicate, null and boundary ids; non-Latin scripts.
EDGE_CASE_ROWS = [
    (1, None, "aa", "web"),
    (2, "", None, None),
    (3, " \t\r\n\n ", "aa", "web"),
    (4, LONG_TEXT, "aa", "books"),
    (5, "x" * 100_000, "aa", "books"),
    (6, generate_text(2, 40), "aa", "web"),
    (6, generate_text(2, 40), "aa", "web"),
    (7, generate_text(2, 40), "aa", None),
    (None, generate_text(3, 40), "aa", "web"),
    (None, None, None, None),
    (-(2**63), "Ünïcödé 漢字 🙂 a b c \x00", "bb", "it's"),
    (2**63 - 1, "123 ...", "bb", "web"),
]
EDGE_CASE_TEXTS = {row[0]: row[1] for row in EDGE_CASE_ROWS if row[0] is not None}


def create_edge_case_documents_df(spark):
    return with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))


def collect_by_id(df, key="doc_id"):
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def read(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas()
