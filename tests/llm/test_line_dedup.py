import random
import re

import pytest

from lanewatch.llm import line_dedup
from lanewatch.llm.line_dedup import (
    dedup_lines,
    drop_repeated_lines,
    within_edit_distance,
)
from lanewatch.operators import joins
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, create_documents_df, generate_text


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def brute_force_line_dedup(texts, max_edits, min_words):
    seen_lines, results = [], []
    for text in texts:
        retained_lines, n_exact, n_near = [], 0, 0
        for line in text.split("\n"):
            words = re.findall(r"\S+", line, re.ASCII)
            if words and words in seen_lines:
                n_exact += 1
            elif any(
                min(len(words), len(other)) >= min_words
                and abs(len(words) - len(other)) <= max_edits
                and edit_distance(words, other) <= max_edits
                for other in seen_lines
            ):
                n_near += 1
            else:
                retained_lines.append(line)
            seen_lines.append(words)
        results.append(("\n".join(retained_lines), n_exact, n_near))
    return results


def generate_mutated_lines(seed):
    """Yield lines made by applying a few random edits to base lines from a small vocabulary."""
    rng = random.Random(seed)
    base_lines = [rng.choices("abc", k=rng.randint(2, 14)) for _ in range(25)]
    for _ in range(360):
        words = list(rng.choice(base_lines))
        for _ in range(rng.randint(0, 4)):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randint(0, 1)] = rng.choices(
                "abcdefg", k=rng.randint(0, 1)
            )
        yield rng.choice([" ", "\t", "  "]).join(words) + rng.choice(["", "", "\r"])


@pytest.mark.parametrize(
    "max_edits, min_words", [(0, 1), (1, 2), (1, 8), (2, 3), (3, 6)]
)
def test_dedup_lines_matches_brute_force(spark, monkeypatch, max_edits, min_words):
    monkeypatch.setattr(line_dedup, "WORDS_PER_BLOCK", 3)
    if min_words == 8:
        monkeypatch.setattr(joins, "HOT_KEY_ROWS", 3)
    lines = list(generate_mutated_lines(min_words))
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    rows_by_id = collect_by_id(
        dedup_lines(create_documents_df(spark, texts), max_edits, min_words)
    )
    actual = [
        (row.text, row.n_exact_repeats, row.n_near_repeats)
        for _, row in sorted(rows_by_id.items())
    ]
    assert actual == brute_force_line_dedup(texts, max_edits, min_words)


def test_within_edit_distance_matches_levenshtein(spark):
    rng = random.Random(0)
    pairs = [[rng.choices("ab", k=rng.randint(0, 6)) for _ in "lr"] for _ in range(300)]
    pairs_df = spark.createDataFrame(pairs, "l array<string>, r array<string>")
    for row in pairs_df.selectExpr(
        "*", *(within_edit_distance("l", "r", n) for n in range(3))
    ).collect():
        assert list(row[2:]) == [edit_distance(row.l, row.r) <= n for n in range(3)]


def test_keeps_only_first_occurrence_of_templated_line(spark):
    texts = [
        f"{generate_text(n, 12)}\n\nposted by user{n} on the board of the club"
        for n in range(500)
    ]
    rows_by_id = collect_by_id(dedup_lines(create_documents_df(spark, texts)))
    assert rows_by_id[0].text == texts[0]
    assert all(rows_by_id[n].text == f"{generate_text(n, 12)}\n" for n in range(1, 500))
    assert (
        rows_by_id[9].n_lines,
        rows_by_id[9].n_near_repeats,
        rows_by_id[9].removed_lines,
    ) == (3, 1, [2])


def test_handles_edge_case_rows(spark):
    rows = [
        *corpus.EDGE_CASE_ROWS,
        (8, corpus.replace_words(corpus.LONG_TEXT, 1, seed=0)),
    ]
    docs = corpus.with_conflicting_columns(create_documents_df(spark, rows))
    rows_by_id = collect_by_id(dedup_lines(docs))
    assert {n: row.text for n, row in rows_by_id.items()} == corpus.EDGE_CASE_TEXTS | {
        7: "",
        8: "",
    }
    assert (
        rows_by_id[1].n_lines,
        rows_by_id[7].n_exact_repeats,
        rows_by_id[8].n_near_repeats,
    ) == (0, 1, 1)
    assert {rows_by_id[4][name] for name in corpus.CONFLICTING_COLUMNS} == {"mine"}

    deduplicated_df = drop_repeated_lines(docs)
    assert deduplicated_df.columns == docs.columns
    assert set(collect_by_id(deduplicated_df)) == set(corpus.EDGE_CASE_TEXTS) - {7}


def test_handles_empty_input_and_rejects_invalid_parameters(spark):
    assert dedup_lines(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="min_words"):
        dedup_lines(create_documents_df(spark, []), max_edits=2, min_words=2)
