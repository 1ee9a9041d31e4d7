"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

This is a deletion-neighborhood join using only SQL functions. A *variant* of a line has up to
``max_edits`` gaps, each marking where a word was deleted or could be inserted. Two lines are within
the edit distance limit if and only if they share a variant. Since a variant's key encodes its gap
positions, all lines with the same key are within the limit of each other. Each is therefore
verified only against the earliest, which avoids a quadratic number of pairs even when a third of
all lines share a variant.

Exact duplicates are found first. A line then emits variants only if it shares one of its
``max_edits + 1`` segments with another line, as any near duplicate must. This blocking step limits
the join to a few candidate lines, with no false negatives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.functions.sql import comma_separated
from lanewatch.llm.groups import find_duplicate_key_rows, salted_join
from lanewatch.llm.rows import select_id_and_text, deduplicate_by_id, unique_column_name
from lanewatch.operators.frames import aggregate, derive, project
from lanewatch.workspace import (
    checkpoint,
    scratch_scope,
    scratch_table,
    write_scratch_table_with_metrics,
)

# A variant's key is built from hashes of blocks of this many words, so that its cost does not
# depend on the line's length.
WORDS_PER_BLOCK = 32

_LINE_KEY_COLUMNS = ["doc_id", "line_no"]
_LINES_EXPR = r"split(text, '\n')"


def _has_words(line: str) -> str:
    return rf"{line} RLIKE '\\S'"


def _words(line: str) -> str:
    # Splitting on a literal space is several times faster than on a regex.
    for whitespace in (r"\t", r"\r", r"\u000B", r"\u000C"):
        line = f"replace({line}, '{whitespace}', ' ')"
    return f"array_remove(split({line}, ' '), '')"


def _segment_keys(max_edits: int, n_inserted: int) -> list[str]:
    """Build SQL to hash the segments left intact in some variant with ``n_inserted`` inserted gaps.

    Of a variant's ``max_edits + 1`` segments, either segment j has no gap and at most j before it,
    or the last has none. The last is indexed from the line's end, so earlier gaps do not shift it.
    """
    length = f"(size(words) + {n_inserted})"
    size = f"int({length} DIV {max_edits + 1})"
    starts = [
        (segment_idx, f"{segment_idx} * {size} - {shift}")
        for segment_idx in range(max_edits)
        for shift in range(min(segment_idx, n_inserted) + 1)
    ]
    return [
        f"xxhash64({length}, {segment_idx}, slice(words, greatest({start}, 0) + 1, {size}))"
        for segment_idx, start in [*starts, (max_edits, f"size(words) - {size}")]
    ]


def _find_first_occurrences(
    texts: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    """Return each distinct line's first occurrence, with segment keys if it meets ``min_words``."""
    lines = texts.selectExpr("doc_id", f"posexplode({_LINES_EXPR}) AS (line_no, line)")
    tokenized = project(
        lines.where(_has_words("line")), *_LINE_KEY_COLUMNS, words=_words("line")
    )
    segments = comma_separated(
        f"array({comma_separated(_segment_keys(max_edits, n))})"
        for n in range(max_edits + 1)
    )
    hashed = project(
        tokenized,
        *_LINE_KEY_COLUMNS,
        high="xxhash64(1, words)",
        low="xxhash64(2, words)",
        segments=f"IF(size(words) >= {min_words}, array({segments}), NULL)",
    )
    first_occurrences = aggregate(
        hashed, ["high", "low"], first="min(struct(doc_id, line_no, segments))"
    )
    return first_occurrences.select("first.*")


def _find_candidate_lines(
    texts: DataFrame, first_occurrences: DataFrame, max_edits: int
) -> DataFrame:
    """Return the lines that share a segment, with the insertion counts that produce a match."""
    by_length = first_occurrences.selectExpr(
        *_LINE_KEY_COLUMNS, "posexplode(segments) AS (n_inserted, keys)"
    )
    segments = project(
        by_length, *_LINE_KEY_COLUMNS, "n_inserted", segment="explode(keys)"
    )
    shared = find_duplicate_key_rows(segments, "segment", fewest="min(n_inserted)")
    # A gap inserted in both lines is not an edit, so they also match on a variant without it.
    eligible = shared.where(f"n_inserted + fewest <= {max_edits}").repartition("doc_id")
    per_line = aggregate(
        eligible, _LINE_KEY_COLUMNS, insertions="collect_set(n_inserted)"
    )
    per_doc = aggregate(
        per_line, ["doc_id"], wanted="collect_list(struct(line_no, insertions))"
    )
    candidates_expr = f"""transform(array({_LINES_EXPR}), lines ->
        transform(wanted, it -> struct(it.line_no, it.insertions, lines[it.line_no] AS line)))[0]"""
    return texts.join(per_doc, "doc_id").selectExpr(
        "doc_id", f"inline({candidates_expr}) AS (line_no, insertions, line)"
    )


def _variant_keys(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Generate one join key per variant. Words are represented as hashes, and gaps as 0."""
    lines = project(
        candidates,
        *_LINE_KEY_COLUMNS,
        "insertions",
        words=f"transform({_words('line')}, w -> xxhash64(w))",
    )
    variants = project(
        lines,
        *_LINE_KEY_COLUMNS,
        "words",
        to_insert="explode(insertions)",
        first_free="0",
    )

    def with_next_gap(df: DataFrame, n_gaps_left: int) -> DataFrame:
        """Enumerate next gaps, left to right. Each deletes 0 or 1 words, as ``to_insert`` allows."""
        gap_types = (
            f"explode(sequence(int(to_insert = 0), int(to_insert < {n_gaps_left})))"
        )
        in_bounds = derive(df, n_deleted=gap_types).where(
            "first_free + n_deleted <= size(words)"
        )
        return derive(
            in_bounds, n_before="explode(sequence(first_free, size(words) - n_deleted))"
        )

    for n_gaps_left in range(max_edits, 1, -1):
        suffix = "slice(words, n_before + n_deleted + 1, size(words))"
        variants = project(
            with_next_gap(variants, n_gaps_left),
            *_LINE_KEY_COLUMNS,
            words=f"concat(slice(words, 1, n_before), array(0L), {suffix})",
            to_insert="to_insert - 1 + n_deleted",
            first_free="n_before + 1",
        )

    # The last gap is not materialized. The key is a hash of the words before and after it.
    block_size = WORDS_PER_BLOCK
    bidirectional = derive(variants, reversed="reverse(words)")
    for column in ("words", "reversed"):
        next_hash = f"xxhash64(element_at(hashes, -1), slice({column}, n * {block_size} + 1, {block_size}))"
        prefix_hashes = f"""aggregate(sequence(0, int(size({column}) DIV {block_size})), array(0L),
            (hashes, n) -> concat(hashes, array({next_hash})))"""
        bidirectional = derive(bidirectional, **{f"{column}_so_far": prefix_hashes})

    def prefix_hash_args(column: str, n: str) -> str:
        remainder = f"{n} % {block_size}"
        return f"{column}_so_far[int({n} DIV {block_size})], slice({column}, {n} - {remainder} + 1, {remainder})"

    n_after = "(size(words) - n_before - n_deleted)"
    key = f"xxhash64(n_before, {prefix_hash_args('words', 'n_before')}, {prefix_hash_args('reversed', n_after)})"
    return project(with_next_gap(bidirectional, 1), *_LINE_KEY_COLUMNS, variant=key)


def within_edit_distance(left: str, right: str, max_edits: int) -> str:
    """Build a SQL predicate that two arrays are within Levenshtein distance ``max_edits``."""
    if not max_edits:
        return f"{left} = {right}"
    position = f"place_{max_edits}"
    first_difference = (
        f"int(array_position(zip_with({left}, {right}, (a, b) -> a <=> b), false))"
    )
    after_one_edit = (
        within_edit_distance(
            f"slice({left}, {position} + {skip_left}, size({left}))",
            f"slice({right}, {position} + {skip_right}, size({right}))",
            max_edits - 1,
        )
        for skip_left, skip_right in [(1, 1), (1, 0), (0, 1)]
    )
    is_match = f"IF({position} = 0, true, {' OR '.join(after_one_edit)})"
    return f"exists(array({first_difference}), {position} -> {is_match})"


def _find_near_duplicate_lines(
    texts: DataFrame, first_occurrences: DataFrame, max_edits: int
) -> DataFrame:
    """Return (doc_id, line_no) for distinct lines that are near duplicates of an earlier line."""
    candidates = scratch_table(
        _find_candidate_lines(texts, first_occurrences, max_edits)
    )
    matches = find_duplicate_key_rows(
        _variant_keys(candidates, max_edits),
        "variant",
        earliest="min(struct(doc_id, line_no))",
    )
    pairs, metrics = write_scratch_table_with_metrics(
        matches.where("earliest != struct(doc_id, line_no)").drop("variant").distinct(),
        n_rows="count(*)",
    )
    originals = project(candidates, earliest="struct(doc_id, line_no)", original="line")
    joined = salted_join(pairs, originals, ["earliest"], metrics["n_rows"]).join(
        candidates, _LINE_KEY_COLUMNS
    )
    pair_expr = (
        f"array(struct({_words('line')} AS ours, {_words('original')} AS theirs))"
    )
    is_near = within_edit_distance("pair.ours", "pair.theirs", max_edits)
    return joined.where(f"exists({pair_expr}, pair -> {is_near})").select(
        *_LINE_KEY_COLUMNS
    )


@scratch_scope()
def _classify_lines(texts: DataFrame, max_edits: int, min_words: int) -> DataFrame:
    """Return kept line numbers and a near-duplicate count per document with a first occurrence."""
    first_occurrences = scratch_table(
        _find_first_occurrences(texts, max_edits, min_words)
    )
    lines = project(first_occurrences, *_LINE_KEY_COLUMNS, is_near="false")
    if max_edits:
        lines = lines.union(
            derive(
                _find_near_duplicate_lines(texts, first_occurrences, max_edits),
                is_near="true",
            )
        )
    near_dups = "collect_set(line_no) FILTER (WHERE is_near)"
    summary_expr = f"struct(array_except(collect_list(line_no), {near_dups}) AS kept, size({near_dups}) AS n_near)"
    return checkpoint(aggregate(lines, ["doc_id"], verdict=summary_expr))


def _with_dedup_result(
    docs: DataFrame, max_edits: int, min_words: int
) -> tuple[DataFrame, str]:
    """Return ``docs`` with a struct column of deduplication results, and that column's name."""
    if max_edits < 0 or min_words <= max_edits:
        raise ValueError("max_edits must not be negative, and min_words must be larger")
    docs = deduplicate_by_id(docs)
    join_key = unique_column_name(docs, "verdict_id")
    result_col = unique_column_name(docs, "verdict")
    summaries = _classify_lines(select_id_and_text(docs), max_edits, min_words).toDF(
        join_key, result_col
    )
    line_numbers = "sequence(0, size(lines) - 1)"
    not_kept = f"array_except({line_numbers}, coalesce({result_col}.kept, array()))"
    removed = f"coalesce(filter({not_kept}, n -> {_has_words('lines[n]')}), array())"
    # A one-element transform binds an expression to a name, so it is evaluated once per row.
    result_expr = rf"""transform(array({_LINES_EXPR}), lines -> transform(array({removed}), removed -> struct(
        array_join(transform(array_except({line_numbers}, removed), n -> lines[n]), '\n') AS text,
        bigint(coalesce(array_size(lines), 0)) AS n_lines,
        bigint(size(removed) - coalesce({result_col}.n_near, 0)) AS n_exact_repeats,
        bigint(coalesce({result_col}.n_near, 0)) AS n_near_repeats,
        removed AS removed_lines))[0])[0]"""
    joined = docs.join(summaries, F.expr(f"doc_id = {join_key}"), "left").drop(join_key)
    return derive(joined, **{result_col: result_expr}), result_col


def dedup_lines(docs: DataFrame, max_edits: int = 1, min_words: int = 8) -> DataFrame:
    """Remove duplicate lines from each document's ``text`` and add deduplication statistics.

    Lines are split on line feeds and compared as case-sensitive word sequences, ignoring spacing.
    A line is removed if an earlier one, ordered by doc_id and line number, has the same words. It
    is also removed if both have at least ``min_words`` words and differ by at most ``max_edits``
    word insertions, deletions or substitutions, even if the earlier line is itself removed. Each
    near-duplicate candidate generates about ``words ** max_edits`` variants.

    Adds or overwrites n_lines, n_exact_repeats, n_near_repeats and removed_lines (zero-based line
    numbers); other columns are preserved. Blank lines are kept, a null text stays null and has no
    lines, and long lines are not truncated. Rows with a null doc_id are dropped, the rest are
    deduplicated by doc_id, and empty input yields no rows.
    """
    cleaned, result_col = _with_dedup_result(docs, max_edits, min_words)
    fields = cleaned.schema[result_col].dataType.names
    return derive(cleaned, **{field: f"{result_col}.{field}" for field in fields}).drop(
        result_col
    )


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 8
) -> DataFrame:
    """Deduplicate ``text`` as in ``dedup_lines``, dropping documents that become blank."""
    cleaned, result_col = _with_dedup_result(docs, max_edits, min_words)
    should_keep = f"size(it.removed_lines) = 0 OR {_has_words('it.text')}"
    # A plain filter would be pushed below the projection, and clean each text twice.
    filtered_col = unique_column_name(cleaned, "survivor")
    filtered = derive(
        cleaned,
        **{filtered_col: f"explode(filter(array({result_col}), it -> {should_keep}))"},
    )
    return derive(filtered, text=f"{filtered_col}.text").drop(result_col, filtered_col)
