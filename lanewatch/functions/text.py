"""SQL expressions for handling missing strings and truncating long ones."""

from lanewatch.functions.sql import comma_separated, literal

UNKNOWN = "Unknown"

# CSV field values that are treated as null.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def fill_unknown(text: str) -> str:
    """Replace null with 'Unknown'. All other values, including blank strings, are unchanged."""
    return f"coalesce({text}, {literal(UNKNOWN)})"


def null_if_marker(text: str) -> str:
    """Replace a value with null if it exactly matches a missing-value marker."""
    return f"IF({text} IN ({comma_separated(map(literal, MISSING_MARKERS))}), NULL, {text})"


def truncate_or_null(text: str, max_length: int) -> str:
    """Truncate to ``max_length`` code points for storage, without trimming; null if empty."""
    return f"IF({text} = '', NULL, left({text}, {max_length}))"
