"""SQL expressions to validate, parse and format export timestamps and staged dates."""

from lanewatch.functions.sql import literal

EXPORT_TIME_FORMAT = "M/d/yyyy H:mm"

# Regexes for valid calendar dates. Most jobs only need validation, and a regex match is several
# times faster than parsing, which raises and catches an exception for each invalid value.
_YEAR = r"(?!0000)\d{4}"
_MULTIPLE_OF_FOUR = r"(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = rf"(?:\d\d{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)"
_DAYS_1_TO_28 = r"(?:0?[1-9]|1[0-2])/(?:0?[1-9]|1\d|2[0-8])"
_DAYS_29_TO_30 = r"(?:0?[13-9]|1[0-2])/(?:29|30)"
_DAY_31 = r"(?:0?[13578]|1[02])/31"
_DATE_PATTERN = (
    rf"(?:(?:{_DAYS_1_TO_28}|{_DAYS_29_TO_30}|{_DAY_31})/{_YEAR}|0?2/29/{_LEAP_YEAR})"
)
_EXPORT_TIME_PATTERN = rf"\A{_DATE_PATTERN} (?:[01]?\d|2[0-3]):[0-5]\d\z"

_STAGED_DATE_PATTERN = rf"\A{_YEAR}-\d\d-\d\d\z"


def is_export_time(text: str) -> str:
    """Check that ``text`` is a valid M/d/yyyy H:mm timestamp with no surrounding characters."""
    return f"({text} RLIKE r'{_EXPORT_TIME_PATTERN}')"


def parse_export_time(text: str, known_valid: bool = False) -> str:
    """Parse an export timestamp as TIMESTAMP_NTZ; invalid values become null.

    Set ``known_valid`` to skip validation for text that has already passed ``is_export_time``.
    """
    parsed = f"to_timestamp_ntz({text}, '{EXPORT_TIME_FORMAT}')"
    return parsed if known_valid else f"IF({is_export_time(text)}, {parsed}, NULL)"


def normalize_export_time(text: str, source_format: str) -> str:
    """Convert ``text`` from ``source_format``, a Spark datetime pattern, to the export format.

    Unparseable text gets an error suffix, so it fails validation even if already in export format.
    """
    pattern = literal(source_format)
    reformatted = (
        f"date_format(to_timestamp_ntz({text}, {pattern}), '{EXPORT_TIME_FORMAT}')"
    )
    marked_invalid = f"{text} || ' (not ' || {pattern} || ')'"
    return f"IF(try_to_timestamp({text}, {pattern}) IS NULL, {marked_invalid}, {reformatted})"


def parse_staged_date(text: str) -> str:
    """Parse a date in strict yyyy-MM-dd format; invalid values become null."""
    return f"IF({text} RLIKE r'{_STAGED_DATE_PATTERN}', try_cast({text} AS DATE), NULL)"


def format_staged_date(date_expr: str) -> str:
    """Format a date or timestamp as yyyy-MM-dd."""
    return f"string(date({date_expr}))"
