"""SQL expressions for parsing, coercing and rounding numbers.

The ``parse_`` functions are strict: invalid numbers become null. The ``coerce_`` functions are
used by the loader: missing and malformed values become 0, and null means "out of range".
"""

_NUMERIC_LITERAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_NUMBER_PATTERN = rf"\A *{_NUMERIC_LITERAL_PATTERN} *\z"
_NUMBER_OR_INFINITY_PATTERN = rf"\A *(?:{_NUMERIC_LITERAL_PATTERN}|-?inf) *\z"

BIGINT_DIGITS = 19


def _matches(text: str, pattern: str) -> str:
    return f"{text} RLIKE r'{pattern}'"


def _plain_number(max_digits: int, fraction_digit: str = r"\d") -> str:
    """Return a regex for plain notation, whose integer part can be parsed without a DECIMAL cast."""
    return rf"\A *[+-]?\d{{1,{max_digits}}}(?:\.{fraction_digit}*+)? *\z"


def _integer_part(text: str) -> str:
    return f"substring_index({text}, '.', 1)"


def _widest_decimal_type(integer_digits: int) -> str:
    return f"DECIMAL(38, {38 - integer_digits})"


def _decimal_or_zero(text: str, pattern: str, decimal_type: str) -> str:
    # Treat tiny values as 0: a cast would expand every zero of a value such as 1e-999999999.
    should_cast = f"{_matches(text, pattern)} AND abs(double({text})) > 1e-18"
    return f"try_cast(IF({should_cast}, {text}, '0') AS {decimal_type})"


def nan_to_null(number: str) -> str:
    """Replace NaN with null, so that means and medians ignore it as a missing value."""
    return f"nanvl({number}, NULL)"


def finite_or_null(number: str) -> str:
    """Replace infinity and NaN with null."""
    return f"IF(abs({number}) < double('inf'), {number}, NULL)"


def parse_double(text: str) -> str:
    """Parse ``text`` as a double; null if invalid or not finite."""
    return f"IF({_matches(text, _NUMBER_PATTERN)}, {finite_or_null(f'double({text})')}, NULL)"


def parse_integer(text: str, integer_type: str = "BIGINT") -> str:
    """Parse ``text`` as an integer ('12', '12.0', '1.2e1'); null if invalid or out of range."""
    decimal_value = _decimal_or_zero(
        text, _NUMBER_PATTERN, _widest_decimal_type(BIGINT_DIGITS)
    )
    is_zero = _matches(text, r"\A[^1-9]*(?:[eE]|\z)")
    return f"""CASE
        WHEN {_matches(text, _plain_number(BIGINT_DIGITS, "0"))}
            THEN try_cast({_integer_part(text)} AS {integer_type})
        WHEN {_matches(text, _plain_number(BIGINT_DIGITS))} THEN NULL
        WHEN {_matches(text, _NUMBER_PATTERN)} AND IF({decimal_value} = 0, {is_zero}, {decimal_value} % 1 = 0)
            THEN try_cast({decimal_value} AS {integer_type})
    END"""


def coerce_double(text: str) -> str:
    """Coerce ``text`` to a double; 0 if missing or malformed, null if infinite."""
    return f"IF({_matches(text, _NUMBER_OR_INFINITY_PATTERN)}, {finite_or_null(f'double({text})')}, 0D)"


def coerce_decimal(text: str, decimal_type: str) -> str:
    """Coerce ``text`` to a decimal, rounding half away from zero.

    Missing and malformed values become 0; values that overflow become null.
    """
    return _decimal_or_zero(text, _NUMBER_OR_INFINITY_PATTERN, decimal_type)


def coerce_integer(
    text: str, integer_type: str = "BIGINT", max_digits: int = BIGINT_DIGITS
) -> str:
    """Coerce ``text`` to an integer, truncating toward zero.

    Missing, malformed and infinite values become 0; values beyond ``max_digits`` become null.
    """
    return f"""IF({_matches(text, _plain_number(max_digits))},
        try_cast({_integer_part(text)} AS {integer_type}),
        try_cast({_decimal_or_zero(text, _NUMBER_PATTERN, _widest_decimal_type(max_digits))} AS {integer_type}))"""


def coerce_numeric_to_fractional(number: str, target_type: str) -> str:
    """Like ``coerce_double`` or ``coerce_decimal``, for a value that is already numeric."""
    value = f"coalesce({nan_to_null(f'double({number})')}, 0D)"
    return f"try_cast({finite_or_null(value)} AS {target_type})"


def coerce_numeric_to_integer(
    number: str, integer_type: str = "BIGINT", max_digits: int = BIGINT_DIGITS
) -> str:
    """Like ``coerce_integer``, for a value that is already numeric."""
    return f"""CASE
        WHEN abs(double({number})) < 1e{max_digits} THEN try_cast({number} AS {integer_type})
        WHEN {finite_or_null(f"double({number})")} IS NULL THEN 0
    END"""


def round_metric(number: str) -> str:
    """Round to two decimals in double arithmetic, ties to even, as NumPy and pandas do.

    ``round`` and ``bround`` use the decimal representation instead, and differ on values such as
    1.015. Adding zero turns -0.0 into 0.0.
    """
    return f"(rint(({number}) * 100) / 100 + 0D)"


def mean_of_hundredths(total: str, count: str) -> str:
    """Return the mean of two-decimal values as the nearest double; ``avg`` keeps only six decimals."""
    return f"try_divide(double({total} * 100), {count} * 100)"


def percentage(numerator: str, denominator: str) -> str:
    """Return ``numerator`` as a percentage of ``denominator``; null on division by zero."""
    return f"try_divide(100D * ({numerator}), {denominator})"
