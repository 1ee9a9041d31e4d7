"""SQL expressions for probability calculations."""


def binomial_tail(n: str, k: str, p: str) -> str:
    """Return SQL for the probability of at least ``k`` successes in ``n`` trials, 0 < ``p`` < 1.

    Terms are computed by recurrence and normalized by their sum, which avoids factorials. Terms
    too far from the mean to matter in double precision are skipped, so the cost is O(sqrt(n)) and
    probabilities below about 1e-40 may evaluate to 0.
    """
    mean = f"({n} * {p})"
    stddev = f"sqrt({n} * {p} * (1 - {p}))"
    lower_bound = f"greatest(floor({mean} - 10 * {stddev} - 10), 0)"
    upper_bound = f"least(ceil({mean} + 15 * {stddev} + 60), {n})"
    next_state = f"""named_struct(
        'term', sums.term * ({n} - j) / (j + 1) * {p} / (1 - {p}),
        'whole', sums.whole + sums.term,
        'tail', sums.tail + IF(j >= {k}, sums.term, 0))"""
    initial_state = "named_struct('term', 1D, 'whole', 0D, 'tail', 0D)"
    return f"""aggregate(sequence({lower_bound}, {upper_bound}), {initial_state},
        (sums, j) -> {next_state}, sums -> sums.tail / sums.whole)"""
