"""The binomial cumulative distribution function (CDF) as a column expression."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    factorial,
    greatest,
    lit,
    log,
    sequence,
    sqrt,
    when,
)


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return P(X <= successes), computed by direct summation rather than a normal approximation."""
    return (
        when(successes >= trials, 1.0)
        .when(
            successes <= trials * probability,
            _lower_tail(successes, trials, probability),
        )
        .otherwise(1 - _lower_tail(trials - successes - 1, trials, 1 - probability))
    )


def _lower_tail(k: Column, n: Column, probability: float) -> Column:
    """Return P(X <= k) for k up to the mean. Terms over ten standard deviations below k are negligible in a double."""
    log_binomial_coeff = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
    pmf_at_k = exp(
        log_binomial_coeff
        + k * math.log(probability)
        + (n - k) * math.log1p(-probability)
    )
    lower_bound = greatest(lit(0), k - ceil(10 * sqrt(k)) - 40)
    odds_against = (1 - probability) / probability
    tail_to_pmf_ratio = aggregate(
        sequence(lower_bound, k),
        lit(0.0),
        lambda acc, i: 1 + acc * i / (n - i + 1) * odds_against,
    )
    return pmf_at_k * tail_to_pmf_ratio


def _log_factorial(n: Column) -> Column:
    """Compute log(n!) exactly for n <= 20, otherwise with Stirling's series (truncation error below 1e-12)."""
    x = n.cast("double")
    stirling = (
        (x + 0.5) * log(x)
        - x
        + math.log(2 * math.pi) / 2
        + (1 / 12 - (1 / 360 - 1 / 1260 / x**2) / x**2) / x
    )
    return when(n <= 20, log(factorial(n))).otherwise(stirling)
