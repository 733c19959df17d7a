"""Expressions on trade values and quantities, where null and NaN both mean missing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Figures are published with three decimals. Sums are compared at that precision so that the order
# of floating-point addition cannot affect rankings.
AMOUNT_DECIMALS = 3

# Ratios are compared with thresholds at this precision, for the same reason.
RATIO_DECIMALS = 9


def nan_to_null(measure: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(measure, F.lit(None).cast("double"))


def missing_to_zero(measure: Column | str) -> Column:
    """Replace null and NaN with 0."""
    zero = F.lit(0.0)
    return F.nanvl(F.coalesce(measure, zero), zero)


def is_positive(measure: str) -> Column:
    """Check whether the measure is above 0, excluding NaN, which Spark sorts above every number."""
    return (F.col(measure) > 0) & ~F.isnan(measure)


def total(measure: Column | str, where: Column | None = None) -> Column:
    """Sum a measure, optionally filtered by ``where``. Return 0 if no rows match."""
    value = missing_to_zero(measure)
    return F.coalesce(
        F.sum(value if where is None else F.when(where, value)), F.lit(0.0)
    )


def round_amount(amount: Column | str) -> Column:
    """Round an amount to the precision of published figures."""
    return F.round(amount, AMOUNT_DECIMALS)


def round_ratio(ratio: Column | str) -> Column:
    """Round a ratio to the precision used for threshold comparisons."""
    return F.round(ratio, RATIO_DECIMALS)


def sample_quota(row_count: Column, fraction: Column | float) -> Column:
    """Return the sample size: ``row_count * fraction`` in double precision, rounded half to even."""
    return F.rint(row_count.cast("double") * fraction).cast("long")
