"""Statistical functions that return null instead of raising when the result is undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The label for a correlation above each threshold. Thresholds are signed, so -0.9 is "very weak".
CORRELATION_BANDS = ((0.7, "strong"), (0.4, "moderate"), (0.1, "weak"))
OFFSET_STEP = 2**20


def varies(value: Column | str) -> Column:
    """Aggregate: check whether the group has at least two distinct non-null values."""
    return F.min(value) < F.max(value)


def exact_mean(measure: str) -> Column:
    """Aggregate: compute the mean from a decimal sum, so the result does not depend on row order.

    Falls back to ``avg`` if a value does not fit in decimal(38, 18) or the sum exceeds 20 integer digits.
    """
    value = F.col(measure)
    decimal_value = value.try_cast("decimal(38, 18)")
    decimal_mean = F.try_divide(F.try_sum(decimal_value), F.count(value)).cast("double")
    return F.coalesce(
        F.when(
            F.bool_and(decimal_value.cast("double").eqNullSafe(value)), decimal_mean
        ),
        F.avg(value),
    )


def correlation_from_sums(sxy: Column, sxx: Column, syy: Column) -> Column:
    """Compute Pearson's r from centred sums of products and squares, clamped to [-1, 1] against rounding error."""
    quotient = F.try_divide(sxy, F.sqrt(sxx) * F.sqrt(syy))
    return F.when(F.abs(quotient) > 1, F.signum(quotient)).otherwise(quotient)


def pearson(x_col: str, y_col: str) -> Column:
    """Aggregate: compute Pearson's r over non-null pairs; return null unless both columns vary.

    Spark's built-in ``corr`` fails on a constant column in ANSI mode, even behind a guard.
    """
    x, y = F.col(x_col), F.col(y_col)
    paired_y = F.when(x.isNotNull(), y)
    is_defined = varies(F.when(y.isNotNull(), x)) & varies(paired_y)

    def correlate_with_x(value: Column) -> Column:
        # regr_sxy is only as precise as its second argument's running mean, so pass the larger relative spread there.
        sxx, syy = F.regr_sxx(y, x), F.regr_syy(value, x)
        x_has_larger_spread = sxx * F.pow(F.avg(value), 2) > syy * F.pow(F.avg(x), 2)
        return correlation_from_sums(
            F.when(x_has_larger_spread, F.regr_sxy(value, x)).otherwise(
                F.regr_sxy(x, value)
            ),
            sxx,
            syy,
        )

    # Remove any offset common to all values: it does not affect the correlation but costs precision in the mean.
    has_common_offset = ~varies(paired_y - paired_y % OFFSET_STEP)
    return F.when(
        is_defined & has_common_offset, correlate_with_x(y % OFFSET_STEP)
    ).when(is_defined, correlate_with_x(y))


def correlation_band(correlation: Column) -> Column:
    """Map a correlation to its strength label."""
    band = F.when(correlation.isNull(), "not computable")
    for threshold, label in CORRELATION_BANDS:
        band = band.when(correlation > threshold, label)
    return band.otherwise("very weak")


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide if the divisor is positive; otherwise return null."""
    return F.when(divisor > 0, dividend / divisor)


def floor_log2(value: Column) -> Column:
    """Return the largest k with 2**k <= value, exact at power-of-two boundaries, or null if value <= 0."""
    exponent = F.floor(F.log2(value) + 0.5)
    return (
        F.when(F.pow(2.0, exponent) > value, exponent - 1)
        .otherwise(exponent)
        .cast("int")
    )


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers, rounding down, without casting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers, rounding up."""
    return floor_div(dividend + (divisor - 1), divisor)
