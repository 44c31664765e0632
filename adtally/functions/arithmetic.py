"""Sums and ratios of decimal amounts that are independent of row order.

Amounts are doubles, but their integer and fractional parts (in ten-thousandths) are summed separately as integers,
which a double represents exactly up to 9e15. So 0.1 + 0.2 equals 0.3, a ratio of exactly 1.005 rounds to 1.01, and a
sum over a trillion rows is the same under any partitioning. Higher-precision amounts and larger totals fall back to
ordinary floating-point accuracy, where a decimal column would lose digits or overflow.
"""

FIXED_POINT_SCALE = "1e4"


def to_fixed_point(amount: str) -> str:
    """Scale an amount to ten-thousandths. The result is an exact integer if it has at most four decimal places."""
    scaled = f"{amount} * {FIXED_POINT_SCALE}"
    return (
        f"if(rint({scaled}) / {FIXED_POINT_SCALE} = {amount}, rint({scaled}), {scaled})"
    )


def total(
    amount: str, *, times: str | None = None, where: str | None = None, over: str = ""
) -> str:
    """Build an aggregate that sums ``amount``, optionally weighted by ``times`` and filtered by ``where``.

    Pass ``over`` to use it as a window function.
    """
    weight = f"{times} * " if times else ""
    clauses = f"FILTER (WHERE {where}) {over}" if where else over
    integer_sum = f"sum({weight}rint({amount})) {clauses}"
    fractional_sum = f"sum({weight}({to_fixed_point(amount)} - rint({amount}) * {FIXED_POINT_SCALE})) {clauses}"
    return f"(({integer_sum} * {FIXED_POINT_SCALE} + {fractional_sum}) / {FIXED_POINT_SCALE})"


def totals(*columns: str) -> list[str]:
    """Build a sum aggregate for each column, aliased to the column name."""
    return [f"{total(column)} AS {column}" for column in columns]


def difference(left: str, right: str) -> str:
    return f"(({to_fixed_point(left)} - {to_fixed_point(right)}) / {FIXED_POINT_SCALE})"


def ratio(numerator: str, denominator: str, per: int = 1) -> str:
    """Compute ``per * numerator / denominator``, or null if the denominator is zero."""
    return f"try_divide({per} * {to_fixed_point(numerator)}, {to_fixed_point(denominator)})"


def growth(amount: str, base: str, per: int = 1) -> str:
    """Compute ``per * (amount - base) / base``, or null if the base is zero."""
    return f"try_divide({per} * ({to_fixed_point(amount)} - {to_fixed_point(base)}), {to_fixed_point(base)})"


def ratio_or_zero(numerator: str, denominator: str, per: int = 1) -> str:
    """Like ``ratio``, but return 0 if the denominator is zero. A null operand still yields null."""
    return f"if({denominator} = 0 AND {numerator} IS NOT NULL, 0d, {ratio(numerator, denominator, per)})"


def deviation(value: str, over: str = "") -> str:
    """Compute the population standard deviation, exactly 0 for constant values. Pass ``over`` for a window function."""
    return (
        f"if(min({value}) {over} = max({value}) {over}, 0d, stddev_pop({value}) {over})"
    )


def z_score(value: str, mean: str, stddev: str) -> str:
    """Compute the number of standard deviations from the mean, or 0 if there is no variance."""
    return f"coalesce(try_divide({value} - {mean}, {stddev}), 0d)"


def exceeds_threshold(score: str, threshold: float) -> str:
    """Check whether the absolute score strictly exceeds the threshold, with a tolerance for floating-point error."""
    return f"abs({score}) > {threshold + 1e-10!r}d"
