"""Exact arithmetic and rounding.

Reports round means and sums "half away from zero".  Rounding a double that was produced
by adding or dividing doubles can land on the wrong side of a tie (4.225 is stored as
4.22499...), and double sums depend on the order in which partitions are combined.  So
sums of money and ratings are carried as whole numbers of the smallest unit (cents,
hundredths of a star) and the final division is done in integer arithmetic.  The result
is independent of partitioning and of the engine that computes it.

Helpers that take ``str`` arguments treat them as Spark SQL expression text (a plain
column name is such a text); the expression is then built in one step with ``F.expr``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

#: kilometres in one statute mile
KM_PER_MILE = 1.60934


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scaled_long_sql(c: str, digits: int) -> str:
    """Spark SQL text of :func:`scaled_long`."""
    return f"CAST(sign({c}) * floor(abs({c}) * {float(10**digits)!r} + 0.5) AS BIGINT)"


def scaled_long(c: ColumnOrName, digits: int) -> Column:
    """The value times 10**digits as a whole number (cents for money with digits=2)."""
    if isinstance(c, str):
        return F.expr(scaled_long_sql(c, digits))
    s = float(10**digits)
    return (F.signum(c) * F.floor(F.abs(c) * s + 0.5)).cast("long")


def half_away_sql(num: str, den: str, dp: int, wide: bool = True) -> str:
    """Spark SQL text for num / den rounded half away from zero to ``dp`` decimals.

    ``num`` and ``den`` are SQL texts of integral values.  With ``wide`` (for sums over
    many rows) the arithmetic runs in decimal(38,0); without it in 64-bit integers, which
    is faster per row and exact while ``2 * |num| * 10**dp`` stays below 9.2e18.  The
    result is a double, or null when either side is null or ``den`` is 0.
    """
    t = "DECIMAL(38,0)" if wide else "BIGINT"
    n, d = f"CAST(({num}) AS {t})", f"CAST(({den}) AS {t})"
    n_pos = f"(CASE WHEN {d} < 0 THEN -{n} ELSE {n} END)"
    d_abs = f"abs({d})"
    mag = f"((abs({n_pos}) * {2 * 10**dp} + {d_abs}) div ({d_abs} * 2))"
    return (
        f"(CASE WHEN {d} <> 0 THEN CAST(CASE WHEN {n_pos} < 0 THEN -{mag} ELSE {mag} END AS DOUBLE)"
        f" / {float(10**dp)!r} END)"
    )


def half_away_ratio(num: ColumnOrName, den: ColumnOrName, dp: int, wide: bool = True) -> Column:
    """num / den rounded half away from zero to ``dp`` decimals, computed exactly; see
    :func:`half_away_sql`.  Column arguments are supported but cost more to plan."""
    if isinstance(num, str) and isinstance(den, str):
        return F.expr(half_away_sql(num, den, dp, wide))
    t = "decimal(38,0)" if wide else "long"
    n = _col(num).cast(t)
    d = _col(den).cast(t)
    n_pos = F.when(d < 0, -n).otherwise(n)
    d_abs = F.abs(d)
    magnitude = F.call_function("div", F.abs(n_pos) * (2 * 10**dp) + d_abs, d_abs * 2)
    q = F.when(n_pos < 0, -magnitude).otherwise(magnitude)
    return F.when(d != 0, q.cast("double") / (10**dp))


def scaled_to_double(total: ColumnOrName, digits: int = 2) -> Column:
    """Turn an exact sum of units of 10**-digits back into the double it stands for."""
    if isinstance(total, str):
        return F.expr(f"CAST(({total}) AS DOUBLE) / {float(10**digits)!r}")
    return total.cast("double") / (10**digits)


def exact_mean(total: str, count: str, digits: int, dp: int) -> Column:
    """Mean of values held as an exact scaled sum, rounded half away from zero to ``dp``.

    ``total`` (SQL text) is the sum of ``value * 10**digits`` and ``count`` (SQL text) the
    number of values; the mean is total / (count * 10**digits).
    """
    return F.expr(half_away_sql(total, f"({count}) * {10**digits}", dp, wide=True))


def round_half_away_sql(x: str, dp: int) -> str:
    """Spark SQL text rounding the double ``x`` half away from zero to ``dp`` decimals:
    sign(x) * floor(|x| * 10**dp + 0.5) / 10**dp.  Per row this is several times cheaper
    than ``round``, which goes through a decimal; NaN and infinities pass through."""
    s = float(10**dp)
    return (
        f"(CASE WHEN isnan({x}) OR abs({x}) = double('inf') THEN ({x})"
        f" ELSE sign({x}) * CAST(floor(abs({x}) * {s!r} + 0.5) AS DOUBLE) / {s!r} END)"
    )


def round_half_away(c: ColumnOrName, dp: int) -> Column:
    """Round a double half away from zero; see :func:`round_half_away_sql`.  ``c`` may be
    a column or SQL text."""
    if isinstance(c, str):
        return F.expr(round_half_away_sql(c, dp))
    s = float(10**dp)
    rounded = F.signum(c) * F.floor(F.abs(c) * s + 0.5).cast("double") / s
    return F.when(F.isnan(c) | (F.abs(c) == float("inf")), c).otherwise(rounded)
