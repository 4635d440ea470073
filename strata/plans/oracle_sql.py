"""Snippets for writing reference SQL (DuckDB dialect) that states what a job returns.

The reference SQL beside each job is a second, independent statement of its result.  These
helpers spell the exact rounding rules the jobs use, so the two agree digit for digit.
"""

from __future__ import annotations


def cents_sum(expr: str, digits: int = 2) -> str:
    """Exact sum of a value with at most ``digits`` decimals, as a whole number of units."""
    return f"SUM(CAST(round(({expr}) * {10**digits}) AS HUGEINT))"


def half_away(num: str, den: str, dp: int) -> str:
    """num / den rounded half away from zero to ``dp`` decimals; num, den integral."""
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    np_ = f"(CASE WHEN {d} < 0 THEN -{n} ELSE {n} END)"
    da = f"abs({d})"
    mag = f"((2 * abs({np_}) * {10**dp} + {da}) // (2 * {da}))"
    return f"(CASE WHEN {d} <> 0 THEN (CASE WHEN {np_} < 0 THEN -{mag} ELSE {mag} END) / {float(10**dp)!r} END)"


def exact_mean(total: str, count: str, digits: int, dp: int) -> str:
    """Rounded mean of values held as a scaled exact sum."""
    return half_away(total, f"({count}) * {10**digits}", dp)


def units_to_double(total: str, digits: int = 2) -> str:
    """An exact scaled sum back to the double it stands for."""
    return f"(CAST(({total}) AS DOUBLE) / {float(10**digits)!r})"


def round_double(expr: str, dp: int) -> str:
    """Round a double half away from zero: sign(x) * floor(|x| * 10**dp + 0.5) / 10**dp."""
    s = float(10**dp)
    x = f"({expr})"
    return f"(CASE WHEN isnan({x}) THEN {x} ELSE sign({x}) * floor(abs({x}) * {s!r} + 0.5) / {s!r} END)"
