"""Growth arithmetic as JVM-side column expressions.

All ratios follow IEEE semantics: x/0 is +/-Infinity and 0/0 is NaN, as the growth
tables require (a block that went from 0 to 5 units has infinite growth, not a
missing one). Spark's own division raises or returns null on a zero divisor, so
every ratio goes through :func:`ieee_divide`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blockroll.specs import INDEX_INPUTS, PERIODS, Period

INF = float("inf")


def ieee_divide(a: Column, b: Column) -> Column:
    """a / b on doubles with IEEE results for a zero divisor; null in, null out."""
    a = a.cast("double")
    b = b.cast("double")
    return F.when(b == 0, a * F.lit(INF)).otherwise(a / b)


def nan_to_null(c: Column) -> Column:
    """NaN becomes null, so filters, ranks and medians skip it; Infinity is kept."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_number(c: Column) -> Column:
    """True for a non-null value that is not NaN (Infinity counts as a number)."""
    return c.isNotNull() & ~F.isnan(c)


def growth_expressions(periods: tuple[Period, ...] = PERIODS) -> dict[str, Column]:
    """The growth columns of each period, from the summed HU_* columns.

    change = HU_end - HU_start, ratio = HU_end / HU_start, and the annual rate
    ratio^(1/years) - 1 (or ratio - 1 for a one-year period).
    """
    out: dict[str, Column] = {}
    for p in periods:
        start, end = F.col(f"HU_{p.start}"), F.col(f"HU_{p.end}")
        ratio = ieee_divide(end, start)
        out[p.change] = (end - start).cast("long")
        out[p.ratio] = ratio
        if p.years is None:
            out[p.rate] = ratio - F.lit(1.0)
        else:
            out[p.rate] = F.pow(ratio, F.lit(1.0 / p.years)) - F.lit(1.0)
    return out


def with_growth(df, periods: tuple[Period, ...] = PERIODS):
    """Adds the nine growth columns to a table holding HU_20, HU_24 and HU_25."""
    return df.withColumns(growth_expressions(periods))


def relative_index(child: Column, parent: Column, through_rate: bool) -> Column:
    """Child growth relative to its parent's, as 100 = same growth.

    For a ratio: (child - 1) / (parent - 1) * 100; for a rate: child / parent * 100.
    A shrinking parent flips the sign; a missing parent gives null.
    """
    if through_rate:
        return ieee_divide(child, parent) * F.lit(100.0)
    return ieee_divide(child - F.lit(1.0), parent - F.lit(1.0)) * F.lit(100.0)


def index_expressions(child_prefix: str, parent_prefix: str, suffix: str) -> dict[str, Column]:
    """idx_<period>_<suffix> columns from child and parent columns named with prefixes."""
    out = {}
    for period, metric in INDEX_INPUTS:
        out[f"idx_{period}_{suffix}"] = relative_index(
            F.col(f"{child_prefix}{metric}"),
            F.col(f"{parent_prefix}{metric}"),
            through_rate=metric.startswith("agr"),
        )
    return out
