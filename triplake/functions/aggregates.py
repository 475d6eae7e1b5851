"""Exact means and sums of money-like doubles, at the speed of primitive aggregation.

A double sum depends on the order rows are added, which varies with
partitioning, and it drifts away from the decimal values the feed wrote: the
mean of 23.81 and 23.82 comes out as 23.81499999... and rounds to 23.81
instead of 23.82. Summing as DECIMAL fixes that but runs about ten times
slower. Here each value is split into whole units of ``10**-scale`` (cents)
and a residual:

* ``units = round(x * 100)`` as a bigint, summed exactly. Its high and low bits are summed
  apart and combined once per group, so that absurd amounts do not overflow the sum;
* ``residual = x - units / 100``, which is exactly 0.0 for every value that is
  the double nearest to a cent amount (the division is correctly rounded).

When the residuals of a group sum to zero, the group's mean is rounded half up
in integer arithmetic, so the result is exact and independent of partitioning.
Otherwise (values with more decimals than ``scale``) the mean falls back to the
double formula. All parts are plain bigint/double aggregates, so partial
aggregation and code generation work as for ``avg``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Low bits of the whole units, summed apart from the others.
_LOW_BITS = 28


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _split(x: Column, scale: int) -> tuple[Column, Column]:
    unit = 10 ** scale
    units = F.coalesce(F.round(x * unit).try_cast("bigint"), F.when(x.isNotNull(), F.lit(0)))
    residual = x - units / F.lit(float(unit))
    return units, residual


@dataclass(frozen=True)
class _CentParts:
    """Aggregates shared by exact means and sums: whole units, residual and count."""

    column: str | Column
    scale: int = 2

    def parts(self, name: str) -> list[Column]:
        x = _col(self.column).cast("double")
        units, residual = _split(x, self.scale)
        return [
            F.sum(F.shiftright(units, _LOW_BITS)).alias(f"{name}__high"),
            F.sum(units.bitwiseAND(F.lit(2**_LOW_BITS - 1))).alias(f"{name}__low"),
            F.sum(residual).alias(f"{name}__residual"),
            F.count(x).alias(f"{name}__n"),
        ]

    @staticmethod
    def _columns(name: str) -> tuple[Column, Column, Column]:
        units = F.expr(f"cast(`{name}__high` as decimal(20, 0)) * {2**_LOW_BITS} + cast(`{name}__low` as decimal(20, 0))")
        return units, F.col(f"{name}__residual"), F.col(f"{name}__n")


@dataclass(frozen=True)
class Mean(_CentParts):
    """Mean of a column, ignoring NULLs, rounded half up (away from zero) to ``scale`` places."""

    def finish(self, name: str) -> Column:
        s, r, n = self._columns(name)
        unit = float(10 ** self.scale)
        rest = F.abs(s) % n
        whole = ((F.abs(s) - rest) / n).cast("bigint")
        bump = F.when(2 * rest >= n, F.lit(1)).otherwise(F.lit(0))
        exact = (F.signum(s) * (whole + bump)) / F.lit(unit)
        approx = F.round((s.cast("double") / F.lit(unit) + r) / n, self.scale)
        return F.when(n == 0, F.lit(None).cast("double")).when(r == 0, exact).otherwise(approx)


@dataclass(frozen=True)
class Sum(_CentParts):
    """Sum of a column, unrounded; exact for values with at most ``scale`` decimals."""

    def finish(self, name: str) -> Column:
        s, r, n = self._columns(name)
        return F.when(n == 0, F.lit(None).cast("double")).otherwise(s.cast("double") / F.lit(float(10 ** self.scale)) + r)


@dataclass(frozen=True)
class Agg:
    """Any other aggregate column, passed through unchanged."""

    expr: Column

    def parts(self, name: str) -> list[Column]:
        return [self.expr.alias(name)]

    def finish(self, name: str) -> Column:
        return F.col(name)


def trips() -> Agg:
    """Number of rows, as a bigint."""
    return Agg(F.count(F.lit(1)))


def summarize(df: DataFrame, keys: Iterable[str | Column], **measures) -> DataFrame:
    """Group ``df`` by ``keys`` and compute ``measures`` (name to Mean, Sum or Agg).

    Output columns are the keys, then the measures in the order given.
    """
    keys = list(keys)
    parts = [p for name, m in measures.items() for p in m.parts(name)]
    grouped = df.groupBy(*keys).agg(*parts)
    key_names = [k if isinstance(k, str) else grouped.columns[i] for i, k in enumerate(keys)]
    return grouped.select(*key_names, *[m.finish(name).alias(name) for name, m in measures.items()])


def merge_sums(sums: DataFrame, keys: Iterable[str | Column], **measures) -> DataFrame:
    """Like :func:`summarize`, over stored parts of sums instead of rows.

    ``sums`` holds what ``parts(name)`` of each measure gave for smaller groups; adding those up gives
    the same result as one pass over all rows.
    """
    keys = list(keys)
    parts = [F.sum(c).alias(c) for c in sums.columns if c.rpartition("__")[0] in measures]
    grouped = sums.groupBy(*keys).agg(*parts)
    return grouped.select(*grouped.columns[: len(keys)], *[m.finish(name).alias(name) for name, m in measures.items()])
