"""Calendar-year windows taken from the data, not from the clock.

``year_bounds`` is a one-row aggregate over the whole, unfiltered table.  Filters can
use it in two ways:

* lazily (``year=None``): the one-row bounds are broadcast and joined, so no action
  runs while the plan is built;
* with a resolved year (``year=2022``): the filter becomes a literal half-open
  timestamp range, which Parquet row-group statistics and partition pruning can use,
  so a scan of a year of a large table skips the other years' row groups.

The jobs in ``forumlens.plans`` resolve the year once per run with
``resolve_max_year`` (a single scalar) and pass it to every operator, so all reports
of one run agree on the year and every scan gets the literal range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.functions.text import year_of

CREATED = "creation_date"


def year_bounds(df: DataFrame, years: int = 10, ts: str = CREATED) -> DataFrame:
    """One row: ``max_year`` (NULL dates ignored) and ``min_year = max_year - (years - 1)``."""
    return df.agg(F.max(year_of(F.col(ts))).alias("max_year")).select(
        F.col("max_year").cast("long").alias("max_year"),
        (F.col("max_year") - (years - 1)).cast("long").alias("min_year"),
    )


def resolve_max_year(df: DataFrame, ts: str = CREATED) -> int | None:
    """The latest calendar year as a Python int: one scalar, read from one column."""
    row = df.select(F.max(year_of(F.col(ts))).alias("y")).first()
    return None if row is None else row["y"]


def year_range(ts: Column, first_year: int, last_year: int) -> Column:
    """``first_year <= year(ts) <= last_year`` as a literal timestamp range (pushable)."""
    start = F.lit(f"{first_year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{last_year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    return (ts >= start) & (ts < end)


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a single-row relation to every row (a broadcast of one row)."""
    return df.join(F.broadcast(one_row), how="inner")


def trailing_years(
    df: DataFrame, years: int = 10, max_year: int | None = None, ts: str = CREATED
) -> DataFrame:
    """Rows whose year lies in ``max_year - (years - 1) .. max_year`` (NULL dates never pass)."""
    if max_year is not None:
        return df.where(year_range(F.col(ts), max_year - (years - 1), max_year))
    bounds = year_bounds(df, years, ts).withColumnsRenamed(
        {"max_year": "_max_year", "min_year": "_min_year"}
    )
    yr = year_of(F.col(ts))
    return (
        attach_one_row(df, bounds)
        .where(yr.between(F.col("_min_year"), F.col("_max_year")))
        .drop("_max_year", "_min_year")
    )


def latest_year(df: DataFrame, max_year: int | None = None, ts: str = CREATED) -> DataFrame:
    """Rows posted in the latest calendar year of the data (a filter: copies stay)."""
    return trailing_years(df, 1, max_year, ts)
