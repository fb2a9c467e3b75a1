"""Count and outcome rates per bucket of seven question properties.

All dimensions come out of one aggregate: each feature row is turned into one
(dimension, bucket) row per dimension with ``inline`` in the map stage, then a single
partial-then-final aggregate groups by (dimension, bucket).  The feature rows are read
once, not once per dimension as a union of seven aggregates would, and a bucket holding
most rows costs nothing extra because partial aggregation collapses it per task.

Rates are the mean of the 0/1 outcome over its non-NULL values, kept as exact integer
counts until the final rounding (or returned unrounded for lift and best-bucket reads).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.buckets import DIMENSIONS, bucket_of, reputation_bucket
from forumlens.functions.rounding import ratio, round_ratio


def _outcome_counts(grouped) -> DataFrame:
    return grouped.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("got_answer").alias("answered"),
        F.count("got_answer").alias("answer_known"),
        F.count_if("got_accepted").alias("accepted"),
        F.count("got_accepted").alias("accepted_known"),
    )


def breakdown_counts(
    features: DataFrame, dimensions: list[str] | None = None, by: list[str] | None = None
) -> DataFrame:
    """Integer counts per (``by``..., dimension, bucket) for the chosen dimensions
    (default: all)."""
    dims = dimensions or list(DIMENSIONS)
    keys = by or []
    pairs = F.array(
        *[F.struct(F.lit(d).alias("dimension"), bucket_of(d).alias("bucket")) for d in dims]
    )
    rows = features.select(*keys, "got_answer", "got_accepted", F.inline(pairs))
    return _outcome_counts(rows.groupBy(*keys, "dimension", "bucket"))


def bucket_rates(counts: DataFrame, keys: list[str], digits: int | None) -> DataFrame:
    """Answer and acceptance rates from outcome counts; rounded unless ``digits`` is None."""
    if digits is None:
        answer = ratio(F.col("answered"), F.col("answer_known"))
        accepted = ratio(F.col("accepted"), F.col("accepted_known"))
    else:
        answer = round_ratio(F.col("answered"), F.col("answer_known"), digits)
        accepted = round_ratio(F.col("accepted"), F.col("accepted_known"), digits)
    return counts.select(
        *keys, "n", answer.alias("answer_rate"), accepted.alias("accepted_rate")
    )


def feature_breakdowns(
    features: DataFrame, dimensions: list[str] | None = None, digits: int | None = 3
) -> DataFrame:
    """``dimension, bucket, n, answer_rate, accepted_rate`` sorted by dimension, bucket."""
    counts = breakdown_counts(features, dimensions)
    return bucket_rates(counts, ["dimension", "bucket"], digits).orderBy("dimension", "bucket")


def feature_breakdowns_by_year(
    features_by_year: DataFrame, dimensions: list[str] | None = None, digits: int | None = 3
) -> DataFrame:
    """The breakdown computed separately for each year (``yr``) of the feature rows.

    Shows whether a bucket's advantage holds across years or belongs to one year.  The
    year is one more grouping key of the same single aggregate, so the rows are still
    read once for all years and dimensions.
    """
    counts = breakdown_counts(features_by_year, dimensions, by=["yr"])
    keys = ["yr", "dimension", "bucket"]
    return bucket_rates(counts, keys, digits).orderBy(*keys)


def breakdown(features: DataFrame, dimension: str, digits: int | None = 3) -> DataFrame:
    """The breakdown of a single dimension."""
    return feature_breakdowns(features, [dimension], digits)


def breakdown_code_by_reputation(features: DataFrame, digits: int = 3) -> DataFrame:
    """Rates per combination of code presence and asker reputation bucket."""
    rows = features.select(
        "got_answer",
        "got_accepted",
        F.col("has_code").cast("string").alias("has_code"),
        reputation_bucket(F.col("owner_reputation")).alias("reputation"),
    )
    counts = _outcome_counts(rows.groupBy("has_code", "reputation"))
    return bucket_rates(counts, ["has_code", "reputation"], digits).orderBy("has_code", "reputation")
