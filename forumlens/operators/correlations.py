"""Point-biserial correlations of the 14 features with the two outcomes.

One pass over the feature matrix computes all coefficients: every row is unpivoted in
the map stage into one ``(feature, x)`` row per feature (``inline``), and one aggregate
grouped by feature keeps six exact integer moments per outcome.  NULLs are dropped per
(feature, outcome) pair, never per row and never filled.  The aggregate is partial per
task, so the shuffle carries at most 14 small rows per task whatever the data size.
Grouping by feature instead of building 168 aggregate columns in one row keeps the
generated code small, which matters more than the 14-fold row expansion in memory.

Exact integer moments make every coefficient independent of row order and of how
rows are split into tasks (see ``forumlens.functions.stats``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.rounding import round_half_away
from forumlens.functions.stats import moment_aggs, pearson_from_moments
from forumlens.operators.features import feature_matrix

# The 14 features, in the column order of the wide coefficient row.
FEATURES = [
    "title_len",
    "title_words",
    "title_has_qmark",
    "body_len",
    "has_code",
    "has_img_or_link",
    "num_tags",
    "owner_reputation",
    "owner_age_days",
    "has_registered_owner",
    "score",
    "comment_count",
    "view_count",
    "favorite_count",
]
# Outcome suffix -> (matrix column, report name).
OUTCOMES = {"a": ("ans", "answer"), "c": ("acc", "accepted")}

# Two-sided 5% critical value of the standard normal distribution.
Z_975 = 1.959964


def correlation_moments(matrix: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per ``keys`` and feature: the exact moments against each outcome (one aggregate)."""
    keys = keys or []
    rows = F.array(
        *[F.struct(F.lit(f).alias("feature"), F.col(f).alias("x")) for f in FEATURES]
    )
    long = matrix.select(*keys, "ans", "acc", F.inline(rows))
    aggs = []
    for suffix, (outcome, _) in OUTCOMES.items():
        aggs += moment_aggs(F.col("x"), F.col(outcome), suffix)
    return long.groupBy(*keys, "feature").agg(*aggs)


def correlations_long(matrix: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per ``keys`` and feature: unrounded ``corr_with_answer`` and ``corr_with_accepted``."""
    keys = keys or []
    return correlation_moments(matrix, keys).select(
        *keys,
        "feature",
        pearson_from_moments("a").alias("corr_with_answer"),
        pearson_from_moments("c").alias("corr_with_accepted"),
    )


def correlations_wide(matrix: DataFrame) -> DataFrame:
    """One row with ``<feature>__a`` and ``<feature>__c`` for all 14 features, unrounded."""
    long = correlations_long(matrix)
    # 14 rows become one: a map from feature to its pair of coefficients.
    by_feature = long.agg(
        F.map_from_entries(
            F.collect_list(
                F.struct("feature", F.struct("corr_with_answer", "corr_with_accepted"))
            )
        ).alias("m")
    )
    cols = []
    for f in FEATURES:
        for suffix, (_, name) in OUTCOMES.items():
            cols.append(F.col("m")[f][f"corr_with_{name}"].alias(f"{f}__{suffix}"))
    return by_feature.select(*cols)


def _finish(long: DataFrame, keys: list[str], digits: int | None, include_nulls: bool):
    if not include_nulls:
        long = long.where(
            F.col("corr_with_answer").isNotNull() | F.col("corr_with_accepted").isNotNull()
        )
    if digits is None:
        return long
    return long.select(
        *keys,
        "feature",
        round_half_away(F.col("corr_with_answer"), digits).alias("corr_with_answer"),
        round_half_away(F.col("corr_with_accepted"), digits).alias("corr_with_accepted"),
    )


def report_order():
    return [F.abs("corr_with_accepted").desc_nulls_last(), F.col("feature").asc()]


def feature_correlations(
    features: DataFrame, digits: int | None = 4, include_nulls: bool = False
) -> DataFrame:
    """One row per feature, ranked by |corr_with_accepted| (NULLs last), then feature."""
    long = correlations_long(feature_matrix(features))
    return _finish(long, [], digits, include_nulls).orderBy(*report_order())


def feature_correlations_by_year(features_by_year: DataFrame, digits: int = 4) -> DataFrame:
    """The 14 correlations per year of the window, from one aggregate grouped by year."""
    long = correlations_long(feature_matrix(features_by_year, keys=["yr"]), ["yr"])
    return _finish(long, ["yr"], digits, False).orderBy("yr", "feature")


def correlation_significance(features: DataFrame) -> DataFrame:
    """Per (feature, outcome): rows behind the coefficient, r, its t statistic and the test.

    ``t = r * sqrt((n - 2) / (1 - r^2))``; the coefficient is significant when ``|t|``
    exceeds the two-sided 5% critical value of the normal distribution.
    """
    moments = correlation_moments(feature_matrix(features))
    per_outcome = F.array(
        *[
            F.struct(
                F.lit(name).alias("outcome"),
                F.col(f"{suffix}_n").alias("n"),
                pearson_from_moments(suffix).alias("r"),
            )
            for suffix, (_, name) in OUTCOMES.items()
        ]
    )
    long = moments.select("feature", F.inline(per_outcome)).where(F.col("n") >= 1)
    r = F.col("r")
    n = F.col("n")
    t = F.when(
        r.isNotNull() & (F.abs(r) < 1) & (n >= 3),
        r * F.sqrt((n - 2).cast("double") / (F.lit(1.0) - r * r)),
    )
    return long.select(
        "feature",
        "outcome",
        "n",
        "r",
        t.alias("t"),
        (F.abs(t) > F.lit(Z_975)).alias("significant"),
    ).orderBy("feature", "outcome")
