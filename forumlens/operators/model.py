"""A regularized logistic model of acceptance on properties known at posting time.

Features are standardized with their mean and population standard deviation over the
fitting rows (one aggregate); a constant feature becomes all zeros and so keeps a zero
weight.  The fit minimizes the mean log-loss plus ``reg / 2`` times the squared weights,
with the intercept unpenalized, using Spark ML's distributed L-BFGS (each iteration is
one pass of partial gradient sums over the partitions).  Since the features are already
standardized, Spark's own scaling is turned off and the coefficients are reported on
the standardized scale.

Scoring applies the same standardization and the fitted weights as column expressions;
the model itself is a handful of numbers.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.operators.ranks import running_totals

# Properties of a question known when it is posted (plus its comment count).
MODEL_FEATURES = [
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
    "comment_count",
]
INTERCEPT = "(intercept)"
REG = 0.001
BACKTEST = "yr long, questions long, accepted_rate double, mean_predicted double, auc double, log_loss double, base_log_loss double"


@dataclass(frozen=True)
class AcceptModel:
    intercept: float
    weights: dict[str, float]
    means: dict[str, float]
    stds: dict[str, float]

    def coefficients(self, spark) -> DataFrame:
        rows = [(INTERCEPT, self.intercept)] + [(f, self.weights[f]) for f in MODEL_FEATURES]
        return spark.createDataFrame(rows, "feature string, coefficient double")


def _numeric(features: DataFrame) -> DataFrame:
    cols = [F.col(f).cast("double").alias(f) for f in MODEL_FEATURES]
    return features.select("id", F.col("got_accepted").cast("double").alias("label"), *cols)


def _standardized(means: dict, stds: dict) -> list:
    """One expression per model feature: ``(x - mean) / std``, or 0 for a constant."""
    out = []
    for f in MODEL_FEATURES:
        if stds[f] > 0:
            out.append((F.col(f) - F.lit(means[f])) / F.lit(stds[f]))
        else:
            out.append(F.lit(0.0))
    return out


def fit_accept_model(features: DataFrame, reg: float = REG) -> AcceptModel:
    """Fit on the feature rows whose outcome and model features are all non-NULL."""
    rows = _numeric(features).dropna(subset=["label", *MODEL_FEATURES])
    stats = rows.agg(
        *[F.avg(f).alias(f"m_{f}") for f in MODEL_FEATURES],
        *[F.stddev_pop(f).alias(f"s_{f}") for f in MODEL_FEATURES],
    ).first()
    means = {f: float(stats[f"m_{f}"] or 0.0) for f in MODEL_FEATURES}
    stds = {f: float(stats[f"s_{f}"] or 0.0) for f in MODEL_FEATURES}
    scaled = rows.select(
        "label", *[c.alias(f) for f, c in zip(MODEL_FEATURES, _standardized(means, stds))]
    )
    assembled = (
        VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features")
        .transform(scaled)
        .select("label", "features")
        .persist()
    )
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        regParam=reg,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=500,
        tol=1e-12,
    )
    try:
        fitted = lr.fit(assembled)
    finally:
        assembled.unpersist()
    weights = dict(zip(MODEL_FEATURES, (float(w) for w in fitted.coefficients)))
    return AcceptModel(float(fitted.intercept), weights, means, stds)


def accept_probability_scores(features: DataFrame, model: AcceptModel) -> DataFrame:
    """Per feature row: ``id, got_accepted, p_accepted`` (NULL when a feature is NULL)."""
    numeric = _numeric(features)
    z = F.lit(model.intercept)
    for f, col in zip(MODEL_FEATURES, _standardized(model.means, model.stds)):
        z = z + F.lit(model.weights[f]) * col
    any_null = F.lit(False)
    for f in MODEL_FEATURES:
        any_null = any_null | F.col(f).isNull()
    p = F.when(~any_null, F.lit(1.0) / (F.lit(1.0) + F.exp(-z)))
    return numeric.select(
        "id", F.col("label").cast("boolean").alias("got_accepted"), p.alias("p_accepted")
    )


def backtest_accept_model(features_by_year: DataFrame, years: list[int], reg: float = REG) -> DataFrame:
    """How well the model fitted on one year's questions predicts the next year's.

    One row for each of ``years`` that has, like the year before it, accepted and unaccepted
    rows without NULL features.  ``auc`` is exact over all pairs of an accepted and an unaccepted
    row, equal scores counting half; ``base_log_loss`` is that of the earlier year's rate.
    """
    usable = features_by_year.dropna(subset=["got_accepted", *MODEL_FEATURES])
    rates = usable.groupBy("yr").agg(F.avg(F.col("got_accepted").cast("double")).alias("rate")).collect()
    mixed = {row["yr"]: row["rate"] for row in rates if 0 < row["rate"] < 1}
    scored = []
    for yr in years:
        if yr in mixed and yr - 1 in mixed:
            fitted = fit_accept_model(usable.where(F.col("yr") == yr - 1), reg)
            scores = accept_probability_scores(usable.where(F.col("yr") == yr), fitted)
            scored.append(scores.select(F.lit(yr).cast("long").alias("yr"), F.lit(mixed[yr - 1]).alias("base"), "got_accepted", "p_accepted"))
    if not scored:
        return usable.sparkSession.createDataFrame([], BACKTEST)
    equal = reduce(DataFrame.unionAll, scored).groupBy("yr", "base", "p_accepted").agg(
        F.count_if("got_accepted").alias("hits"), F.count_if(~F.col("got_accepted")).alias("misses")
    )
    below = F.col("upto") - F.col("misses")
    loss = lambda p: -(F.col("hits") * F.log(p) + F.col("misses") * F.log(1 - p))
    n = F.col("questions")
    totals = running_totals(equal, ["yr"], "p_accepted", "misses", "upto").groupBy("yr").agg(
        F.sum(F.col("hits") + F.col("misses")).alias("questions"),
        F.sum("hits").alias("hits"),
        F.sum((F.col("hits") + F.col("misses")) * F.col("p_accepted")).alias("predicted"),
        F.sum(F.col("hits") * (below + F.col("misses") / 2)).alias("won"),
        F.sum(loss(F.col("p_accepted"))).alias("loss"),
        F.sum(loss(F.col("base"))).alias("base_loss"),
    )
    return totals.select(
        "yr", "questions", (F.col("hits") / n).alias("accepted_rate"), (F.col("predicted") / n).alias("mean_predicted"),
        (F.col("won") / (F.col("hits").cast("double") * (n - F.col("hits")))).alias("auc"), (F.col("loss") / n).alias("log_loss"), (F.col("base_loss") / n).alias("base_log_loss"),
    ).orderBy("yr")
