"""Effects of question properties among like questions, and what changed the yearly rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.functions.buckets import bucket_of
from forumlens.functions.rounding import rate_difference, round_half_away, round_ratio
from forumlens.functions.text import TAG_SEPARATOR
from forumlens.operators.breakdowns import breakdown_counts
from forumlens.operators.features import finish_features, question_properties, with_owner

EFFECTS = ("has_code", "has_img_or_link", "title_has_qmark")
OUTCOMES = {"answer": "got_answer", "accepted": "got_accepted"}


def features_with_main_tag(questions: DataFrame, users: DataFrame, max_year: int | None = None) -> DataFrame:
    """Latest-year feature rows with ``main_tag``, the first token of the tags."""
    main = F.split("tags", TAG_SEPARATOR, 2)[0].alias("main_tag")
    return finish_features(with_owner(question_properties(questions, max_year, extra=[main]), users), keep=["main_tag"])


def adjusted_feature_effects(features: DataFrame, digits: int = 4) -> DataFrame:
    """How much each feature changes the outcome rates, as given and among like questions.

    ``adjusted_diff`` compares questions of the same main tag whose askers have like
    reputation.  Each such stratum counts by n1 * n0 / (n1 + n0), its questions with and without
    the feature.  All features, outcomes and strata come out of one aggregate.
    """
    cases = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(o).alias("outcome"), F.col(f).alias("has"), F.col(c).alias("hit"))
        for f in EFFECTS for o, c in OUTCOMES.items()
    ])
    rows = features.select("main_tag", bucket_of("owner_reputation").alias("reputation"), F.inline(cases))
    strata = rows.where(F.col("has").isNotNull() & F.col("hit").isNotNull()).groupBy("feature", "outcome", "main_tag", "reputation").agg(
        F.count_if("has").alias("n1"), F.count_if(~F.col("has")).alias("n0"),
        F.count_if(F.col("has") & F.col("hit")).alias("k1"), F.count_if(~F.col("has") & F.col("hit")).alias("k0"),
    )
    both = (F.col("n1") > 0) & (F.col("n0") > 0)
    n = F.col("n1") + F.col("n0")
    weighted = (F.col("k1") * F.col("n0") - F.col("k0") * F.col("n1")) / n
    totals = strata.groupBy("feature", "outcome").agg(
        *[F.sum(c).alias(c) for c in ("n1", "n0", "k1", "k0")],
        F.coalesce(F.sum(F.when(both, n)), F.lit(0)).alias("matched"),
        F.sum(F.when(both, weighted)).alias("gain"),
        F.sum(F.when(both, F.col("n1") * F.col("n0") / n)).alias("weight"),
    )
    raw = round_ratio(*rate_difference(F.col("k1"), F.col("n1"), F.col("k0"), F.col("n0")), digits)
    return totals.select(
        "feature", "outcome", n.alias("questions"), "matched", raw.alias("raw_diff"), round_half_away(F.try_divide("gain", "weight"), digits).alias("adjusted_diff")
    ).orderBy("feature", "outcome")


def acceptance_change_drivers(features_by_year: DataFrame, digits: int = 4) -> DataFrame:
    """Each year's change of the outcome rates, split into changed mix and changed rates.

    Per dimension of the breakdowns, ``mix_effect`` is the change in the groups' shares at their
    mean rates and ``rate_effect`` the change in their rates at their mean shares; together they
    make ``total_change``.  A group that only one of the two years has keeps its rate.
    """
    counts = breakdown_counts(features_by_year, by=["yr"])
    outcomes = F.array(*[
        F.struct(F.lit(name).alias("outcome"), F.col(known).alias("n"), F.col(hits).alias("hits"))
        for name, known, hits in (("answer", "answer_known", "answered"), ("accepted", "accepted_known", "accepted"))
    ])
    groups = counts.select("dimension", "bucket", "yr", F.inline(outcomes)).where("n > 0")
    sizes = groups.groupBy("dimension", "outcome", "yr").agg(F.sum("n").alias("total"))
    years = F.array(F.struct(F.col("yr"), F.lit(True).alias("now")), F.struct((F.col("yr") + 1).alias("yr"), F.lit(False).alias("now")))
    sides = groups.join(sizes, ["dimension", "outcome", "yr"]).select("dimension", "outcome", "bucket", "n", "hits", "total", F.inline(years))

    def side(now: bool) -> list[Column]:
        end = "1" if now else "0"
        return [F.max(F.when(F.col("now") == now, F.col(c))).alias(c + end) for c in ("n", "hits", "total")]

    pairs = sides.groupBy("dimension", "outcome", "yr", "bucket").agg(*side(True), *side(False))
    share = lambda end: F.coalesce(F.col("n" + end) / F.col("total" + end), F.lit(0.0))
    rate = lambda end, other: F.coalesce(F.col("hits" + end) / F.col("n" + end), F.col("hits" + other) / F.col("n" + other))
    mix = (share("1") - share("0")) * (rate("1", "0") + rate("0", "1")) / 2
    rates = (rate("1", "0") - rate("0", "1")) * (share("1") + share("0")) / 2
    changes = pairs.groupBy("dimension", "outcome", "yr").agg(
        *[F.sum(c).alias(c) for c in ("hits1", "n1", "hits0", "n0")], F.sum(mix).alias("mix"), F.sum(rates).alias("rates")
    ).where("n1 > 0 and n0 > 0")
    total = round_ratio(*rate_difference(F.col("hits1"), F.col("n1"), F.col("hits0"), F.col("n0")), digits)
    return changes.select(
        "dimension", "outcome", "yr", total.alias("total_change"), round_half_away(F.col("mix"), digits).alias("mix_effect"), round_half_away(F.col("rates"), digits).alias("rate_effect")
    ).orderBy("dimension", "outcome", "yr")
