"""Jobs over the per-question feature table: correlations, breakdowns and their reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens import schemas
from forumlens.operators import breakdowns, correlations, effects, features, model, summaries, terms
from forumlens.plans.common import Tables, publish_report, store_table

YEARS = 10


def _features(t: Tables) -> DataFrame:
    return features.question_features(t.questions, t.users, t.max_year)


def run_question_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features(Tables(spark, tables_dir))


def run_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.feature_matrix(_features(Tables(spark, tables_dir)))


def run_correlations_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    matrix = features.feature_matrix(_features(Tables(spark, tables_dir)))
    return correlations.correlations_wide(matrix)


def run_feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The correlation report: computed, written as CSV, and returned as read back."""
    t = Tables(spark, tables_dir)
    report = correlations.feature_correlations(_features(t))
    return publish_report(
        t,
        "feature_correlations",
        report,
        schemas.FEATURE_CORRELATIONS,
        correlations.report_order(),
    )


def run_feature_breakdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The breakdown report: computed, written as CSV, and returned as read back."""
    t = Tables(spark, tables_dir)
    report = breakdowns.feature_breakdowns(_features(t))
    return publish_report(
        t, "feature_breakdowns", report, schemas.FEATURE_BREAKDOWNS, ["dimension", "bucket"]
    )


def _breakdown(dimension: str):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return breakdowns.breakdown(_features(Tables(spark, tables_dir)), dimension)

    run.__name__ = f"run_breakdown_{dimension}"
    run.__doc__ = f"Count and outcome rates per bucket of {dimension}."
    return run


run_breakdown_has_code = _breakdown("has_code")
run_breakdown_num_tags = _breakdown("num_tags")
run_breakdown_title_words = _breakdown("title_words")
run_breakdown_owner_reputation = _breakdown("owner_reputation")
run_breakdown_hour_utc = _breakdown("hour_utc")
run_breakdown_score = _breakdown("score")
run_breakdown_comment_count = _breakdown("comment_count")


def run_breakdown_code_by_reputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.breakdown_code_by_reputation(_features(Tables(spark, tables_dir)))


def run_baseline_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.baseline_rates(_features(Tables(spark, tables_dir)))


def run_top_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = correlations.feature_correlations(_features(Tables(spark, tables_dir)))
    return summaries.top_correlations(report, k=4)


def run_bucket_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    rates = summaries.unrounded_breakdowns(_features(Tables(spark, tables_dir)), ["has_code"])
    return summaries.bucket_lift(rates, "has_code", "false")


def run_best_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    rates = summaries.unrounded_breakdowns(_features(Tables(spark, tables_dir)))
    return summaries.best_buckets(rates, "accepted_rate")


def run_correlation_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlations.correlation_significance(_features(Tables(spark, tables_dir)))


def run_feature_correlations_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    by_year = features.features_by_year(t.questions, t.users, YEARS, t.max_year)
    return correlations.feature_correlations_by_year(by_year)


def run_feature_breakdowns_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven-dimension breakdown for each year of the trailing ten years."""
    t = Tables(spark, tables_dir)
    by_year = features.features_by_year(t.questions, t.users, YEARS, t.max_year)
    return breakdowns.feature_breakdowns_by_year(by_year)


def run_materialize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the latest-year feature table as Parquet (replacing any earlier run)."""
    t = Tables(spark, tables_dir)
    return store_table(_features(t), t.path("question_features"), schemas.QUESTION_FEATURES)


def run_feature_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feature reports, stacked, from one stored feature table: ``body`` is read once.

    Each report is also written as its own CSV.
    """
    t = Tables(spark, tables_dir)
    stored = run_materialize_features(spark, tables_dir)
    related = publish_report(
        t, "stored_feature_correlations", correlations.feature_correlations(stored), schemas.FEATURE_CORRELATIONS, correlations.report_order()
    )
    rates = publish_report(
        t, "stored_feature_breakdowns", breakdowns.feature_breakdowns(stored), schemas.FEATURE_BREAKDOWNS, ["dimension", "bucket"]
    )
    nothing = lambda kind: F.lit(None).cast(kind)
    first = related.select(
        F.lit("correlations").alias("report"), F.col("feature").alias("item"), nothing("string").alias("bucket"), nothing("long").alias("n"),
        F.col("corr_with_answer").alias("answer_value"), F.col("corr_with_accepted").alias("accepted_value"),
    )
    return first.unionAll(rates.select(F.lit("breakdowns"), "dimension", "bucket", "n", "answer_rate", "accepted_rate"))


def run_report_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The breakdown report written as CSV and read back with its declared schema."""
    return run_feature_breakdowns(spark, tables_dir)


def run_accept_model_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.fit_accept_model(run_materialize_features(spark, tables_dir)).coefficients(spark)


def run_accept_probability_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = run_materialize_features(spark, tables_dir)
    return model.accept_probability_scores(stored, model.fit_accept_model(stored))


def run_accept_model_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The acceptance model of each year of the trailing ten, tried on the next year."""
    t = Tables(spark, tables_dir)
    stored = store_table(features.features_by_year(t.questions, t.users, YEARS, t.max_year), t.path("features_by_year"))
    years = [] if t.max_year is None else list(range(t.max_year - YEARS + 2, t.max_year + 1))
    return model.backtest_accept_model(stored, years)


def run_adjusted_feature_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return effects.adjusted_feature_effects(effects.features_with_main_tag(t.questions, t.users, t.max_year))


def run_acceptance_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return effects.acceptance_change_drivers(features.features_by_year(t.questions, t.users, YEARS, t.max_year))


def run_title_term_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return terms.title_term_effects(t.questions, 200, 0.05, t.max_year)
