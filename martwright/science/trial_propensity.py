"""Trial-to-paid conversion propensity, scored two weeks into each trial."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.dates import date_of
from martwright.functions.numbers import sum_if
from martwright.science.scoring import Propensity
from martwright.session import materialize
from martwright.sources.raw import RawTables
from martwright.sources.tables import Warehouse
from martwright.staging.application import PAID_PLANS, TRIAL_PLAN, snapshot_date

CONVERSION_WINDOW_DAYS = 60
OBSERVATION_WINDOW_DAYS = 14


def get_first_trials(snapshots: DataFrame) -> DataFrame:
    """Return each namespace's first ``trial_start``, with prior-payment and conversion flags."""
    day, start = F.col("day"), F.col("trial_start")
    first_trial_day = F.min(F.when(F.col("on_trial"), day)).over(
        Window.partitionBy("namespace_id")
    )
    in_conversion_window = (day > start) & (
        day <= F.date_add(start, CONVERSION_WINDOW_DAYS)
    )
    return (
        snapshots.filter(F.col("plan_name").isin(TRIAL_PLAN, *PAID_PLANS))
        .groupBy(F.col("id").alias("namespace_id"), snapshot_date().alias("day"))
        .agg(
            F.bool_or(F.col("plan_name") == TRIAL_PLAN).alias("on_trial"),
            F.bool_or(F.col("plan_name") != TRIAL_PLAN).alias("is_paid"),
        )
        .withColumn("trial_start", first_trial_day)
        .filter(start.isNotNull())
        .groupBy("namespace_id", start)
        .agg(
            F.bool_or(F.col("is_paid") & (day < start)).alias("paid_before"),
            F.bool_or(F.col("is_paid") & in_conversion_window).alias("is_converted"),
        )
    )


def _activity_features() -> dict[str, Column]:
    """Return feature expressions that aggregate a trial's daily activity."""
    is_build = F.col("is_build")
    in_trial = F.col("day") >= F.col("trial_start")
    return {
        "log_builds": F.log1p(sum_if(is_build, "count")),
        "log_trial_builds": F.log1p(sum_if(is_build & in_trial, "count")),
        "log_notes": F.log1p(sum_if(~is_build, "count")),
        "log_trial_notes": F.log1p(sum_if(~is_build & in_trial, "count")),
        "log_build_days": F.log1p(F.count_if(is_build)),
        "log_note_days": F.log1p(F.count_if(~is_build)),
    }


def build_trial_examples(
    snapshots: DataFrame, builds: DataFrame, notes: DataFrame
) -> DataFrame:
    """Build one labelled example per first trial, from builds and notes before its third week."""
    event_cols = ["id", "namespace_id", date_of("created_at").alias("day")]
    daily_activity = (
        builds.select(*event_cols, F.lit(True).alias("is_build"))
        .union(notes.select(*event_cols, F.lit(False)))
        .groupBy(F.col("namespace_id").alias("active_in"), "day", "is_build")
        .agg(F.count_distinct("id").alias("count"))
    )
    trials = get_first_trials(snapshots)
    is_before_cutoff = F.col("day") < F.date_add("trial_start", OBSERVATION_WINDOW_DAYS)
    return (
        trials.join(
            daily_activity,
            (F.col("active_in") == F.col("namespace_id")) & is_before_cutoff,
            "left",
        )
        .groupBy(trials.columns)
        .agg(*[value.alias(name) for name, value in _activity_features().items()])
    )


def trial_purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    first_start: date = date(2023, 9, 1),
    last_start: date = date(2023, 11, 30),
) -> DataFrame:
    """Score trials that started in a date range, using a model trained on all earlier trials."""
    raw = RawTables(spark, data_dir)
    tables = Warehouse(spark, warehouse)
    examples = materialize(
        build_trial_examples(
            raw["namespace_copies"], raw["ci_builds"], raw["issue_notes"]
        )
    )
    features = [*_activity_features(), "paid_before"]
    model = Propensity("trial_purchase", "namespace_id", features, "is_converted")
    start = F.col("trial_start")
    training_set = examples.filter(start < first_start)
    path = model.with_stable_features(training_set, "trial_start").train(
        training_set, tables
    )
    candidates = examples.filter(start.between(first_start, last_start))
    scores = model.score(candidates, path, last_start, tables)
    return scores.select("namespace_id", start, "score", "decile", "is_converted")
