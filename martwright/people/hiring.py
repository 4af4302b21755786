"""Hiring funnel stages and recruiter scorecards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.dates import count_unit_boundaries
from martwright.operators.joins import lookup
from martwright.operators.ordered import compute_exact_percentiles
from martwright.session import materialize

PEER_GROUP_KEY = ["report_month", "metric_name"]
CUTOFF_PERCENTILE = 10
BASELINE_PERCENTILES = (25, 50, 75, 80, 90, 100)


def build_funnel_stages(stage_events: DataFrame, hired_stage: str) -> DataFrame:
    """Return each application's stages, numbered by first entry, with duration and next stage.

    ``stage_events`` has ``application_id``, ``stage_name`` and ``entered_at``. Events are first
    deduplicated per application and stage, so a window never holds more rows than there are stages.
    """
    application_window = Window.partitionBy("application_id")
    ordered_window = application_window.orderBy("entered_at", "stage_name")
    exited_at = F.lead("entered_at").over(ordered_window)
    started_at = F.min("entered_at").over(application_window)
    return (
        stage_events.groupBy("application_id", "stage_name")
        .agg(F.min("entered_at").alias("entered_at"))
        .withColumns(
            {
                "stage_number": F.row_number().over(ordered_window),
                "next_stage": F.lead("stage_name").over(ordered_window),
                "days_in_stage": count_unit_boundaries("day", "entered_at", exited_at),
                "days_since_start": count_unit_boundaries(
                    "day", started_at, "entered_at"
                ),
                "stages_hit": F.count("*").over(application_window),
                "is_hired": F.bool_or(F.col("stage_name") == hired_stage).over(
                    application_window
                ),
            }
        )
    )


def build_scorecard(metrics: DataFrame) -> DataFrame:
    """Join each ``metric_value`` to the team's percentiles for that month and metric.

    The bottom decile, often people who were away that month, is excluded from the percentiles.
    """
    non_null_metrics = materialize(metrics.filter(F.col("metric_value").isNotNull()))
    cutoffs = compute_exact_percentiles(
        non_null_metrics, PEER_GROUP_KEY, "metric_value", [CUTOFF_PERCENTILE]
    )
    is_above_cutoff = F.col("metric_value") > F.col(f"p{CUTOFF_PERCENTILE}")
    baseline = lookup(
        non_null_metrics,
        materialize(cutoffs),
        PEER_GROUP_KEY,
        "left_semi",
        is_above_cutoff,
    )
    percentiles = compute_exact_percentiles(
        baseline, PEER_GROUP_KEY, "metric_value", BASELINE_PERCENTILES
    )
    return lookup(non_null_metrics, percentiles.drop("value_count"), PEER_GROUP_KEY)
