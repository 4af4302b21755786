"""Ingest model scores, which scoring jobs deliver as JSON arrays."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.dates import timestamp_literal
from martwright.functions.numbers import safe_divide
from martwright.functions.rules import first_match, is_true
from martwright.operators.dedupe import latest_per_key
from martwright.operators.joins import lookup
from martwright.sources.tables import Table, Warehouse

SCORE_FIELDS = ("entity_id", "score_date", "score")
BATCH_SCHEMA = "array<struct<entity_id: bigint, score_date: date, score: double>>"
SCORES_PER_BATCH = 5000

log = logging.getLogger(__name__)


def land_scores(
    scores: DataFrame, model_name: str, landing: Table, uploaded_at: datetime
) -> None:
    """Append scores (one per entity and date) as size-bounded JSON arrays, batched by date."""
    max_daily_count = (
        scores.groupBy("score_date").count().agg(F.max("count")).first()[0] or 0
    )
    batch_id = F.pmod(
        F.hash("entity_id"), F.lit(max_daily_count // SCORES_PER_BATCH + 1)
    )
    batches = scores.groupBy("score_date", batch_id).agg(
        F.to_json(F.collect_list(F.struct(*SCORE_FIELDS))).alias("json_text")
    )
    landing.append(
        batches.select(
            F.lit(model_name).alias("model_name"),
            "json_text",
            timestamp_literal(uploaded_at).alias("uploaded_at"),
        )
    )


def parse_scores(batches: DataFrame) -> DataFrame:
    """Parse JSON batches, keeping the latest uploaded score per model, entity and date."""
    records = F.from_json("json_text", BATCH_SCHEMA, {"mode": "FAILFAST"})
    scores = batches.select("model_name", "uploaded_at", F.inline(records))
    return latest_per_key(
        scores, ["model_name", "entity_id", "score_date"], ["uploaded_at"]
    )


def score_dates(scores: DataFrame) -> DataFrame:
    """Compute count, mean and standard deviation per model and date, and flag drops in count."""
    model_window = Window.partitionBy("model_name").orderBy("score_date")
    previous_count = F.lag("record_count").over(model_window)
    return (
        scores.groupBy("model_name", "score_date")
        .agg(
            F.count("*").alias("record_count"),
            F.avg("score").alias("mean_score"),
            F.stddev_samp("score").alias("score_deviation"),
        )
        .withColumns(
            {
                "previous_date": F.lag("score_date").over(model_window),
                "previous_count": previous_count,
                "has_dropped": is_true(F.col("record_count") < previous_count),
            }
        )
    )


def compute_score_changes(scores: DataFrame, daily_stats: DataFrame) -> DataFrame:
    """Compute z-scores for each model's latest date, and the movement since its previous date."""
    latest_stats = latest_per_key(daily_stats, ["model_name"], ["score_date"])
    current_scores = lookup(scores, latest_stats, ["model_name", "score_date"], "inner")
    score_history = scores.select(
        "model_name",
        "entity_id",
        F.col("score_date").alias("past_score_date"),
        F.col("score").alias("past_score"),
    )
    past_dates = latest_stats.select(
        "model_name", F.col("previous_date").alias("past_score_date")
    )
    past_scores = lookup(score_history, past_dates, past_dates.columns, "left_semi")
    score = F.col("score")
    previous = F.col("past_score")
    movement = first_match(
        [
            (score > previous, "up"),
            (score < previous, "down"),
            (score == previous, "same"),
        ],
        "new",
    )
    return current_scores.join(past_scores, ["model_name", "entity_id"], "left").select(
        "model_name",
        *SCORE_FIELDS,
        safe_divide(score - F.col("mean_score"), "score_deviation").alias("z_score"),
        "past_score_date",
        "past_score",
        movement.alias("movement"),
    )


def load_scores(batches: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the parsed scores and their daily statistics, and return the latest score changes."""
    scores = warehouse.table("scores").replace(parse_scores(batches)).read()
    daily_stats = warehouse.table("score_dates").replace(score_dates(scores)).read()
    if drops := daily_stats.filter("has_dropped").count():
        log.info(
            "%d score dates have fewer records than the date before; see score_dates.",
            drops,
        )
    return compute_score_changes(scores, daily_stats)
