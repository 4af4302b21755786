"""Multi-touch attribution of leads and deals to marketing touchpoints.

A journey consists of a deal's touchpoints, or a person's touchpoints that have no deal. Each
milestone is the last touchpoint up to a cutoff, so both it and its position can be computed with
aggregates, without sorting the journey.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import date_of
from martwright.operators.joins import lookup
from martwright.session import materialize
from martwright.sources.raw import RawTables
from martwright.staging.crm import get_non_deleted_deals

# Each model's milestones and the minimum weight per milestone.
ATTRIBUTION_MODELS = {
    "first": (["first_touch"], 1.0),
    "u": (["first_touch", "lead_creation"], 0.4),
    "w": (["first_touch", "lead_creation", "deal_creation"], 0.3),
}
TOUCHPOINT_COLUMNS = (
    "touchpoint_id",
    "person_id",
    "opportunity_id",
    "campaign_id",
    "touched_at",
)


def _touchpoint_sort_key() -> Column:
    return F.struct("touched_at", "touchpoint_id")


def build_journeys(
    touchpoints: DataFrame, people: DataFrame, deal_versions: DataFrame
) -> DataFrame:
    """Return dated, non-deleted touchpoints with ``journey``, ``lead_since`` and deal columns."""
    journey_key = F.struct(
        "opportunity_id", F.when(F.isnull("opportunity_id"), F.col("person_id"))
    )
    valid_touchpoints = touchpoints.filter(
        ~F.col("is_deleted") & F.isnotnull("touched_at")
    )
    journeys = (
        valid_touchpoints.select(*TOUCHPOINT_COLUMNS)
        .distinct()
        .withColumn("journey", journey_key)
    )
    leads = (
        lookup(journeys, people.select("person_id", "created_at"), "person_id", "inner")
        .groupBy("journey")
        .agg(F.min("created_at").alias("lead_since"))
    )
    deals = get_non_deleted_deals(deal_versions).select(
        "opportunity_id", "created_date", "net_arr"
    )
    return lookup(lookup(journeys, leads, "journey"), deals, "opportunity_id")


def _find_milestones(touchpoints: DataFrame) -> DataFrame:
    """Return each journey's milestones as ``(place, touch)``, defaulting to the first touch."""
    cutoff_conditions = {
        "first_touch": F.lit(False),
        "lead_creation": F.col("touched_at") <= F.col("lead_since"),
        "deal_creation": date_of("touched_at") <= F.col("created_date"),
    }

    def build_milestone(condition: Column) -> Column:
        position = F.greatest(F.count_if(condition), F.lit(1))
        touchpoint = F.coalesce(
            F.max(F.when(condition, _touchpoint_sort_key())),
            F.min(_touchpoint_sort_key()),
        )
        return F.struct(position.alias("place"), touchpoint.alias("touch"))

    milestones = [
        build_milestone(condition).alias(name)
        for name, condition in cutoff_conditions.items()
    ]
    return touchpoints.groupBy("journey").agg(*milestones)


def _compute_attribution_weight(
    milestone_names: Sequence[str], milestone_weight: float
) -> Column:
    """Compute a touchpoint's attribution weight, giving each milestone ``milestone_weight``.

    The remainder is split evenly among the other touchpoints before the last milestone, or among
    the milestones if there are no such touchpoints.
    """
    milestones = F.array(*milestone_names)
    match_count = sum(
        (F.col(name)["touch"] == _touchpoint_sort_key()).cast("int")
        for name in milestone_names
    )
    last_milestone = F.array_max(milestones)
    other_count = last_milestone["place"] - F.size(
        F.array_distinct(milestones["place"])
    )
    return (
        F.when(other_count == 0, match_count / len(milestone_names))
        .when(match_count > 0, match_count * milestone_weight)
        .when(
            _touchpoint_sort_key() < last_milestone["touch"],
            round(1 - milestone_weight * len(milestone_names), 9) / other_count,
        )
        .otherwise(0.0)
    )


def attribute_touchpoints(touchpoints: DataFrame) -> DataFrame:
    """Compute each touchpoint's weight and attributed net ARR under every model.

    Weights sum to 1 per journey. Models that require a deal are null for person-level journeys.
    """
    is_deal = F.isnotnull("opportunity_id")
    weights = {
        f"{model}_weight": F.when(
            is_deal | ("deal_creation" not in milestones),
            _compute_attribution_weight(milestones, weight),
        )
        for model, (milestones, weight) in ATTRIBUTION_MODELS.items()
    }
    attributed_arr = [
        (F.col(f"{m}_weight") * F.col("net_arr")).alias(f"{m}_net_arr")
        for m in ATTRIBUTION_MODELS
    ]
    grain = F.when(is_deal, "deal").otherwise("person").alias("grain")
    weighted = lookup(
        touchpoints, _find_milestones(touchpoints), "journey"
    ).withColumns(weights)
    return weighted.select(
        "touchpoint_id",
        grain,
        "person_id",
        "opportunity_id",
        "campaign_id",
        *weights,
        *attributed_arr,
    )


def touchpoint_attribution_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply first-touch, U-shaped and W-shaped attribution to person and deal touchpoints."""
    raw = RawTables(spark, data_dir)
    journeys = build_journeys(
        raw["marketing_touchpoints"], raw["crm_people"], raw["opportunity_versions"]
    )
    return attribute_touchpoints(materialize(journeys))
