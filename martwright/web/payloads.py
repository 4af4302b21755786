"""Extraction of experiment contexts and self-describing payloads from event JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.payloads import is_malformed_json, parse_payload, extract_text
from martwright.operators.dedupe import drop_rows_with_duplicate_keys
from martwright.sources.raw import RawTables
from martwright.staging import tracker

# Output column -> (event name, payload field, data type).
PAYLOAD_COLUMNS = {
    "lc_target_url": ("link_click", "targetUrl", "string"),
    "lc_element_id": ("link_click", "elementId", "string"),
    "cf_form_id": ("change_form", "formId", "string"),
    "sf_form_id": ("submit_form", "formId", "string"),
    "ff_form_id": ("focus_form", "formId", "string"),
    "tt_variable": ("track_timing", "variable", "string"),
    "tt_timing": ("track_timing", "timing", "bigint"),
}
# These events contain user input, which must not reach the warehouse.
MASKED_EVENTS = ("change_form", "submit_form", "focus_form")


def extract_experiments(events: DataFrame) -> DataFrame:
    """Return the distinct experiments, keys and variants for each tracked event.

    An experiment context must contain either the literal "experiment" or a JSON escape sequence,
    so a regex prefilter avoids parsing most rows.
    """
    is_tracked = F.col("app_id").isNotNull() & (
        tracker.is_browser_event() | tracker.is_server_event()
    )
    may_have_experiment = F.col("contexts").rlike(r"(?i)experiment|\\")
    contexts = tracker.parse_contexts(
        "experiment: string, key: string, variant: string, migration_keys: array<string>"
    )
    return (
        events.filter(is_tracked & may_have_experiment)
        .select("event_id", F.inline(contexts))
        .filter(F.lower("schema").startswith(tracker.EXPERIMENT_CONTEXT_PREFIX))
        .select(
            "event_id",
            F.col("data.experiment").alias("experiment_name"),
            F.col("data.key").alias("context_key"),
            F.col("data.variant").alias("experiment_variant"),
            F.array_join("data.migration_keys", ", ").alias("migration_keys"),
        )
        .distinct()
    )


def unpack_payloads(events: DataFrame) -> DataFrame:
    """Extract the applicable ``PAYLOAD_COLUMNS`` from unstructured events that have a unique id."""
    event_name = F.col("event_name")
    fields = [
        F.when(event_name == event, extract_text("document", f"$.data.data.{field}"))
        .try_cast(dtype)
        .alias(output_col)
        for output_col, (event, field, dtype) in PAYLOAD_COLUMNS.items()
    ]
    unpacked = (
        events.filter(F.col("event_type") == "unstruct")
        .withColumn("document", parse_payload("unstruct_event"))
        .select(
            "event_id",
            event_name,
            *fields,
            F.when(event_name.isin(*MASKED_EVENTS), "masked").alias("form_value"),
            is_malformed_json("unstruct_event", "document").alias("is_bad"),
        )
    )
    return drop_rows_with_duplicate_keys(unpacked, ["event_id"], among=events)


def experiment_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the experiments and variants associated with each event."""
    return extract_experiments(RawTables(spark, data_dir)["web_events"])


def unstructured_event_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack self-describing payloads into prefixed columns, masking user input."""
    return unpack_payloads(RawTables(spark, data_dir)["web_events"])
