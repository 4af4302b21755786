"""Check that loads handle failures, reruns and schema drift without losing or duplicating rows."""

import csv
from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martwright.ingest.backfill import backfill, schema_has_changed
from martwright.ingest.builds import merge_builds
from martwright.ingest.clones import roll_up_clones
from martwright.ingest.cloud_billing import merge_exports
from martwright.ingest.crm_snapshots import snapshot_deals
from martwright.ingest.extract import parse_manifest, run_extract
from martwright.ingest.full_copies import get_latest_snapshot
from martwright.ingest.registry_logs import load_downloads
from martwright.ingest.scores import land_scores, load_scores
from martwright.ingest.sheets import load_sheet
from martwright.ingest.windows import (
    ExtractTimeBounds,
    catch_up,
    land_next_window,
    get_watermark,
)
from martwright.operators.history import Scd2Table
from martwright.quality.checks import DataTestFailure
from tests.tables import with_read_failure, create_df, raw, tuples

WATERMARK = datetime(2024, 1, 1)
EXTRACT_CLOCK = ExtractTimeBounds(
    run_time=WATERMARK + timedelta(hours=5),
    replica_time=WATERMARK + timedelta(hours=3),
    first_mark=WATERMARK,
    longest_window=timedelta(hours=2),
)
MANIFEST = parse_manifest('[builds]\nupdated_at = "updated_at"\n[plans]\nkey = "id"')


def create_updates_df(*minutes):
    rows = [(minute, WATERMARK + timedelta(minutes=minute)) for minute in minutes]
    return create_df("id bigint, updated_at timestamp_ntz", *rows)


def test_extract_windows_overlap_and_resume_after_failure(warehouse):
    source_df = create_updates_df(-31, -30, 60, 90, 91, 180, 181)
    landing = warehouse.table("builds")
    land_next_window(source_df, "updated_at", landing, EXTRACT_CLOCK)
    with pytest.raises(Exception, match="stopped"):
        catch_up(with_read_failure(source_df), "updated_at", landing, EXTRACT_CLOCK)
    assert get_watermark(landing) == WATERMARK
    for _ in range(2):
        catch_up(source_df, "updated_at", landing, EXTRACT_CLOCK)
    runs_df = (
        landing.read().groupBy("run_number").agg(F.sort_array(F.collect_list("id")))
    )
    assert tuples(runs_df) == [(0, [-31]), (1, [-30, 60, 90]), (2, [60, 90, 91, 180])]


def test_raises_when_replica_lags_behind_window_start(warehouse):
    landing = warehouse.table("builds").replace(
        create_updates_df(), {"mark": WATERMARK}
    )
    lagging_bounds = replace(EXTRACT_CLOCK, replica_time=WATERMARK - timedelta(hours=1))
    with pytest.raises(ValueError, match="before it begins"):
        catch_up(create_updates_df(0), "updated_at", landing, lagging_bounds)


def test_new_table_without_initial_watermark_loads_up_to_replica_time(warehouse):
    bounds = replace(EXTRACT_CLOCK, first_mark=None)
    source_df = create_updates_df(0, 170, 181)
    row_counts = run_extract(
        MANIFEST, "incremental", lambda name: source_df, warehouse, bounds
    )
    assert row_counts == {"builds": 2}


def test_backfill_resumes_and_replaces_target_only_when_complete(warehouse):
    source_df = create_df(
        "id bigint, added smallint", *[(2**53 + n**9, n) for n in range(30)]
    )
    target = warehouse.table("builds").replace(source_df.select("id"))
    assert not backfill(source_df, "id", target, WATERMARK, range_count=3, stop_after=1)
    assert (
        target.read().columns == ["id"] and 0 < target.successor().read().count() < 30
    )
    assert backfill(source_df, "id", target, WATERMARK, range_count=2)
    assert tuples(target.read(), "id", "added") == tuples(source_df)
    assert dict(target.read().dtypes)["added"] == "int"

    folders = target.current_folders()
    assert not schema_has_changed(source_df.select("added", "id"), target)
    assert (
        backfill(source_df, "id", target, WATERMARK)
        and target.current_folders() == folders
    )


def test_incremental_loads_are_skipped_while_backfill_is_pending(warehouse):
    def run_load(load_type, source_df, hours):
        bounds = ExtractTimeBounds(*[WATERMARK + timedelta(hours=hours)] * 2)
        return run_extract(
            MANIFEST, load_type, lambda name: source_df, warehouse, bounds, "builds"
        )

    def create_evolved_df(*minutes):
        return create_updates_df(*minutes).withColumn("added", F.lit(1))

    assert run_load("incremental", create_updates_df(0), 1) == {"builds": 1}
    assert run_load("incremental", create_evolved_df(0, 70), 2) == {"builds": 1}
    assert (
        run_load("trial", create_evolved_df(0, 70), 2)
        == run_load("backfill", create_evolved_df(0, 70), 2)
        == {"builds": 2}
    )
    assert run_load("incremental", create_evolved_df(0, 70, 170), 3) == {"builds": 3}


def test_full_copy_is_idempotent_and_latest_snapshot_excludes_deleted_ids(warehouse):
    for day, ids in [(1, (1, 2)), (2, (2,)), (2, (2,))]:
        bounds = ExtractTimeBounds(*[datetime(2024, 1, day)] * 2)
        source_df = create_updates_df(*ids)
        counts = run_extract(
            MANIFEST, "full_copy", {"plans": source_df}.get, warehouse, bounds
        )
    assert counts == {"plans": 3}
    assert tuples(get_latest_snapshot(warehouse.table("plans"), "id"), "id") == [(2,)]


def test_stale_build_version_does_not_overwrite_newer_version(warehouse):
    newer = {"id": 1, "updated_at": WATERMARK, "_uploaded_at": 1, "failure_reason": 1}
    stale = {"id": 1, "updated_at": WATERMARK - timedelta(days=1), "_uploaded_at": 2}
    builds = warehouse.table("builds", partition_by="id_range")
    merge_builds(raw("ci_builds", newer), builds)
    merge_builds(raw("ci_builds", newer, newer, stale), builds)
    assert tuples(builds.read(), "id", "failure_name") == [(1, "config_error")]


def test_invalid_crm_replica_leaves_history_unchanged(warehouse):
    history = Scd2Table(warehouse, "deals", "opportunity_id")
    first = {"opportunity_id": "d", "system_modstamp": WATERMARK}
    later = first | {"system_modstamp": WATERMARK + timedelta(hours=1)}
    for _ in range(2):
        snapshot_deals(raw("opportunity_versions", first, first), history, WATERMARK)
    conflicting_df = raw(
        "opportunity_versions", later, later | {"stage_name": "Closed Won"}
    )
    for invalid_df in (
        conflicting_df,
        raw("opportunity_versions", later).drop("net_arr"),
    ):
        with pytest.raises(DataTestFailure):
            snapshot_deals(invalid_df, history, WATERMARK + timedelta(days=1))
    assert tuples(history.read(), "valid_from", "valid_to") == [(WATERMARK, None)]


def test_log_reload_overwrites_only_requested_date_partition(warehouse, tmp_path):
    def write_log(day, size):
        # Synthetic log lines; the last two are malformed.
        lines = [
            f'{{"msg": "blob downloaded", "correlation_id": "r", "size_bytes": "{size}", '
            '"time": "2024-01-01T01:00:00+02:00"}',
            '{"msg": "access", "correlation_id": "r"}',
            '{"msg": "access", "correlation_id": "r"',
            '{"msg": "other"},{"msg": "access", "correlation_id": "r"}',
        ]
        (tmp_path / f"dt={day}").mkdir(exist_ok=True)
        (tmp_path / f"dt={day}" / "log.json").write_text("\n".join(lines))

    days = [date(2024, 1, 1), date(2024, 1, 2)]
    downloads = warehouse.table("downloads", "dt")
    for size, reload_dates in [(1, None), (2, days[1:])]:
        for day in days:
            write_log(day, size)
        result_df = load_downloads(str(tmp_path), downloads, reload_dates)
    utc_time = datetime(2023, 12, 31, 23)
    assert tuples(result_df, "size_bytes", "downloaded_at") == [
        (1, utc_time),
        (2, utc_time),
    ]


def test_restated_billing_line_replaces_previous_version_and_child_rows(warehouse):
    line = {
        "usage_start_time": WATERMARK,
        "gross_cost": Decimal(3),
        "credits": [("promotion", Decimal(-1))],
        "resource_labels": [("role", "web"), ("env", "prod")],
    }
    first, restated = (
        line | {"exported_at": WATERMARK + timedelta(days=n)} for n in (1, 2)
    )
    merge_exports(raw("cloud_billing", first), warehouse)
    lines_df = merge_exports(raw("cloud_billing", first, restated, restated), warehouse)
    assert tuples(lines_df, "occurrences", "total_cost") == [(2, Decimal(4))]
    for table_name, row_count in [("billing_credits", 1), ("billing_labels", 2)]:
        assert (
            warehouse.table(table_name).read().join(lines_df, "line_key").count()
            == row_count
        )


def test_sheet_load_preserves_values_and_skips_unchanged_file(warehouse, tmp_path):
    texts = [" padded ", 'a "quote", a \\', "two\nlines", "#first", "Größe 🚀", ""]
    sheet = tmp_path / "sheet.csv"
    table = warehouse.table("sheet")
    with sheet.open("w", encoding="utf-8", newline="") as file:
        lines = [
            ("Note/Text", "Row Id"),
            *[(text, row_id) for row_id, text in enumerate(texts)],
        ]
        csv.writer(file, lineterminator="\n").writerows(lines)
    load_args = (str(sheet), "`Note/Text` string, `Row Id` int", table)
    assert [load_sheet(*load_args), load_sheet(*load_args)] == [True, False]
    assert tuples(table.read(), "row_id", "note_text") == list(
        enumerate([*texts[:-1], None])
    )
    assert load_sheet(*load_args, append=True) and table.read().count() == 12
    with pytest.raises(Exception, match="sheet.csv"):
        load_sheet(str(sheet), "`Other` string, `Row Id` int", table)


def test_sheet_load_is_not_committed_on_row_count_mismatch(
    warehouse, tmp_path, monkeypatch
):
    sheet = tmp_path / "sheet.csv"
    table = warehouse.table("sheet")
    sheet.write_text("Id\n1\n2\n")
    original_write = table._write
    monkeypatch.setattr(
        table, "_write", lambda df, partition: original_write(df.limit(1), partition)
    )
    with pytest.raises(DataTestFailure, match="has 2 rows, but 1"):
        load_sheet(str(sheet), "Id int", table)
    assert not table.exists()


def test_score_load_computes_z_scores_and_movement_since_previous_date(warehouse):
    earlier = date(2024, 1, 1)
    latest = date(2024, 1, 8)
    scores_df = create_df(
        "entity_id bigint, score_date date, score double",
        *[(entity_id, earlier, 0.1 + 0.2) for entity_id in (1, 2, 4, 5)],
        *[(1, latest, 0.1 + 0.2), (2, latest, 0.5), (3, latest, 0.7)],
    )
    landing = warehouse.table("batches")
    for hour in (1, 2):
        land_scores(scores_df, "model", landing, WATERMARK + timedelta(hours=hour))
    movement = tuples(
        load_scores(landing.read(), warehouse), "entity_id", "movement", "z_score"
    )
    z_scores = [pytest.approx(z, abs=1e-9) for z in (-1, 0, 1)]
    assert movement == list(zip((1, 2, 3), ("same", "up", "new"), z_scores))
    counts = tuples(
        warehouse.table("score_dates").read(), "record_count", "has_dropped"
    )
    assert counts == [(3, True), (4, False)]


def test_rollup_loads_only_new_clones_and_evolves_column_types(warehouse, tmp_path):
    rollup = warehouse.table("rollup", "snapshot_date")
    folder = str(tmp_path)
    create_df("size string, gone int", ("7", 1)).write.parquet(f"{folder}/t_20240101")
    create_df("size string", ("0",)).write.parquet(f"{folder}/t_20231201")
    create_df("size string", ("0",)).write.parquet(f"{folder}/other_20240101")
    assert roll_up_clones(folder, "t", rollup, since=date(2024, 1, 1)) == [
        date(2024, 1, 1)
    ]
    create_df("size int", (8,)).write.parquet(f"{folder}/t_20240201")
    assert roll_up_clones(folder, "t", rollup, since=date(2024, 1, 1)) == [
        date(2024, 2, 1)
    ]
    assert roll_up_clones(folder, "t", rollup, since=date(2024, 1, 1)) == []
    assert tuples(rollup.read(), "size", "gone") == [(7, 1), (8, None)]
