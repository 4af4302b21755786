"""Time-windowed CSV exports of models for external systems, with deterministic file names."""

import re
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import timestamp_literal
from martwright.sources.csv_files import write_csv
from martwright.sources.files import HadoopFileSystem


def export_window(
    df: DataFrame,
    time_column: str | None,
    window: tuple[datetime, datetime],
    output_dir: str,
    single_file: bool = False,
) -> list[str]:
    """Export the rows within an inclusive time window, or all rows if ``time_column`` is None.

    Files are named after the window end, e.g. ``2024_02_01__000000.csv``, plus a part number unless
    ``single_file`` is set. A rerun overwrites them and truncates stale files to their header row.
    Use ``single_file`` only for consumers that require it, since one task has to write all rows.
    """
    if time_column:
        df = df.filter(F.col(time_column).between(*map(timestamp_literal, window)))
    stem = f"{window[1]:%Y_%m_%d__%H%M%S}"
    fs = HadoopFileSystem(df.sparkSession, output_dir)
    existing_names = {
        name
        for name in fs.names(output_dir)
        if re.fullmatch(rf"{stem}(_\d+)?\.csv", name)
    }
    with fs.staging_folder(output_dir) as staging_dir:
        write_csv(df.repartition(1) if single_file else df, f"{staging_dir}/parts")
        part_files = fs.names(f"{staging_dir}/parts")
        numbered_names = [f"{stem}_{index:05d}.csv" for index in range(len(part_files))]
        output_names = [f"{stem}.csv"] if single_file else numbered_names
        for part_file, name in zip(part_files, output_names, strict=True):
            fs.put_in_place(f"{staging_dir}/parts/{part_file}", f"{output_dir}/{name}")
    for name in existing_names - set(output_names):
        fs.write_text(f"{output_dir}/{name}", ",".join(df.columns) + "\n")
    return [f"{output_dir}/{name}" for name in output_names]
