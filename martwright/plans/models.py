"""Build models as tables in dependency order and record the result of each.

A model is a function from DataFrames to a DataFrame. When one fails, only its downstream models
are skipped, so a single failure doesn't block the day's other reports.
"""

import logging
import time
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from graphlib import TopologicalSorter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import utc_now
from martwright.operators.dedupe import latest_per_key
from martwright.operators.dimensions import with_audit_columns
from martwright.quality.checks import DataTestFailure, profile_key
from martwright.session import (
    summarize_error,
    materialize,
    run_concurrently,
    create_local_df,
)
from martwright.sources.raw import RawTables
from martwright.sources.tables import Warehouse

RESULTS_TABLE = "run_results"
RESULTS_SCHEMA = """
    run_at timestamp_ntz, model_name string, status string, row_count bigint, failing_rows bigint,
    run_seconds double, message string"""

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Model:
    """Definition of a warehouse table.

    ``build`` receives its ``inputs`` (other models or raw tables) in order. ``key`` is the grain,
    tested after every build. Setting ``newest_by`` makes the model incremental: it reads only the
    rows of its first input uploaded since the last build, and keeps the latest row per key, ordered
    by those columns. ``protected`` guards an expensive model against an accidental full refresh.
    ``preclustered`` means the rows are already clustered by the partition column.
    """

    name: str
    inputs: Sequence[str]
    build: Callable[..., DataFrame]
    key: Sequence[str]
    tags: Collection[str] = ()
    newest_by: Sequence[str] = ()
    partition_by: str | None = None
    protected: bool = False
    preclustered: bool = False


class ModelResult(NamedTuple):
    """Result of a model build: 'success', 'error', or 'skipped' after an upstream error."""

    model_name: str
    status: str
    row_count: int | None = None
    failing_rows: int | None = None
    run_seconds: float = 0.0
    message: str | None = None


def select_models(models: Sequence[Model], selectors: Sequence[str]) -> list[Model]:
    """Return the models matching any selector, or all models if no selectors are given.

    A selector is a model name or ``tag:TAG``. A leading ``+`` adds all upstream models, and a
    trailing ``+`` adds all downstream models.
    """
    parents = {model.name: set(model.inputs) for model in models}
    children = {
        name: {child for child in parents if name in parents[child]} for name in parents
    }
    selected = set()
    for selector in selectors:
        target = selector.strip("+")
        names = {
            m.name
            for m in models
            if target in (m.name, *(f"tag:{tag}" for tag in m.tags))
        }
        if not names:
            raise ValueError(f"No model matches {selector}.")
        selected |= _expand_selection(
            names, parents if selector.startswith("+") else {}
        )
        selected |= _expand_selection(names, children if selector.endswith("+") else {})
    return [model for model in models if not selectors or model.name in selected]


def _expand_selection(names: set[str], graph: Mapping[str, set[str]]) -> set[str]:
    expanded = names.union(*(graph.get(name, ()) for name in names))
    return names if expanded == names else _expand_selection(expanded, graph)


def get_failing_models(warehouse: Warehouse) -> DataFrame:
    """Return the latest result of each model if it is an error, a skip or a failed key test."""
    latest = latest_per_key(
        warehouse.table(RESULTS_TABLE).read(), ["model_name"], ["run_at"]
    )
    return latest.filter((F.col("status") != "success") | (F.col("failing_rows") > 0))


def require_successful_run(results: DataFrame) -> DataFrame:
    """Raise ``DataTestFailure`` unless every model in the run was built and passed its key test."""
    if failures := results.filter("status <> 'success' OR failing_rows > 0").collect():
        raise DataTestFailure(
            f"Failing models: {', '.join(row.model_name for row in failures)}."
        )
    return results


@dataclass(frozen=True)
class ModelRun:
    """A single run of ``models``. ``full_refresh`` affects protected models only if ``forced``."""

    models: Sequence[Model]
    raw: RawTables
    warehouse: Warehouse
    full_refresh: bool = False
    forced: bool = False
    run_at: datetime = field(default_factory=utc_now)

    def build(self, selectors: Sequence[str] = (), resume: bool = False) -> DataFrame:
        """Build the selected models, append their results to the results table and return them.

        ``resume`` limits the selection to models that failed last time and their downstream models.
        """
        selected = {
            model.name: model for model in select_models(self.models, selectors)
        }
        if resume and self.warehouse.table(RESULTS_TABLE).exists():
            failed = get_failing_models(self.warehouse).select("model_name").collect()
            retry_selectors = [f"{name}+" for (name,) in failed if name in selected]
            affected = (
                select_models(self.models, retry_selectors) if retry_selectors else []
            )
            selected = {
                model.name: model for model in affected if model.name in selected
            }
        results = self._build_in_order(selected)
        rows = [(self.run_at, *result) for result in results]
        results_df = create_local_df(self.warehouse.spark, rows, RESULTS_SCHEMA)
        self.warehouse.table(RESULTS_TABLE).append(results_df)
        return results_df

    def _build_in_order(self, selected: Mapping[str, Model]) -> list[ModelResult]:
        """Build models in topological order, running each ready batch as concurrent Spark jobs."""
        sorter = TopologicalSorter(
            {n: set(m.inputs) & set(selected) for n, m in selected.items()}
        )
        sorter.prepare()
        results: dict[str, ModelResult] = {}

        def build_or_skip(name: str) -> ModelResult:
            upstream = [
                results[parent]
                for parent in selected[name].inputs
                if parent in selected
            ]
            if any(result.status != "success" for result in upstream):
                return ModelResult(name, "skipped")
            return self._attempt(selected[name])

        while sorter.is_active():
            batch = sorter.get_ready()
            results |= zip(
                batch, run_concurrently(self.warehouse.spark, build_or_skip, batch)
            )
            sorter.done(*batch)
        return list(results.values())

    def _attempt(self, model: Model) -> ModelResult:
        started = time.monotonic()
        try:
            counts = profile_key(self._write(model), model.key)
        except Exception as error:
            message = summarize_error(error)
            log.error("Model %s failed: %s", model.name, message)
            return ModelResult(
                model.name, "error", None, None, time.monotonic() - started, message
            )
        return ModelResult(model.name, "success", *counts, time.monotonic() - started)

    def _write(self, model: Model) -> DataFrame:
        model_names = {m.name for m in self.models}
        inputs = [
            self.warehouse.table(name).read() if name in model_names else self.raw[name]
            for name in model.inputs
        ]
        table = self.warehouse.table(model.name, model.partition_by)
        is_full_refresh = self.full_refresh and (self.forced or not model.protected)
        if is_full_refresh or not model.newest_by or not table.exists():
            df = with_audit_columns(model.build(*inputs), model.name, self.run_at)
            target = table.preclustered() if model.preclustered else table
            return target.replace(df, {"created_at": self.run_at}).read()

        if (watermark := table.greatest("_uploaded_at")) is not None:
            inputs[0] = inputs[0].filter(F.col("_uploaded_at") >= watermark)
        created_at = datetime.fromisoformat(table.progress()["created_at"])
        df = with_audit_columns(
            model.build(*inputs), model.name, self.run_at, created_at
        )
        deduplicate = partial(latest_per_key, keys=model.key, order=model.newest_by)
        return table.upsert(materialize(df), model.key, combine=deduplicate).read()
