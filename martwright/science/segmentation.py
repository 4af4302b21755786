"""K-means segmentation of namespaces by usage."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.numbers import zero_if_null
from martwright.functions.rules import decode
from martwright.science.scoring import new_model_path
from martwright.session import materialize, create_local_df
from martwright.sources.raw import RawTables
from martwright.sources.tables import Warehouse
from martwright.staging.application import newest_copy

USAGE_COLUMNS = ("build_count", "build_users", "note_count")
SEGMENT_COUNT = 5
# K-means can converge to a poor local optimum; restart while unexplained variance exceeds this.
MAX_RESIDUAL_SHARE = 0.2
MAX_INITIALIZATIONS = 12
# K-means needs at least two points. Pad as needed with a zero-usage point and a distant outlier.
PADDING_COORDINATES = (0.0, -1000.0)

log = logging.getLogger(__name__)


def aggregate_namespace_usage(
    namespaces: DataFrame, builds: DataFrame, notes: DataFrame
) -> DataFrame:
    """Count distinct builds, build users and notes per namespace."""
    build_cols = [
        F.col("id").alias("build_count"),
        F.col("user_id").alias("build_users"),
    ]
    counts = (
        builds.unpivot("namespace_id", build_cols, "measure", "counted")
        .union(notes.select("namespace_id", F.lit("note_count"), "id"))
        .dropna()
        .distinct()
        .groupBy("namespace_id")
        .agg(
            *[
                F.count_if(F.col("measure") == name).alias(name)
                for name in USAGE_COLUMNS
            ]
        )
    )
    namespace_ids = namespaces.select(F.col("id").alias("namespace_id"))
    return namespace_ids.join(counts, "namespace_id", "left").fillna(0)


def _log_scaled_features() -> list[Column]:
    """Log-transform the usage columns, since usage spans orders of magnitude."""
    return [F.log1p(name) for name in USAGE_COLUMNS]


def _with_feature_vector(usage: DataFrame) -> DataFrame:
    return usage.withColumn(
        "features", array_to_vector(F.array(*_log_scaled_features()))
    )


def _weighted_mean(value: Column) -> Column:
    """Return an aggregate expression for the mean, weighted by each point's namespace count."""
    return F.sum(value * F.col("count")) / F.sum("count")


def fit_segments(points: DataFrame) -> tuple[KMeansModel, float]:
    """Fit k-means and return the best model with its fraction of unexplained variance.

    ``points`` holds distinct usage vectors weighted by ``count``. Most namespaces share a few low
    usage values, so there are far fewer points than namespaces. For empty input, the model has one
    segment of idle namespaces.
    """
    variance = sum(
        _weighted_mean(x * x) - _weighted_mean(x) * _weighted_mean(x)
        for x in _log_scaled_features()
    )
    num_points, total_sum_squares = points.agg(
        F.count("*"), zero_if_null(variance * F.sum("count"))
    ).first()
    if num_points < 2:
        padding_rows = [
            ([coord] * len(USAGE_COLUMNS), 1)
            for coord in PADDING_COORDINATES[num_points:]
        ]
        padding = create_local_df(
            points.sparkSession, padding_rows, "features array<double>, count bigint"
        )
        padding = padding.withColumn("features", array_to_vector(F.col("features")))
        points = points.select("features", "count").union(padding)
    target_k = min(num_points, SEGMENT_COUNT)
    init_mode = "k-means||" if num_points > SEGMENT_COUNT else "random"
    runs = []
    for seed in range(MAX_INITIALIZATIONS):
        model = KMeans(
            k=max(target_k, 2), weightCol="count", initMode=init_mode, seed=seed
        ).fit(points)
        missing_clusters = max(
            target_k - sum(size > 0 for size in model.summary.clusterSizes), 0
        )
        residual_share = (
            model.summary.trainingCost / total_sum_squares if num_points > 1 else 0.0
        )
        runs.append((missing_clusters, residual_share, seed, model))
        if not missing_clusters and residual_share <= MAX_RESIDUAL_SHARE:
            break
    _, residual_share, _, model = min(runs)
    return model, residual_share


def segment_namespaces(usage: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``segment_number`` (1 is lowest usage), and save the model and its cluster profile.

    The profile records ``residual_share``. If no initialization brings it within the threshold,
    the best model is used, ``is_within_bound`` is false, and a warning is logged.
    """
    usage = materialize(usage)
    points = materialize(_with_feature_vector(usage.groupBy(*USAGE_COLUMNS).count()))
    model, residual_share = fit_segments(points)
    is_within_bound = residual_share <= MAX_RESIDUAL_SHARE
    if not is_within_bound:
        log.warning(
            "The segments leave %.0f%% of usage unexplained.", 100 * residual_share
        )
    path = new_model_path(warehouse, "namespace_segments")
    model.save(path)
    profile = materialize(
        model.transform(points)
        .groupBy(F.col("prediction").alias("cluster"))
        .agg(
            F.sum("count").alias("namespace_count"),
            _weighted_mean(sum(_log_scaled_features())).alias("usage_level"),
            *[
                _weighted_mean(F.col(name)).alias(f"mean_{name}")
                for name in USAGE_COLUMNS
            ],
        )
    )
    sorted_clusters = sorted(profile.select("usage_level", "cluster").collect())
    cluster_to_segment = {
        cluster: rank for rank, (_, cluster) in enumerate(sorted_clusters, start=1)
    }
    metadata_cols = {
        "segment_number": decode("cluster", cluster_to_segment, 1),
        "model": F.lit(path),
        "residual_share": F.lit(residual_share),
        "is_within_bound": F.lit(is_within_bound),
    }
    warehouse.table("namespace_segments").replace(profile.withColumns(metadata_cols))
    segment = decode("prediction", cluster_to_segment, 1).alias("segment_number")
    return model.transform(_with_feature_vector(usage)).select(*usage.columns, segment)


def namespace_segmentation(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Cluster the current namespaces into five usage segments."""
    raw = RawTables(spark, data_dir)
    namespaces = newest_copy(raw["namespace_copies"])
    usage = aggregate_namespace_usage(namespaces, raw["ci_builds"], raw["issue_notes"])
    return segment_namespaces(usage, Warehouse(spark, warehouse))
