"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All but the
last preserve their input columns. The first stage drops null and empty texts. Later stages pass
them through if called directly, along with null or duplicate ids and any extra columns. Empty
input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.decontamination import drop_contaminated
from martwright.llm.frames import unique_column_name
from martwright.llm.near_dedup import drop_near_duplicates
from martwright.llm.packing import pack_documents
from martwright.llm.quality_rules import drop_low_quality
from martwright.llm.queries import PACKING_END_ID
from martwright.llm.suffix_dedup import strip_repeated_passages
from martwright.llm.tokenization import Tokenizer
from martwright.session import new_scratch_path
from martwright.sources.raw import RawTables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages and drop documents that become empty as a result."""
    was_empty_col = unique_column_name(docs, "was_empty")
    is_empty = F.col("text").eqNullSafe("")
    stripped_df = strip_repeated_passages(docs.withColumn(was_empty_col, is_empty))
    filtered_df = stripped_df.filter(F.col(was_empty_col) | ~is_empty).drop(
        was_empty_col
    )
    if "n_chars" not in docs.columns:
        return filtered_df
    return filtered_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_contamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    return drop_contaminated(docs, RawTables(spark, sf_dir)["benchmark"])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, split them into sequence segments and add a checksum per segment."""
    segments_df = pack_documents(docs, Tokenizer.from_file(), PACKING_END_ID)
    return segments_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("suffix_dedup", remove_repeated_passages),
    ("decontamination", remove_contamination),
    ("packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet for the next to read.

    ``output_dir`` defaults to a new path in the cluster's shared scratch directory.
    """
    base_path = output_dir or new_scratch_path(spark, "corpus")
    docs = RawTables(spark, sf_dir)["documents"]
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{base_path}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{base_path}/{name}")
    return docs
