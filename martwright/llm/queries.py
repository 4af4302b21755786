"""Queries that run each operator on its table in a data directory and return auditable summaries.

Large outputs (texts, token ids, files) are reported as sizes and checksums.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import DEFAULT_AS_OF
from martwright.functions.dates import start_of_day
from martwright.llm.decontamination import find_contamination
from martwright.llm.language_model import score_texts, train_language_model
from martwright.llm.near_dedup import find_near_duplicate_groups
from martwright.llm.packing import pack_documents
from martwright.llm.quality_classifier import fit_knn, score_quality
from martwright.llm.quality_rules import measure_quality
from martwright.llm.suffix_dedup import find_repeated_passages
from martwright.llm.token_files import read_token_files, write_token_files
from martwright.llm.tokenization import Tokenizer
from martwright.llm.web_archive import archive_pages, list_archived_pages
from martwright.session import new_scratch_path
from martwright.sources.raw import RawTables

PACKING_END_ID = 1
TOKEN_FILE_END_ID = 2


def is_held_out(folds: int) -> Column:
    """Return whether a document is in the holdout fold, based on the CRC-32 of its id."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        1
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a digest of the remainder."""
    return find_repeated_passages(RawTables(spark, data_dir)["documents"]).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return find_near_duplicate_groups(RawTables(spark, data_dir)["documents"])


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and rule results; ``base_failed`` flags short or repetitive text."""
    base_rules = F.lit(["n_words", "repeat_word_ratio"])
    return measure_quality(RawTables(spark, data_dir)["documents"]).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("broken_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
        "n_insults",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark contamination: overlapping words and matched items."""
    tables = RawTables(spark, data_dir)
    return find_contamination(tables["documents"], tables["benchmark"]).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to token files, then read back a summary of each document."""
    output_dir = new_scratch_path(spark, "tokens")
    documents = RawTables(spark, data_dir)["documents"]
    write_token_files(documents, output_dir, Tokenizer.from_file(), TOKEN_FILE_END_ID)
    tokenized_docs = read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with k-NN, holding out a third of the labels from training."""
    tables = RawTables(spark, data_dir)
    held_out = is_held_out(folds=3)
    labels = (
        tables["labels"]
        .filter(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    scored = score_quality(tables["documents"], fit_knn(tables["documents"], labels))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def archived_pages(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Write the pages to WARC files, then read back a summary of each page."""
    output_dir = new_scratch_path(spark, "archive")
    archive_pages(RawTables(spark, data_dir)["pages"], output_dir, start_of_day(as_of))
    return list_archived_pages(spark, output_dir)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    documents = RawTables(spark, data_dir)["documents"]
    segments = pack_documents(documents, Tokenizer.from_file(), PACKING_END_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a model trained on the corpus with a fifth held out."""
    documents = RawTables(spark, data_dir)["documents"]
    held_out = is_held_out(folds=5)
    model = train_language_model(documents.filter(~held_out))
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )
