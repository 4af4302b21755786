"""CLI commands for ``python -m martwright.llm``: audit queries and output writers."""

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.dates import utc_now
from martwright.llm import queries
from martwright.llm.chat import WindowBudget, format_chats
from martwright.llm.token_files import write_token_files
from martwright.llm.tokenization import Tokenizer
from martwright.llm.web_archive import archive_pages, read_warc


def chat_windows(
    spark: SparkSession,
    turns: str,
    max_tokens: int = WindowBudget.max_tokens,
    tokenizer: str | None = None,
) -> DataFrame:
    """Format a Parquet table of turns as training windows with loss masks."""
    budget = WindowBudget(max_tokens)
    return format_chats(
        spark.read.parquet(turns), Tokenizer.from_file(tokenizer), budget
    )


def write_tokens(
    spark: SparkSession,
    documents: str,
    folder: str,
    end_id: int,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write a Parquet table of documents as token files and return their manifest."""
    docs = spark.read.parquet(documents)
    return write_token_files(docs, folder, Tokenizer.from_file(tokenizer), end_id)


def write_archive(spark: SparkSession, pages: str, folder: str) -> None:
    """Append a Parquet table of pages to a directory of WARC files."""
    archive_pages(spark.read.parquet(pages), folder, utc_now())


def archive_records(spark: SparkSession, path: str, where: str = "true") -> DataFrame:
    """Read the WARC records that match a filter condition."""
    return read_warc(spark, path, where=where)


COMMANDS = (
    chat_windows,
    write_tokens,
    write_archive,
    archive_records,
    queries.archived_pages,
    queries.benchmark_overlap,
    queries.language_model_scores,
    queries.near_duplicates,
    queries.packed_pieces,
    queries.quality_scores,
    queries.quality_verdicts,
    queries.repeated_passages,
    queries.token_file_contents,
)
