"""Benchmark decontamination of training data, using only built-in Spark operations.

Document word n-grams are matched against benchmark n-grams with a broadcast hash join.
Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased, so that differences
in case, punctuation and whitespace don't hide contamination.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.frames import unique_column_name, text_or_empty

# List characters individually: Java regex matches them in one table lookup but tests ranges in turn.
SEPARATORS = "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
WORD_PATTERN = f"[^{SEPARATORS}]+"
SEPARATOR_PATTERN = f"[{SEPARATORS}]*"
NGRAM_SIZE = 10
MAX_BROADCAST_BYTES = 128 << 20
ENTRY_OVERHEAD_BYTES = 96


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (zero-based positions) and matched ``item_ids`` (as strings).

    ``benchmark`` has ``item_id`` and ``text``. An n-gram is ``ngram_size`` consecutive words of an
    item, or the whole item if it is shorter. Every document word in a matching n-gram is a hit.
    Falls back to a shuffle join if the benchmark n-grams exceed ``max_broadcast_bytes``.

    Null and empty texts have no words in either input. Items with a null id produce hits but aren't
    listed, duplicate items count once, and an empty benchmark matches nothing. Each document row
    gets its own result. Existing columns with the same names as the added ones are overwritten.
    """
    with_counts = docs.withColumn(
        "n_words", F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    )
    joined, hits_col = _with_hits(
        with_counts, benchmark, ngram_size, max_broadcast_bytes
    )
    hit_arrays = {
        name: F.coalesce(F.col(hits_col)[name], F.array())
        for name in ("hit_words", "item_ids")
    }
    return joined.withColumns(hit_arrays).drop(hits_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop documents that match a benchmark n-gram, leaving the rest unchanged."""
    joined, hits_col = _with_hits(docs, benchmark, ngram_size, max_broadcast_bytes)
    return joined.filter(F.col(hits_col).isNull()).drop(hits_col)


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove matched words and their trailing punctuation and whitespace, keeping all documents."""
    joined, hits_col = _with_hits(docs, benchmark, ngram_size, max_broadcast_bytes)
    segments = F.regexp_extract_all("text", F.lit(WORD_PATTERN + SEPARATOR_PATTERN), 0)

    def remove_hit_words(words: Column) -> Column:
        clean_indices = F.array_except(
            F.sequence(F.lit(0), F.size(words) - 1), F.col(hits_col)["hit_words"]
        )
        return F.array_join(F.transform(clean_indices, lambda i: words[i]), "")

    prefix = F.regexp_extract("text", f"^{SEPARATOR_PATTERN}", 0)
    cleaned = F.concat(prefix, F.transform(F.array(segments), remove_hit_words)[0])
    text = F.when(F.col(hits_col).isNull(), F.col("text")).otherwise(cleaned)
    return joined.withColumn("text", text).drop(hits_col)


def _extract_words() -> Column:
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0).alias("words")


def _explode_ngrams(rows: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per n-gram of size ``length``, with its start, text and hash."""
    starts = F.sequence(F.lit(0), F.size("words") - F.col("length"))
    return (
        rows.withColumn(
            "start", F.explode(F.when(F.size("words") >= F.col("length"), starts))
        )
        .withColumn(
            "window", F.concat_ws(" ", F.slice("words", F.col("start") + 1, "length"))
        )
        .withColumn("hash", F.xxhash64("window"))
        .drop("words")
    )


def _build_benchmark_ngrams(
    benchmark: DataFrame, ngram_size: int, max_broadcast_bytes: int
) -> tuple[DataFrame, list[int]]:
    """Return the distinct n-grams, with a broadcast hint if small enough, and their lengths."""
    items = benchmark.select(F.col("item_id").cast("string"), _extract_words())
    items = items.withColumn("length", F.least(F.size("words"), F.lit(ngram_size)))
    ngrams = (
        _explode_ngrams(items.filter("length > 0"))
        .groupBy("hash", "window", "length")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    entry_bytes = F.octet_length("window") + ENTRY_OVERHEAD_BYTES * (
        1 + F.size("item_ids")
    )
    total_bytes, lengths = ngrams.agg(
        F.sum(entry_bytes), F.collect_set("length")
    ).first()
    return (
        F.broadcast(ngrams) if (total_bytes or 0) <= max_broadcast_bytes else ngrams
    ), sorted(lengths)


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, max_broadcast_bytes: int
) -> tuple[DataFrame, str]:
    """Return the documents with an added hits column (null if unmatched), and that column's name."""
    benchmark_ngrams, lengths = _build_benchmark_ngrams(
        benchmark, ngram_size, max_broadcast_bytes
    )
    row_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    doc_ngrams = _explode_ngrams(
        docs.select(row_key.alias("row_key"), _extract_words()).withColumn(
            "length", F.explode(F.lit(lengths).cast("array<int>"))
        )
    )

    def collect_union(array_col: Column) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(array_col))))

    # The hash finds candidate matches; comparing the n-gram text rules out collisions.
    hits = doc_ngrams.join(benchmark_ngrams, ["hash", "window", "length"])
    hits_col = unique_column_name(docs, "found")
    hits_by_doc = (
        hits.groupBy("row_key")
        .agg(
            collect_union(
                F.sequence("start", F.col("start") + F.col("length") - 1)
            ).alias("hit_words"),
            collect_union(F.col("item_ids")).alias("item_ids"),
        )
        .select(F.struct("*").alias(hits_col))
    )
    key_col = unique_column_name(docs, "row_key")
    keyed_docs = docs.withColumn(key_col, row_key)
    return (
        keyed_docs.join(
            hits_by_doc, F.col(key_col) == F.col(hits_col)["row_key"], "left"
        ).drop(key_col),
        hits_col,
    )
