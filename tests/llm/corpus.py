"""Synthetic documents and text helpers for tests."""

import random
import re
import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.tables import create_df

SYLLABLES = "ka lo mi ré su ta ñe vo ü zi".split()
STOP_WORDS = "the of and to in".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic words mixed with stop words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(STOP_WORDS)
            if index % 4 == 1
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for index in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with unique placeholders."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


# Covers null and duplicate IDs, duplicate rows, and null, empty, blank and very long texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, generate_text(4, 60)),
    (4, generate_text(4, 60)),
    (5, generate_text(5, 60)),
    (5, generate_text(6, 60)),
    (None, generate_text(5, 60)),
    (None, None),
    (-7, "🙂 naïve\u00a0Ünï \x00 日本語 "),
    (8, generate_text(8, 40_000)),
]


def make_documents_df(*rows: tuple) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    return create_df("doc_id bigint, text string", *rows)


def with_extra_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add literal columns whose values are their own names, plus a null ``source`` column."""
    extra_columns = [F.lit(name).alias(name) for name in (*names, "dotted.name")]
    return rows.select("*", *extra_columns, F.lit(None).cast("string").alias("source"))


def sort_in_corpus_order(rows: list[tuple]) -> list[tuple]:
    """Sort rows by ID (nulls last), then by the CRC32 checksum of the text."""
    return sorted(
        rows,
        key=lambda row: (
            row[0] is None,
            row[0] or 0,
            zlib.crc32((row[1] or "").encode()),
        ),
    )


def ascii_lowercase(text: str | None) -> str:
    """Lowercase ASCII letters, leaving other characters unchanged."""
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
