"""Matching and cleaning of names, addresses and URLs."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions import ColumnOrName, as_column

# Stripped from URL paths before grouping: dates, everything before the first letter,
# digits, "-/" separators, the .html extension and the trailing slash.
URL_NOISE_PATTERN = r"[0-9]{4}/[0-9]{2}/[0-9]{2}/|^[^a-zA-Z]*|[0-9]|-/+|\.html\z|/\z"
IPV4_PATTERN = r"([0-9]{1,3}\.){3}[0-9]{1,3}"


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether ``pattern`` matches the entire string; ``rlike`` matches any substring."""
    return as_column(text).rlike(rf"(?d)\A(?:{pattern})\z")


def all_matches(text: ColumnOrName, pattern: str) -> Column:
    """Extract the first capture group of every match, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 1)


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(as_column(text), F.lit(""))


def slugify(name: ColumnOrName) -> Column:
    """Convert a free-text name to a slug, normalising case, punctuation and repeated spaces."""
    return F.lower(F.regexp_replace(name, " +|[^A-Za-z0-9]", "-"))


def lower_trim(text: ColumnOrName) -> Column:
    """Lowercase and trim a string, to normalise addresses and domains for comparison."""
    return F.lower(F.trim(text))


def email_domain(address: ColumnOrName) -> Column:
    """Extract the lowercased, trimmed domain after the last '@'; null if there is no '@'."""
    return F.when(
        as_column(address).contains("@"),
        lower_trim(F.substring_index(address, "@", -1)),
    )


def clean_url_path(path: ColumnOrName) -> Column:
    """Strip dates, ids and other noise from a URL path so that pages can be grouped by type."""
    return F.rtrim(F.regexp_replace(path, URL_NOISE_PATTERN, ""), F.lit("/"))


def url_parameter(query: ColumnOrName, name: str) -> Column:
    """Extract a query parameter's first value without URL decoding; null if absent or empty."""
    return null_if_empty(
        F.regexp_extract(query, f"(?:^|&){re.escape(name)}=([^&]*)", 1)
    )


def join_array(values: Column, separator: str = ",") -> Column:
    """Join an array of any element type into a delimited string, skipping nulls."""
    return F.array_join(values.cast("array<string>"), separator)


def ipv4_to_long(address: ColumnOrName) -> Column:
    """Convert a dotted-decimal IPv4 address to bigint; null for IPv6 or malformed input."""
    a, b, c, d = (
        F.substring_index(F.substring_index(address, ".", position), ".", -1).try_cast(
            "bigint"
        )
        for position in (1, 2, 3, 4)
    )
    is_valid = full_match(address, IPV4_PATTERN) & (F.greatest(a, b, c, d) <= 255)
    return F.when(is_valid, ((a * 256 + b) * 256 + c) * 256 + d)
