"""Tests for WARC framing, pushdown, revisit records and round trips. All pages are synthetic."""

import gzip
import hashlib
import io
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pytest
from pyspark.sql import datasource as api
from pyspark.sql.types import StructType

from martwright.llm import queries
from martwright.llm.warc_records import compress_record, encode_record, read_records
from martwright.llm.warc_source import WarcReader
from martwright.llm.web_archive import (
    archive_pages,
    list_archived_pages,
    read_warc,
    register_warc,
)
from tests.agreement import assert_matches_sql
from tests.llm.corpus import generate_text, with_extra_columns
from tests.tables import get_final_physical_plan, create_df, tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"
CAPTURED_AT = datetime(2024, 2, 1, tzinfo=UTC)
BLOCKS = [
    b"",
    b"WARC/1.1\r\nContent-Length: 1\r\n\r\nx\r\n\r\n",
    generate_text(1, 2000).encode(),
]
RECORDS = [
    encode_record({"WARC-Page-ID": str(n)}, block) for n, block in enumerate(BLOCKS)
]
SIZED_GZIP_MEMBERS = [compress_record(record, 3) for record in RECORDS]
ARCHIVES = {
    "plain": b"".join(RECORDS),
    "sized members": b"".join(SIZED_GZIP_MEMBERS),
    "foreign members": b"".join(map(gzip.compress, RECORDS)),
    "one member": gzip.compress(b"".join(RECORDS)),
    "mixed members": SIZED_GZIP_MEMBERS[0]
    + gzip.compress(RECORDS[1])
    + SIZED_GZIP_MEMBERS[2],
}


def read_in_process(reader):
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [row["page_id"] for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize("kind", ARCHIVES)
def test_reads_or_skips_blocks_and_raises_on_truncated_file(kind):
    assert [read() for _, read in read_records(io.BytesIO(ARCHIVES[kind]))] == BLOCKS
    record_headers = [
        headers for headers, _ in read_records(io.BytesIO(ARCHIVES[kind]))
    ]
    assert [headers["warc-page-id"] for headers in record_headers] == ["0", "1", "2"]
    with pytest.raises((ValueError, EOFError)):
        list(read_records(io.BytesIO(ARCHIVES[kind][:-50])))


def test_members_are_valid_gzip_and_folded_headers_are_unfolded():
    assert gzip.decompress(ARCHIVES["sized members"]) == ARCHIVES["plain"]
    folded = b"WARC/1.0\r\nNote: one\r\n\ttwo\r\ncontent-length:0\r\n\r\n\r\n\r\n"
    assert [headers["note"] for headers, _ in read_records(io.BytesIO(folded))] == [
        "one two"
    ]


def test_pruned_or_filtered_payload_is_not_decoded(tmp_path):
    # Deliberately corrupt the last record well past its headers.
    (tmp_path / "a.warc.gz").write_bytes(ARCHIVES["sized members"][:-100] + bytes(100))

    def make_reader(schema):
        return WarcReader(str(tmp_path), StructType.fromDDL(schema), 1)

    assert read_in_process(make_reader("page_id bigint")) == [0, 1, 2]
    reader = make_reader("page_id bigint, payload binary")
    payload_filter = api.IsNotNull(("payload",))
    assert reader.pushFilters([api.LessThan(("page_id",), 2), payload_filter]) == [
        payload_filter
    ]
    assert read_in_process(reader) == [0, 1]
    with pytest.raises(ValueError, match="checksum"):
        read_in_process(make_reader("page_id bigint, payload binary"))


def test_predicate_pushdown_matches_spark_filtering(spark, tmp_path):
    schema = "page_id bigint, record_type string, target_uri string, block binary"
    rows = [
        (1, "response", "https://a/x", b"1"),
        (2, "revisit", None, b""),
        (None, "x", "b", b"3"),
    ]
    source_df = create_df(schema, *rows)
    register_warc(spark)
    source_df.coalesce(1).write.save(
        str(tmp_path), "warc", "append", fileBytes=1, gzipLevel=0
    )
    reader = WarcReader(str(tmp_path), StructType.fromDDL(schema), 1)
    assert len(list(tmp_path.glob("part-*.warc"))) == len(reader.partitions()) == 3

    for predicate in (
        "record_type IN ('response', 'revisit') AND page_id > 1",
        "NOT target_uri LIKE 'https:%'",
        "NOT page_id <=> 1",
    ):
        filtered_df = read_warc(spark, str(tmp_path), schema, predicate)
        assert "Filter " not in get_final_physical_plan(filtered_df)
        assert tuples(filtered_df) == tuples(source_df.filter(predicate))

    records_df = read_warc(spark, str(tmp_path), schema)
    union_df = records_df.filter("page_id = 1").union(records_df.filter("page_id = 2"))
    assert tuples(union_df, "page_id") == [(1,), (2,)]
    assert tuples(records_df) == tuples(source_df)


def test_edge_case_pages_round_trip_as_responses_and_revisits(spark, tmp_path):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    large_html = generate_text(1, 200_000)
    cases = [
        (7, "https://a/", at_threshold, "revisit", 3),
        (3, "https://b/\r\nWARC-Type: forged", at_threshold, "response", None),
        (3, "https://b/\r\nWARC-Type: forged", at_threshold, "response", None),
        (None, None, at_threshold, "revisit", 3),
        (4, "https://ü/", below_threshold, "response", None),
        (5, "", below_threshold, "response", None),
        (6, None, None, "response", None),
        (8, None, "\r\n\r\nWARC/1.1\r\n\r\n", "response", None),
        (9, None, large_html, "response", None),
    ]
    pages_df = create_df(PAGES_SCHEMA, *(row[:3] for row in cases))
    archive_pages(
        with_extra_columns(pages_df, "digest", "payload"), str(tmp_path), CAPTURED_AT
    )
    # Simulate a partial file left by a task attempt on a lost executor.
    (tmp_path / "_part-000000-lost-0000.warc.gz").write_bytes(b"half")
    expected = [
        (
            page_id,
            len(payload := (html or "").encode()),
            hashlib.sha256(payload).hexdigest(),
            *rest,
        )
        for page_id, _, html, *rest in cases
    ]
    assert Counter(tuples(list_archived_pages(spark, str(tmp_path)))) == Counter(
        expected
    )
    revisit = read_warc(spark, str(tmp_path), where="target_uri = 'https://a/'").first()
    assert (revisit.payload, revisit.date) == (b"", "2024-02-01T00:00:00Z")
    assert revisit.payload_digest == f"sha256:{expected[0][2]}"


def test_writes_empty_archive_from_background_thread(spark, tmp_path):
    with ThreadPoolExecutor(1) as pool:
        pool.submit(
            archive_pages, create_df(PAGES_SCHEMA), str(tmp_path / "new"), CAPTURED_AT
        ).result()
    assert list_archived_pages(spark, str(tmp_path / "new")).count() == 0


def test_sample_matches_sql(spark, sample_dir):
    assert assert_matches_sql(queries.archived_pages, spark, sample_dir) > 0
