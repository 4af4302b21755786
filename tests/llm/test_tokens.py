"""Tests for encoding, token files and sequence packing against whole-text tokenizer output."""

import os
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from martwright.llm import queries
from martwright.llm.packing import assemble_sequences, pack_documents
from martwright.llm.token_files import (
    DOCUMENTS_PER_BATCH,
    read_token_files,
    write_token_files,
)
from martwright.llm.tokenization import Tokenizer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_in_corpus_order,
    with_extra_columns,
)
from tests.tables import tuples

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u1680\u2028\u3000'sàéÿя×1.,!🙂",
    "'ll",
    "word",
    "<|endoftext|>",
]
TEXTS = (
    st.none() | st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
)


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def encode_to_lists(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS))
def test_per_word_encoding_matches_whole_text_encoding(tokenizer, plain_ids, texts):
    assert encode_to_lists(tokenizer, texts) == list(map(plain_ids, texts))


def test_encoding_is_correct_after_word_cache_eviction(
    monkeypatch, tokenizer, plain_ids
):
    monkeypatch.setattr("martwright.llm.tokenization.CACHE_BYTES", 0)
    for text in ("one two", "two three"):
        assert encode_to_lists(tokenizer, [text]) == [plain_ids(text)]


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = tokenizers.Tokenizer.from_file(path).encode(
        "Two  WORDS", add_special_tokens=False
    )
    assert encode_to_lists(Tokenizer.from_file(path), ["Two  WORDS", None]) == [
        expected.ids,
        [],
    ]


@pytest.mark.parametrize("end_id, id_type", [(2, "<u2"), (70_000, "<u4")])
def test_token_files_round_trip_edge_case_rows_in_order(
    spark, tmp_path, tokenizer, plain_ids, end_id, id_type
):
    docs_df = with_extra_columns(
        make_documents_df(*EDGE_CASE_ROWS), "checksum", "ids", "shard", "origin"
    )
    manifest = write_token_files(docs_df, str(tmp_path), tokenizer, end_id).collect()
    doc_ids, texts = zip(*sort_in_corpus_order(EDGE_CASE_ROWS))
    ids = [[*plain_ids(text), end_id] for text in texts]
    shard_tokens = [
        np.memmap(tmp_path / f"{shard.name}.bin", id_type, "r") for shard in manifest
    ]
    assert len(manifest) > 1 and np.concatenate(shard_tokens).tolist() == sum(ids, [])

    # Simulate a partial file left by a task attempt on a lost executor.
    (tmp_path / "tokens-000000-lost.bin").write_bytes(b"half")
    expected = zip(
        doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), map(as_bytes, ids)
    )
    assert Counter(tuples(read_token_files(spark, str(tmp_path)))) == Counter(expected)


def test_identical_rows_are_distributed_across_multi_batch_shards(
    spark, tmp_path, tokenizer
):
    n_rows = 5 * DOCUMENTS_PER_BATCH
    skewed_df = spark.range(0, n_rows, 1, 4).selectExpr(
        "IF(id < 9, id, NULL) AS doc_id", "'a' AS text"
    )
    manifest = write_token_files(skewed_df, str(tmp_path), tokenizer, 2).collect()
    assert (
        DOCUMENTS_PER_BATCH < max(shard.n_documents for shard in manifest) < n_rows / 3
    )
    stored = tuples(
        read_token_files(spark, str(tmp_path)), "start", "doc_id", "n_tokens"
    )
    assert stored == [(2 * n, n if n < 9 else None, 2) for n in range(n_rows)]


def test_rejects_existing_output_and_detects_truncated_file(spark, tmp_path, tokenizer):
    (shard,) = write_token_files(
        make_documents_df((1, "some text")), str(tmp_path), tokenizer, 2
    ).collect()
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df((1, "other text")), str(tmp_path), tokenizer, 2
        )
    # Deliberately corrupt the shard to simulate a truncated file.
    (tmp_path / f"{shard.name}.bin").write_bytes(b"\0\0")
    with pytest.raises(PythonException, match="sizes"):
        read_token_files(spark, str(tmp_path)).collect()


def test_packing_matches_hand_computed_example(tokenizer, plain_ids):
    docs_df = make_documents_df((1, "a b"), (2, None), (3, "a b c d e f")).coalesce(1)
    pieces_df = pack_documents(docs_df, tokenizer, end_id=1, sequence_length=4)
    assert tuples(pieces_df.drop("ids")) == [
        (1, 0, 3, 3, 0, 0),
        (2, 0, 1, 1, 0, 3),
        (3, 0, 4, 7, 1, 0),
        (3, 4, 3, 7, 2, 0),
    ]
    first, _, last = tuples(
        assemble_sequences(pieces_df, pad_id=300, sequence_length=4)
    )
    assert first == (
        0,
        4,
        as_bytes([*plain_ids("a b"), 1, 1]),
        [(0, 3, 1, 0), (3, 1, 2, 0)],
    )
    assert last == (2, 3, as_bytes([*plain_ids(" e f"), 1, 300]), [(0, 3, 3, 4)])


def test_packs_edge_case_rows_contiguously_across_partitions(tokenizer, plain_ids):
    docs_df = with_extra_columns(
        make_documents_df(*EDGE_CASE_ROWS), "part", "ids", "offset"
    ).repartition(13)
    pieces = (
        pack_documents(docs_df, tokenizer, 1, 64)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    global_offset, rebuilt = 0, []
    for piece in pieces:
        assert divmod(global_offset, 64) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length <= 64 - piece.offset
        global_offset += piece.length
        prefix = rebuilt.pop()[1] if piece.start else b""
        assert len(prefix) == 4 * piece.start
        rebuilt.append((piece.doc_id, prefix + piece.ids))
    expected = [
        (doc_id, as_bytes([*plain_ids(text), 1])) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter(rebuilt) == Counter(expected)


def test_empty_input_produces_no_shards_or_sequences(spark, tmp_path, tokenizer):
    assert (
        write_token_files(make_documents_df(), str(tmp_path), tokenizer, 2).count() == 0
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
    assert (
        assemble_sequences(pack_documents(make_documents_df(), tokenizer, 1), 0).count()
        == 0
    )


def test_sample_checksums_match_reference_token_ids(
    spark, small_sample_dir, small_sample, plain_ids
):
    ids_by_doc = {doc_id: plain_ids(text) for doc_id, text in small_sample}
    stored = tuples(
        queries.token_file_contents(spark, small_sample_dir), "doc_id", "ids_crc32"
    )
    assert stored == [
        (doc_id, zlib.crc32(as_bytes([*ids, 2]))) for doc_id, ids in ids_by_doc.items()
    ]
    pieces = queries.packed_pieces(spark, small_sample_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(
        len(ids) + 1 for ids in ids_by_doc.values()
    )
    for piece in pieces:
        ids = [*ids_by_doc[piece.doc_id], 1][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(as_bytes(ids))
