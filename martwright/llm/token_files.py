"""Read and write token ids as flat binary files that a training job can memory-map.

A folder contains shards in document order. Each shard consists of three little-endian files:

- ``NAME.bin``: unsigned token ids, 16-bit if the vocabulary fits and 32-bit otherwise;
- ``NAME.idx``: unsigned 64-bit offsets into those ids, one per document, followed by the total;
- ``NAME.doc``: signed 64-bit document ids. Documents with a null id come last and have no entry.

The Parquet table ``manifest`` is written last. It lists each shard with its ``base``, the number of
tokens in all earlier shards. Each task attempt writes under a unique name, so files orphaned by a
lost executor are never listed.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.arrays import MEBIBYTE, slice_batches, pack_binary
from martwright.llm.frames import Batches, map_batches, text_checksum
from martwright.llm.storage import IntegerFile, resolve_filesystem
from martwright.llm.tokenization import Tokenizer
from martwright.session import create_local_df, repartition_by_range
from martwright.sources.files import HadoopFileSystem

SHARD_COLUMNS = (
    "shard bigint, name string, id_type string, n_documents bigint, n_tokens bigint"
)
MANIFEST_COLUMNS = f"{SHARD_COLUMNS}, base bigint"
DOCUMENT_COLUMNS = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
IDS_PER_BATCH = 1 << 21
DOCUMENTS_PER_BATCH = 1 << 14


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: Tokenizer, end_id: int
) -> DataFrame:
    """Write each text's token ids plus ``end_id`` in ``doc_id`` order, and return the manifest.

    Each non-empty shuffle partition produces one shard, so empty input produces none. A null or
    empty text is written as just ``end_id``, long texts are not truncated, and duplicate rows are
    kept. Null ids sort last, and ties are broken by the text's CRC-32. Other columns are ignored.
    Raises ``FileExistsError`` if the folder already has a manifest.
    """
    spark = docs.sparkSession
    if HadoopFileSystem(spark, folder).exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files.")
    sort_keys = [F.col("doc_id").asc_nulls_last(), "checksum"]
    texts = docs.select(
        F.col("doc_id").cast("bigint"), "text", text_checksum().alias("checksum")
    )
    # Salt with the source partition id so that a large group of identical rows can span shards.
    texts = texts.withColumn("origin", F.spark_partition_id())
    sorted_texts = repartition_by_range(
        texts, *sort_keys, "origin"
    ).sortWithinPartitions(*sort_keys)
    shard_metadata = map_batches(
        sorted_texts, partial(_write_shard, folder, tokenizer, end_id), SHARD_COLUMNS
    )
    shards = sorted(shard_metadata.collect())
    base_offsets = accumulate((shard.n_tokens for shard in shards), initial=0)
    manifest_rows = [(*shard, base) for shard, base in zip(shards, base_offsets)]
    manifest = create_local_df(spark, manifest_rows, MANIFEST_COLUMNS)
    manifest.coalesce(1).write.parquet(f"{folder}/manifest")
    return manifest


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files into one row per document, with its global token offset in ``start``.

    ``ids`` holds little-endian unsigned 32-bit integers, regardless of their width on disk.
    """
    manifest = spark.read.schema(MANIFEST_COLUMNS).parquet(f"{folder}/manifest")
    shards = repartition_by_range(manifest, "shard")
    return map_batches(shards, partial(_read_shards, folder), DOCUMENT_COLUMNS)


def _write_shard(
    folder: str, tokenizer: Tokenizer, end_id: int, batches: Batches
) -> Batches:
    remaining = slice_batches(batches, max_bytes=2 * MEBIBYTE)
    if (first_batch := next(remaining, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    name = f"tokens-{shard:06}-{uuid.uuid4().hex[:12]}"
    id_type = tokenizer.id_type(end_id)
    fs, path = resolve_filesystem(folder)
    fs.create_dir(path)
    n_documents = n_tokens = 0
    with (
        fs.open_output_stream(f"{path}/{name}.bin") as id_file,
        fs.open_output_stream(f"{path}/{name}.idx") as offset_file,
        fs.open_output_stream(f"{path}/{name}.doc") as document_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], remaining):
            ids, offsets = tokenizer.encode(batch["text"], end_id)
            id_file.write(ids.astype(id_type))
            offset_file.write((n_tokens + offsets[1:]).astype("<u8"))
            document_file.write(
                batch["doc_id"].drop_null().to_numpy().astype("<i8").tobytes()
            )
            n_documents += len(batch)
            n_tokens += len(ids)
    counts = {"n_documents": [n_documents], "n_tokens": [n_tokens]}
    yield pa.record_batch(
        {"shard": [shard], "name": [name], "id_type": [id_type]} | counts
    )


def _read_shards(folder: str, batches: Batches) -> Batches:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        stem = f"{folder}/{shard['name']}"
        id_file = IntegerFile(f"{stem}.bin", shard["id_type"])
        offset_file, document_file = (
            IntegerFile(f"{stem}.{suffix}", "<i8") for suffix in ("idx", "doc")
        )
        if (len(offset_file) - 1, len(id_file)) != (
            shard["n_documents"],
            shard["n_tokens"],
        ):
            raise OSError(
                f"The files of {stem} don't have the sizes that the manifest lists."
            )
        for first_doc, offsets in _iter_batch_ranges(offset_file):
            token_counts = np.diff(offsets)
            doc_ids = pa.array(
                document_file.read(first_doc, first_doc + len(token_counts))
            )
            null_doc_ids = pa.nulls(len(token_counts) - len(doc_ids), pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": pa.concat_arrays([doc_ids, null_doc_ids]),
                    "start": shard["base"] + offsets[:-1],
                    "n_tokens": token_counts,
                    "ids": pack_binary(
                        id_file.read(offsets[0], offsets[-1]).astype("<u4"),
                        offsets - offsets[0],
                    ),
                }
            )


def _iter_batch_ranges(offset_file: IntegerFile) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the first document index and the token offsets of each batch of documents."""
    for chunk_start in range(0, len(offset_file) - 1, DOCUMENTS_PER_BATCH):
        offsets = offset_file.read(chunk_start, chunk_start + DOCUMENTS_PER_BATCH + 1)
        split_points = np.append(
            np.arange(offsets[0], offsets[-1], IDS_PER_BATCH), offsets[-1]
        )
        for start, end in pairwise(np.unique(np.searchsorted(offsets, split_points))):
            yield chunk_start + start, offsets[start : end + 1]
