"""On-disk storage for a tokenised corpus: one array of token ids with Elias-Fano encoded document boundaries.

The array is sorted by ascending ``doc_id`` and split at document boundaries into blocks of about a megabyte. Parquet
is only the container, so a store can be written wherever Spark can write and task retries leave no duplicates.

``blocks/`` has one row per block:

- ``ids``: concatenated token ids, as little-endian unsigned integers of ``id_bytes`` bytes (2 if they fit, else 4)
- ``boundaries``: each document's start offset in ``ids`` plus the final end offset, Elias-Fano encoded
- ``doc_ids``: the document ids up to ``last_doc_id``, as Elias-Fano encoded offsets from ``first_doc_id``. All three
  columns are null in blocks of documents with a null id, which come last
- ``part``, ``part_offset``: the block's range partition, and its token offset within that partition

``parts/`` holds each partition's starting token offset. It is written last, so it marks the store as complete.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, isnull, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tallyfolio.llm import elias_fano
from tallyfolio.llm.batches import to_binary_array, split_text_batches
from tallyfolio.llm.corpus import select_texts
from tallyfolio.llm.tokenizing import TextEncoder, broadcast_tokenizer
from tallyfolio.operators.lookup import Lookup
from tallyfolio.storage.folders import Folder

_BLOCK_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "part_offset": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "id_bytes": pa.int32(),
        "doc_ids": pa.binary(),
        "boundaries": pa.binary(),
        "ids": pa.binary(),
    }
)
# Parquet's defaults suit small rows. These limit row groups, and therefore reader memory, to a few blocks.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(8 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}


def write_token_store(
    documents: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenise each text in full, append ``end_id``, and write the token ids to ``path``, which must be new.

    A null or empty text is stored as ``end_id`` alone. Rows with a duplicate ``doc_id`` are all stored, ordered
    by text. Rows with a null ``doc_id`` come last, ordered by a hash of their text.
    """
    spark = documents.sparkSession
    store = Folder(spark, path)
    sort_keys = [asc_nulls_last("doc_id"), when(isnull("doc_id"), xxhash64("text"))]
    sorted_texts = (
        select_texts(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys, "text")
    )
    encode = partial(
        _encode_blocks,
        tokenizer=broadcast_tokenizer(spark, tokenizer_path),
        end_id=end_id,
    )
    blocks = sorted_texts.mapInArrow(encode, from_arrow_schema(_BLOCK_SCHEMA))
    blocks.write.options(**_WRITE_OPTIONS).parquet((store / "blocks").path)

    # The unpartitioned window is safe here: its input has only one row per write task.
    partition_sizes = (
        (store / "blocks")
        .read(blocks.schema)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    partition_start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    (store / "parts").write(
        partition_sizes.select("part", partition_start.alias("part_start"))
    )


def read_token_store(
    spark: SparkSession, path: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids`` (little-endian 32-bit).

    ``doc_id_range`` is inclusive. If it is given, only the blocks that overlap it are read.
    """
    store = Folder(spark, path)
    blocks = (store / "blocks").read(from_arrow_schema(_BLOCK_SCHEMA))
    if doc_id_range:
        blocks = blocks.where(
            (col("last_doc_id") >= doc_id_range[0])
            & (col("first_doc_id") <= doc_id_range[1])
        )
    blocks_with_offsets = Lookup(
        (store / "parts").read("part int, part_start long"), ["part"]
    ).join(blocks, "inner")
    decode = partial(_decode_blocks, wanted=doc_id_range)
    return blocks_with_offsets.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def _encode_blocks(
    batches: Iterable[pa.RecordBatch], tokenizer: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = TextEncoder(tokenizer.value)
    tokens_written = 0
    for batch in split_text_batches(_split_at_null_ids(batches)):
        token_ids, offsets = encoder.encode(batch["text"], end_id)
        token_ids = token_ids.astype("<u2") if token_ids.max() < 1 << 16 else token_ids
        block = {
            "part": TaskContext.get().partitionId(),
            "part_offset": tokens_written,
            "n_tokens": len(token_ids),
            "id_bytes": token_ids.itemsize,
            "boundaries": elias_fano.encode(offsets),
            "ids": token_ids.tobytes(),
        }
        yield pa.RecordBatch.from_pylist(
            [block | _encode_doc_ids(batch["doc_id"])], _BLOCK_SCHEMA
        )
        tokens_written += len(token_ids)


def _split_at_null_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        non_null_count = len(batch) - batch["doc_id"].null_count
        yield from filter(len, (batch[:non_null_count], batch[non_null_count:]))


def _encode_doc_ids(doc_ids: pa.Array) -> dict:
    if doc_ids.null_count:
        return {}
    values = doc_ids.to_numpy()
    encoded = elias_fano.encode((values - values[0]).view(np.uint64))
    return {"first_doc_id": values[0], "last_doc_id": values[-1], "doc_ids": encoded}


def _decode_doc_ids(block: dict, num_documents: int) -> pa.Array:
    if block["doc_ids"] is None:
        return pa.nulls(num_documents, pa.int64())
    relative_ids = elias_fano.EliasFano(block["doc_ids"]).select(
        np.arange(num_documents)
    )
    return pa.array(relative_ids.view(np.int64) + block["first_doc_id"])


def _decode_blocks(
    batches: Iterable[pa.RecordBatch], wanted: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    for block in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        boundaries = elias_fano.EliasFano(block["boundaries"])
        start, end = 0, len(boundaries) - 1
        doc_ids = _decode_doc_ids(block, end)
        if wanted:
            start = np.searchsorted(doc_ids, wanted[0])
            end = np.searchsorted(doc_ids, wanted[1], side="right")
        if start >= end:
            continue
        offsets = boundaries.select(np.arange(start, end + 1)).view(np.int64)
        token_ids = np.frombuffer(block["ids"], f"<u{block['id_bytes']}")[
            offsets[0] : offsets[-1]
        ].astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start:end],
                "start": block["part_start"] + block["part_offset"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(token_ids, offsets - offsets[0]).cast(
                    pa.binary()
                ),
            }
        )
