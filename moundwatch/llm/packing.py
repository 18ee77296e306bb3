"""Sequence packing by power-of-two decomposition, which needs no padding and never crosses document boundaries.

Based on Pouransari et al., "Dataset Decomposition" (2024).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moundwatch.llm import frames
from moundwatch.llm.arrays import slice_batches, to_binary_array, lengths_to_offsets
from moundwatch.llm.tokenizing import (
    TOKENIZER_SLICE_BYTES,
    BulkTokenizer,
    broadcast_tokenizer,
)

_ID_TYPE = np.dtype("<u4")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int = 1024,
    end_id: int = 0,
    n_lanes: int = 2**20,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the token ids into chunks with power-of-two lengths.

    A document yields as many chunks of `max_length` as fit, then one per set bit of the remainder, longest first. Each
    chunk is a separate training sequence, and chunks of the same length form a bucket. Each bucket is hash-partitioned
    into `n_lanes` lanes and shuffled within each lane, so even a bucket that holds most of the corpus causes no skew.

    Returns `sequence_id`, `length`, `doc_id`, `start` (the chunk's token offset in the document), `doc_tokens` and
    `ids` (little-endian uint32). Sequence ids are unique but not consecutive. They do not depend on the cluster, and
    sorting a bucket by them gives its shuffled order.

    Null or empty text yields the single token `end_id`, and long text is not truncated. Every row is packed, including
    rows with a null id and duplicates, since a data mix repeats documents on purpose. Other columns are ignored, and
    empty input gives no sequences.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}.")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bulk_tokenizer = BulkTokenizer(tokenizer.value)
        for batch in slice_batches(batches, TOKENIZER_SLICE_BYTES):
            encoded = bulk_tokenizer.ids(batch["text"])
            text_offsets = encoded.offsets.to_numpy().astype(np.int64)
            ids = np.insert(encoded.values.to_numpy(), text_offsets[1:], end_id).astype(
                _ID_TYPE, copy=False
            )
            doc_tokens = np.diff(text_offsets) + 1
            doc_indices, lengths = split_into_powers_of_two(doc_tokens, max_length)
            chunk_offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "length": lengths,
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": chunk_offsets[:-1]
                    - lengths_to_offsets(doc_tokens)[doc_indices],
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": to_binary_array(
                        ids.view(np.uint8), chunk_offsets * _ID_TYPE.itemsize
                    ),
                }
            )

    texts = docs.select(frames.doc_id(), frames.text())
    chunks = texts.mapInArrow(
        tokenize_and_chunk,
        "length long, doc_id long, start long, doc_tokens long, ids binary",
    )
    hashed_chunks = chunks.withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_id", "start", "ids")
    )
    lane = F.pmod("draw", F.lit(n_lanes)) * max_length.bit_length() + F.bit_count(
        F.col("length") - 1
    )
    index_in_lane = (
        F.row_number()
        .over(Window.partitionBy("lane").orderBy("draw", "doc_tokens"))
        .cast("long")
        - 1
    )
    sequence_id = index_in_lane * n_lanes * max_length.bit_length() + F.col("lane")
    return hashed_chunks.withColumn("lane", lane).select(
        sequence_id.alias("sequence_id"), *chunks.columns
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences to a new directory, partitioned by `length` so a data loader can batch per bucket."""
    sequences.sortWithinPartitions("length", "sequence_id").write.partitionBy(
        "length"
    ).parquet(path)


def split_into_powers_of_two(
    sizes: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each size into powers of two up to `max_length`; return each chunk's index into `sizes` and its length."""
    powers = max_length >> np.arange(max_length.bit_length())
    counts = sizes[:, None] // powers
    counts[:, 1:] &= 1
    return np.repeat(np.arange(len(sizes)), counts.sum(axis=1)), np.repeat(
        np.tile(powers, len(sizes)), counts.ravel()
    )
