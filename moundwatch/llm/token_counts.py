"""Count tokens without materializing token ids, by running BPE once per distinct pre-token in the corpus."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwatch.llm import frames
from moundwatch.llm.arrays import slice_batches, flatten_lists, to_list_array
from moundwatch.llm.tokenizing import (
    TOKENIZER_SLICE_BYTES,
    BulkTokenizer,
    broadcast_tokenizer,
)

_LONGEST_COMMON_BYTES = 64


def count_tokens(
    docs: DataFrame, tokenizer_path: str, n_common: int = 200_000
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row of `docs`, matching the tokenizer's own counts.

    A document's token count is the sum of `frequency * n_pieces` over its distinct pre-tokens. The `n_common` most
    frequent pre-tokens would be hot keys in that join, so they use a map-side join instead; each is at most 64 bytes,
    which bounds the broadcast size. All others use a shuffle join. The result does not depend on `n_common`.

    Null or empty text has zero bytes and tokens, and long text is never truncated. Rows with a null or duplicate id
    are counted and returned individually. Other columns are ignored, and empty input yields an empty result.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    texts_df = docs.select(frames.doc_id(), frames.text())
    lexicon_df = frames.stored(
        build_pre_token_lexicon(texts_df, tokenizer), "pre-tokens"
    )
    short_df = lexicon_df.filter(F.octet_length("pre_token") <= _LONGEST_COMMON_BYTES)
    common_lookup = spark.sparkContext.broadcast(
        _select_most_frequent(short_df, n_common)
        .select("pre_token", "n_pieces")
        .toArrow()
    )

    partial_counts_df = _count_common_tokens(
        texts_df, tokenizer, common_lookup
    ).withColumn("serial", F.monotonically_increasing_id())
    partial_counts_df = frames.stored(partial_counts_df, "token-counts")
    rare_df = partial_counts_df.select("serial", F.inline("rare")).join(
        lexicon_df.drop("frequency"), "pre_token"
    )
    rare_counts_df = rare_df.groupBy("serial").agg(
        F.sum(F.col("frequency") * F.col("n_pieces")).alias("rare_tokens")
    )
    n_tokens = F.col("common_tokens") + F.coalesce("rare_tokens", F.lit(0))
    return partial_counts_df.join(rare_counts_df, "serial", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def build_pre_token_lexicon(
    texts_df: DataFrame, tokenizer: Broadcast[str]
) -> DataFrame:
    """Return each distinct `pre_token` with its corpus `frequency` and its token count, `n_pieces`."""

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bulk_tokenizer = BulkTokenizer(tokenizer.value)
        for batch in slice_batches(batches, TOKENIZER_SLICE_BYTES):
            counts = pc.value_counts(bulk_tokenizer.pre_tokens(batch["text"]).values)
            yield pa.record_batch(counts.flatten(), ["pre_token", "frequency"])

    @F.arrow_udf("int")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bulk_tokenizer = BulkTokenizer(tokenizer.value)
        for pre_tokens in batches:
            yield pa.array(
                map(bulk_tokenizer.n_pieces, pre_tokens.to_numpy(zero_copy_only=False)),
                pa.int32(),
            )

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_pre_tokens, "pre_token string, frequency long"
    )
    frequencies_df = partial_counts_df.groupBy("pre_token").agg(
        F.sum("frequency").alias("frequency")
    )
    return frequencies_df.withColumn("n_pieces", count_pieces("pre_token"))


def _select_most_frequent(lexicon_df: DataFrame, limit: int) -> DataFrame:
    """Select up to `limit` of the most frequent entries, using a histogram of a few hundred buckets to avoid a sort."""
    bucket = F.floor(F.log2("frequency") * 8)
    for bucket_id, n_entries in sorted(
        lexicon_df.groupBy(bucket).count().collect(), reverse=True
    ):
        limit -= n_entries
        if limit < 0:
            return lexicon_df.filter(bucket > bucket_id)
    return lexicon_df


def _count_common_tokens(
    texts_df: DataFrame, tokenizer: Broadcast[str], common_lookup: Broadcast[pa.Table]
) -> DataFrame:
    """Count each document's tokens from common pre-tokens, and return the other pre-tokens' frequencies in `rare`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bulk_tokenizer = BulkTokenizer(tokenizer.value)
        common_pre_tokens, common_piece_counts = (
            column.combine_chunks() for column in common_lookup.value.columns
        )
        for batch in slice_batches(batches, TOKENIZER_SLICE_BYTES):
            pre_tokens, doc_indices = flatten_lists(
                bulk_tokenizer.pre_tokens(batch["text"])
            )
            encoded = pre_tokens.dictionary_encode()
            packed_keys, frequencies = np.unique(
                doc_indices << 32 | encoded.indices.to_numpy(), return_counts=True
            )
            doc_indices = packed_keys >> 32
            codes = packed_keys & 0xFFFFFFFF
            piece_counts = (
                common_piece_counts.take(
                    pc.index_in(encoded.dictionary, common_pre_tokens)
                )
                .fill_null(0)
                .to_numpy()[codes]
            )
            is_rare = piece_counts == 0
            rare_entries = [
                encoded.dictionary.take(codes[is_rare]),
                frequencies[is_rare],
            ]
            rare_entries = pa.StructArray.from_arrays(
                rare_entries, ["pre_token", "frequency"]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "common_tokens": np.bincount(
                        doc_indices, frequencies * piece_counts, len(batch)
                    ).astype(np.int64),
                    "rare": to_list_array(
                        rare_entries, doc_indices[is_rare], len(batch)
                    ),
                }
            )

    schema = "doc_id long, n_bytes long, common_tokens long, rare array<struct<pre_token: string, frequency: long>>"
    return texts_df.mapInArrow(count_partition, schema)
