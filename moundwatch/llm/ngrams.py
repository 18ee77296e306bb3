"""Exact counts of the frequent word n-grams in a corpus, computed by merging counting quotient filters.

1. The texts are read once and stored as dictionary-encoded blocks, each with its own small dictionary.
2. Words too rare to be part of a frequent n-gram are pruned; a join assigns global ids to the rest.
3. Each block counts its n-grams in filters, one per shard of the permuted keys.
4. The filters of each shard are merged. A large corpus takes several merge steps, each with a bounded fan-out.

Nothing is broadcast. To avoid skew, a frequent n-gram is pre-aggregated to one counter per block, and keys are permuted
so that they are distributed evenly across shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwatch.llm import frames
from moundwatch.llm.arrays import (
    slice_batches,
    to_binary_array,
    lengths_to_offsets,
    to_flat_bytes,
)
from moundwatch.llm.quotient_filter import (
    NgramCodec,
    QuotientFilter,
    KeyCounts,
    merge_filters,
)
from moundwatch.operators.ordering import with_row_numbers

UNKNOWN_LANGUAGE = "und"
# Phrase delimiters end a text segment, which no n-gram crosses; word delimiters only separate words.
_PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_WORD_DELIMITERS = b" \t"

_BLOCK_SCHEMA = (
    "langs array<string>, words array<string>, counts array<long>, tokens binary"
)
_FILTER_KEY_COLUMNS = ("length", "shard", "origin")
_FILTER_TYPES = {
    name: "long" if name == "n_slots" else "binary" for name in QuotientFilter._fields
}
_FILTER_COLUMNS = dict.fromkeys(_FILTER_KEY_COLUMNS, "long") | _FILTER_TYPES
_FILTER_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _FILTER_COLUMNS.items())


@dataclass(frozen=True)
class NgramCountSettings:
    """Partitioning settings, none of which affect the counts.

    A block holds about `block_bytes` of text, a merge handles at most about `shard_ngrams` n-grams, and one merge step
    splits each filter into at most `2 ** fan_out_bits` filters.
    """

    block_bytes: int = 8 * 2**20
    shard_ngrams: int = 2**21
    fan_out_bits: int = 9


@dataclass(frozen=True)
class NgramCounts:
    """`frequencies` has `lang`, `phrase`, its `length` in words and its `count`; `totals` has `lang` and `n_words`."""

    frequencies: DataFrame
    totals: DataFrame


def count_ngrams(
    docs: DataFrame,
    max_length: int,
    min_count: int,
    settings: NgramCountSettings = NgramCountSettings(),
) -> NgramCounts:
    """Count every n-gram of 1 to `max_length` words that occurs at least `min_count` times within one `lang`.

    A-Z are lowercased. Texts are split into segments at `.,;:!?` and line breaks, and segments into words at spaces and
    tabs. N-grams may overlap but never cross a segment boundary. Null text is treated as empty, a null language becomes
    `und`, and a long text gets its own block. Duplicate rows are all counted, other columns are ignored, and empty
    input gives empty results.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_encode_block, slice_batches(batches, settings.block_bytes))

    lang = F.make_valid_utf8(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    ).alias("lang")
    blocks = docs.select(lang, frames.text()).mapInArrow(encode_blocks, _BLOCK_SCHEMA)
    blocks = frames.stored(
        blocks.withColumn("block", F.monotonically_increasing_id()), "word-blocks"
    )
    entries = blocks.select(
        "block", F.posexplode(F.arrays_zip("langs", "words", "counts"))
    ).selectExpr(
        "block",
        "pos AS entry",
        "col.langs AS lang",
        "col.words AS phrase",
        "col.counts AS count",
    )
    word_counts = frames.stored(
        entries.groupBy("lang", "phrase").agg(F.sum("count").alias("count")),
        "word-counts",
    )
    frequent_words = word_counts.filter(F.col("count") >= min_count)
    vocabulary = with_row_numbers(frequent_words, [], ["phrase", "lang"], "id").select(
        *frequent_words.columns, "id"
    )
    vocab_size, n_tokens = vocabulary.agg(
        F.count("*"), F.zeroifnull(F.sum("count"))
    ).first()

    frequencies = frequent_words.withColumn("length", F.lit(1))
    if vocab_size and max_length > 1:
        id_map = entries.join(vocabulary.hint("merge"), ["phrase", "lang"]).selectExpr(
            "block AS owner", "entry", "id"
        )
        codecs = {
            length: NgramCodec(length, vocab_size.bit_length())
            for length in range(2, max_length + 1)
        }
        plan = _MergePlan(
            codecs,
            _plan_merge_steps(
                n_tokens, min(codec.widths[0] for codec in codecs.values()), settings
            ),
            min_count,
        )
        frequencies = frequencies.unionByName(
            _decode_ngrams(plan.run(blocks, id_map), vocabulary, max_length)
        )
    totals = word_counts.groupBy("lang").agg(F.sum("count").alias("n_words"))
    return NgramCounts(frames.stored(frequencies, "ngram-counts"), totals)


@dataclass(frozen=True)
class _MergePlan:
    """A multi-step merge. A step of `n` bits shards filters by `n` more key bits and merges up to `2 ** n` origins."""

    codes: dict[int, NgramCodec]
    steps: list[int]
    min_count: int

    def run(self, blocks: DataFrame, id_map: DataFrame) -> DataFrame:
        """Return the `ids` and `count` of every frequent n-gram."""
        origin = F.pmod(F.xxhash64("block"), F.lit(2 ** sum(self.steps))).alias(
            "origin"
        )
        cogrouped = (
            blocks.select("block", "tokens", origin)
            .groupBy("block")
            .cogroup(id_map.groupBy("owner"))
        )
        result = cogrouped.applyInArrow(
            lambda block, block_vocab: self._count(block, block_vocab), _FILTER_SCHEMA
        )
        for step in range(1, len(self.steps) + 1):
            result = self._merged(result, step)
        return result

    def _count(self, block: pa.Table, block_vocab: pa.Table) -> pa.Table:
        tokens = np.frombuffer(block["tokens"][0].as_buffer(), "<i4")
        rows = []
        entry_to_id = np.zeros(len(tokens), dtype=np.int64)
        entry_to_id[block_vocab["entry"].to_numpy()] = block_vocab["id"].to_numpy()
        ids = entry_to_id[tokens >> 1]
        extends_ngram, starts = np.append(
            (tokens & 1 == 0) & (ids > 0), False
        ), np.flatnonzero(ids)
        for length, codec in self.codes.items():
            starts = starts[extends_ngram[starts + length - 1]]
            key_counts = KeyCounts.of(
                codec.permute([ids[starts + offset] for offset in range(length)])
            )
            rows += self._cut(key_counts, 0, length, 0, block["origin"][0].as_py())
        return _build_filter_table(rows)

    def _merged(self, filters: DataFrame, step: int) -> DataFrame:
        is_last = step == len(self.steps)

        def merge_group(group: pa.Table) -> pa.Table:
            length, shard, origin = (
                group[name][0].as_py() for name in _FILTER_KEY_COLUMNS
            )
            widths = self._widths(length, step)
            filter_rows = group.select(QuotientFilter._fields).to_pylist()
            key_counts = merge_filters(
                [QuotientFilter(**fields) for fields in filter_rows], widths
            )
            if not is_last:
                return _build_filter_table(
                    self._cut(key_counts, step, length, shard, origin)
                )
            is_frequent = key_counts.counts >= self.min_count
            top_limb, *lower_limbs = (limb[is_frequent] for limb in key_counts.keys)
            ids = np.column_stack(
                self.codes[length].restore(
                    [top_limb | np.uint64(shard << widths[0]), *lower_limbs]
                )
            )
            ngrams = pa.ListArray.from_arrays(
                np.arange(len(ids) + 1, dtype=np.int32) * length, ids.ravel()
            )
            return pa.table({"ids": ngrams, "count": key_counts.counts[is_frequent]})

        schema = "ids array<long>, count long" if is_last else _FILTER_SCHEMA
        return filters.groupBy(*_FILTER_KEY_COLUMNS).applyInArrow(merge_group, schema)

    def _cut(
        self, key_counts: KeyCounts, step: int, length: int, shard: int, origin: int
    ) -> list[tuple]:
        bits = self.steps[step]
        widths = self._widths(length, step + 1)
        return [
            (
                length,
                shard << bits | subshard,
                origin >> bits,
                *QuotientFilter.build(subshard_counts, widths),
            )
            for subshard, subshard_counts in key_counts.shards(widths[0] + bits, bits)
        ]

    def _widths(self, length: int, step: int) -> list[int]:
        top_width, *lower_widths = self.codes[length].widths
        return [top_width - sum(self.steps[:step]), *lower_widths]


def _plan_merge_steps(
    n_ngrams: int, key_bits: int, settings: NgramCountSettings
) -> list[int]:
    """Distribute the shard bits evenly across as few merge steps as the fan-out allows."""
    shard_bits = min((n_ngrams // settings.shard_ngrams).bit_length(), key_bits)
    n_steps = max(1, -(-shard_bits // settings.fan_out_bits))
    return [(shard_bits + step) // n_steps for step in range(n_steps)]


def _build_filter_table(rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        {
            name: pa.int64() if dtype == "long" else pa.binary()
            for name, dtype in _FILTER_COLUMNS.items()
        }
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def _encode_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Dictionary-encode a batch as one row. Each token is twice its entry index, plus 1 if it starts a segment."""
    data, offsets = to_flat_bytes(pc.ascii_lower(docs["text"]))
    class_table = np.zeros(256, dtype=np.uint8)
    class_table[list(_WORD_DELIMITERS)], class_table[list(_PHRASE_DELIMITERS)] = 1, 2
    byte_classes = np.frombuffer(
        data.tobytes().translate(class_table.tobytes()), np.uint8
    )
    in_word = byte_classes == 0
    continues_word = np.zeros(len(data) + 1, dtype=bool)
    continues_word[1:-1], continues_word[offsets] = in_word[1:] & in_word[:-1], False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    last_bytes = np.flatnonzero(in_word & ~continues_word[1:])
    word_offsets = np.searchsorted(starts, offsets)
    starts_segment = np.zeros(len(starts) + 1, dtype=bool)
    starts_segment[word_offsets] = starts_segment[
        np.searchsorted(starts, np.flatnonzero(byte_classes == 2))
    ] = True

    words = to_binary_array(
        data[in_word], lengths_to_offsets(last_bytes + 1 - starts)
    ).dictionary_encode()
    langs = docs["lang"].dictionary_encode()
    word_langs = np.repeat(
        langs.indices.to_numpy().astype(np.int64), np.diff(word_offsets)
    )
    entries = pa.array(word_langs << 32 | words.indices.to_numpy()).dictionary_encode()
    entry_indices = entries.indices.to_numpy()
    entry_keys = entries.dictionary.to_numpy()
    dictionary = {
        "langs": langs.dictionary.take(entry_keys >> 32),
        "words": words.dictionary.take(entry_keys & 2**32 - 1).cast(pa.string()),
        "counts": pa.array(np.bincount(entry_indices)),
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in dictionary.items()
    }
    return pa.record_batch(
        list_columns
        | {
            "tokens": [
                (2 * entry_indices + starts_segment[:-1]).astype("<i4").tobytes()
            ]
        }
    )


def _decode_ngrams(
    ngrams: DataFrame, vocabulary: DataFrame, max_length: int
) -> DataFrame:
    """Map word ids back to words. Ids are per language, so all words of an n-gram share one language."""
    word_cols = [f"word_{position}" for position in range(max_length)]
    for position, word_col in enumerate(word_cols):
        # N-grams too short for this position get salted join keys that match nothing, to avoid skew.
        join_key = F.coalesce(
            F.get("ids", position), -F.pmod(F.xxhash64("ids"), F.lit(2**31))
        )
        lookup = vocabulary.select(
            "id", F.col("phrase").alias(word_col), *([] if position else ["lang"])
        ).hint("merge")
        ngrams = ngrams.withColumn("id", join_key).join(lookup, "id", "left")
    return ngrams.select(
        "lang",
        F.concat_ws(" ", *word_cols).alias("phrase"),
        "count",
        F.size("ids").alias("length"),
    )
