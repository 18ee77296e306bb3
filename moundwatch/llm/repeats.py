"""Exact substring deduplication with run-length indexes, keeping only the first occurrence of each long passage.

A suffix array over the whole corpus would not fit on one machine, so the work is sharded by content:

1. Texts are split into segments around anchors (see `anchors`). A segment with a unique anchor has no duplicates.
2. The remaining segments are duplicate candidates (the `suspects` column). Identical segments are pre-aggregated to
   the earliest copy and partitioned by an anchor-based key (the `route` column), which co-locates all occurrences of
   a window. Routes that are too large for one task are split using longer anchors.
3. A run-length index is built for each shard, and its matching statistics identify the first occurrence of each
   window. Routes with a single segment skip this step because there is nothing to match against.
4. All other candidate windows are duplicates, and the bytes they cover are removed.

Hashes are used only for filtering and partitioning. Windows are compared for equality on their bytes.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwatch.llm import arrays, frames
from moundwatch.llm.anchors import Segments, anchor_length, find_segments
from moundwatch.llm.run_length_index import (
    MAX_SYMBOLS,
    SEPARATOR,
    mark_repeated_positions,
)
from moundwatch.session import max_broadcast_rows, shuffle_partitions

# Columns that identify a document and define the corpus sort order.
_DOCUMENT_KEY = ["place", "variant"]
_DOCUMENT_KEY_SCHEMA = "place long, variant long"
_SHARD_BYTES = 2**17
_MAX_DOCUMENT_POSITION = 2**63 - 1


def remove_repeats(
    docs: DataFrame, min_length: int = 100, max_route_bytes: int = 2**20
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that also starts earlier in the corpus.

    The corpus is ordered by document id, then by offset. Substrings never cross documents, may overlap, and are matched
    against the original input. For each input row, returns `doc_id`, `n_bytes`, the maximal `removed` spans (`start`
    and `stop` in UTF-8 bytes) and the `kept` bytes. A span boundary may split a multi-byte character; use
    `decode_kept_bytes` to get valid text. `max_route_bytes` bounds per-task memory and does not affect the result.

    Null text is treated as empty, and texts shorter than `min_length` are unchanged. Rows with the same id and text
    count as one document and all get the same result. Different texts with the same id are ordered by hash, and null
    ids sort last. Long texts are processed in full. Other columns are ignored, and empty input gives an empty result.
    """
    if not 4 * min_length <= max_route_bytes <= MAX_SYMBOLS:
        raise ValueError(
            f"max_route_bytes must lie between {4 * min_length} and {MAX_SYMBOLS}."
        )
    max_band_width = min_length - anchor_length(min_length) + 1
    texts = docs.select(frames.doc_id(), frames.text().cast("binary").alias("text"))
    texts = texts.withColumns(
        {
            "place": F.coalesce("doc_id", F.lit(_MAX_DOCUMENT_POSITION)),
            "variant": F.xxhash64("text"),
        }
    )

    candidate_spans = _filter_duplicate_anchors(
        _compute_anchor_spans(texts, min_length)
    )
    candidates = frames.stored(
        candidate_spans.groupBy(_DOCUMENT_KEY).agg(
            F.collect_set("span").alias("suspects")
        ),
        "suspects",
    )
    # A later exact duplicate of a text cannot contain a first occurrence, so avoid shuffling its segments.
    earliest_docs = texts.groupBy(frames.digest(F.col("text")), "variant").agg(
        F.min("place").alias("place")
    )
    segments = _extract_segments(
        texts.join(
            candidates.join(earliest_docs, _DOCUMENT_KEY, "semi"), _DOCUMENT_KEY
        ),
        min_length,
    )
    first_occurrences = _find_first_occurrences(
        _route_segments(segments, min_length, max_band_width, max_route_bytes),
        min_length,
    )
    first_occurrences = first_occurrences.groupBy(_DOCUMENT_KEY).agg(
        F.collect_list("span").alias("firsts")
    )
    spans_by_doc = frames.stored(
        candidates.join(first_occurrences, _DOCUMENT_KEY, "left"), "repeat-marks"
    )
    return _remove_repeated_bytes(
        texts.join(spans_by_doc, _DOCUMENT_KEY, "left"), min_length
    )


def decode_kept_bytes(kept_bytes: Column) -> Column:
    """Decode the kept bytes as UTF-8, substituting U+FFFD where a removed span split a character."""
    return F.make_valid_utf8(kept_bytes.cast("string"))


def _pack_spans(
    starts: np.ndarray, n_windows: np.ndarray, anchor_offsets: np.ndarray | int = 0
) -> np.ndarray:
    """Pack each span of windows into one integer to save space, since there is a span every few dozen corpus bytes."""
    return starts << 32 | n_windows << 16 | anchor_offsets


def _unpack_spans(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return spans >> 32, spans >> 16 & 0xFFFF, spans & 0xFFFF


def _take_document_keys(
    batch: pa.RecordBatch, row_indices: np.ndarray
) -> dict[str, pa.Array]:
    return {name: batch[name].take(row_indices) for name in _DOCUMENT_KEY}


def _compute_anchor_spans(texts: DataFrame, window_size: int) -> DataFrame:
    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            if blocks := list(
                find_segments(*arrays.to_flat_bytes(batch["text"]), window_size)
            ):
                segments = Segments(*map(np.concatenate, zip(*blocks, strict=True)))
                spans = _pack_spans(segments.starts, segments.n_windows, segments.leads)
                yield pa.record_batch(
                    {"anchor": segments.anchors, "span": spans}
                    | _take_document_keys(batch, segments.owners)
                )

    return texts.select(*_DOCUMENT_KEY, "text").mapInArrow(
        find_anchors, f"anchor long, span long, {_DOCUMENT_KEY_SCHEMA}"
    )


def _filter_duplicate_anchors(spans: DataFrame) -> DataFrame:
    """Return the spans whose anchor occurs more than once. Computing `spans` twice is cheaper than materializing it.

    An anchor is a hot key if it would fill a quarter of a task, so there are fewer than `max_hot_keys` of them. Hot
    keys are broadcast, and their spans are salted to spread them across shuffle partitions and avoid skew.
    """
    spark = spans.sparkSession
    duplicate_anchors = frames.stored(
        spans.groupBy("anchor").count().filter("count > 1"), "shared-anchors"
    )
    max_hot_keys = max(1, min(4 * shuffle_partitions(spark), max_broadcast_rows(spark)))
    n_candidates = duplicate_anchors.agg(F.zeroifnull(F.sum("count"))).first()[0]
    hot_keys = duplicate_anchors.filter(
        F.col("count") > n_candidates // max_hot_keys
    ).select("anchor", F.lit(True).alias("hot"))
    salted_key = F.when(F.col("hot"), F.xxhash64("span", *_DOCUMENT_KEY)).otherwise(
        F.col("anchor")
    )
    salted_spans = spans.join(F.broadcast(hot_keys), "anchor", "left").withColumn(
        "anchor", salted_key
    )
    return (
        salted_spans.join(duplicate_anchors.hint("merge"), "anchor", "left")
        .filter("hot OR count > 1")
        .select("span", *_DOCUMENT_KEY)
    )


def _extract_segments(texts: DataFrame, window_size: int) -> DataFrame:
    """Extract the bytes of each candidate segment. Spark's `substring` would copy the whole text for every segment."""

    def slice_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            data, offsets = arrays.to_flat_bytes(batch["text"])
            spans, row_indices = arrays.flatten_lists(batch["suspects"])
            starts, n_windows, anchor_offsets = _unpack_spans(spans.to_numpy())
            lengths = n_windows + window_size - 1
            for start, stop in arrays.chunk_ranges_by_size(
                arrays.lengths_to_offsets(lengths), arrays.SLICE_BYTES
            ):
                chunk = slice(start, stop)
                content = data[
                    arrays.concat_ranges(
                        offsets[row_indices[chunk]] + starts[chunk], lengths[chunk]
                    )
                ]
                segments = arrays.to_binary_array(
                    content, arrays.lengths_to_offsets(lengths[chunk])
                )
                columns = {
                    "segment": segments,
                    "lead": anchor_offsets[chunk].astype(np.int32),
                    "start": starts[chunk],
                }
                yield pa.record_batch(
                    columns | _take_document_keys(batch, row_indices[chunk])
                )

    schema = f"segment binary, lead int, start long, {_DOCUMENT_KEY_SCHEMA}"
    return texts.select(*_DOCUMENT_KEY, "text", "suspects").mapInArrow(
        slice_segments, schema
    )


def _route_segments(
    segments: DataFrame, window_size: int, band_width: int, max_route_bytes: int
) -> DataFrame:
    """Deduplicate segments to their earliest copy and assign a `route` partition key.

    Equal windows share a route, and each route is bounded in size. Oversized routes are repeatedly split into narrower
    bands. At width 1 a route holds a single window, so the loop always terminates.
    """
    routed_dfs = []
    while True:
        grouped = _split_into_bands(segments, window_size, band_width).groupBy(
            "route", "segment", "lead"
        )
        earliest = grouped.agg(
            F.min(F.struct(*_DOCUMENT_KEY, "start")).alias("earliest")
        )
        segments = frames.stored(
            earliest.select("route", "segment", "lead", "earliest.*"), "segments"
        )
        if band_width == 1:
            break
        route_sizes = segments.groupBy("route").agg(
            F.sum(F.length("segment") + 1).alias("load")
        )
        oversized_routes = frames.stored(
            route_sizes.filter(F.col("load") > max_route_bytes), "crowded-routes"
        )
        if oversized_routes.isEmpty():
            break
        routed_dfs.append(segments.join(oversized_routes, "route", "anti"))
        segments = segments.join(oversized_routes, "route", "semi")
        band_width = max(band_width // 8, 1)
    return reduce(DataFrame.unionByName, routed_dfs, segments)


def _split_into_bands(
    segments: DataFrame, window_size: int, band_width: int
) -> DataFrame:
    """Bucket each segment's windows by anchor offset, `band_width` offsets per band, and emit one sub-segment per band.

    The route is a hash of the band and the bytes common to all of its windows. Narrower bands hash more bytes.
    """
    segment = F.col("segment")
    anchor_offset = F.col("lead")
    n_windows = F.length(segment) - window_size + 1
    band = F.explode(
        F.sequence(
            F.floor((anchor_offset - n_windows + 1) / band_width),
            F.floor(anchor_offset / band_width),
        )
    )
    min_offset = (F.col("band") * band_width).cast("int")
    max_offset = F.least(
        min_offset + band_width - 1, F.lit(window_size - anchor_length(window_size))
    )
    first_window = F.greatest(anchor_offset - max_offset, F.lit(0))
    last_window = F.least(anchor_offset - min_offset, n_windows - 1)
    return segments.withColumn("band", band).select(
        F.xxhash64(
            "band",
            F.substring(
                segment,
                anchor_offset - min_offset + 1,
                window_size - max_offset + min_offset,
            ),
        ).alias("route"),
        F.substring(
            segment, first_window + 1, last_window - first_window + window_size
        ).alias("segment"),
        (anchor_offset - first_window).alias("lead"),
        (F.col("start") + first_window).alias("start"),
        *_DOCUMENT_KEY,
    )


def _find_first_occurrences(routed_segments: DataFrame, window_size: int) -> DataFrame:
    """Return the spans of candidate windows that have no earlier occurrence in the corpus."""

    def search_shard(shard: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = arrays.to_flat_bytes(shard["segment"])
        text = np.insert(data, offsets[1:], SEPARATOR)
        text_offsets = offsets + np.arange(len(offsets))
        is_window_start = _ranges_to_mask(
            text_offsets[:-1], text_offsets[1:] - window_size, len(text)
        )
        starts, stops = _mask_to_ranges(
            is_window_start & ~mark_repeated_positions(text, window_size)
        )
        row_indices = np.searchsorted(text_offsets, starts, side="right") - 1
        spans = _pack_spans(
            shard["start"].to_numpy()[row_indices] + starts - text_offsets[row_indices],
            stops - starts,
        )
        return pa.record_batch(
            {"span": spans} | _take_document_keys(shard, row_indices)
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches_by_key(
            batches, "route", "segment", arrays.SLICE_BYTES
        ):
            # Each window of a segment has the anchor at a different offset, so a single-segment route has no matches.
            is_route_start = arrays.run_start_mask(batch["route"].to_numpy())
            singletons = np.flatnonzero(
                is_singleton := is_route_start & np.roll(is_route_start, -1)
            )
            n_windows = (
                np.diff(arrays.to_flat_bytes(batch["segment"])[1]) - window_size + 1
            )
            yield pa.record_batch(
                {"span": _pack_spans(batch["start"].to_numpy(), n_windows)[singletons]}
                | _take_document_keys(batch, singletons)
            )
            yield from map(
                search_shard,
                arrays.slice_batches_by_key(
                    [batch.filter(~is_singleton)], "route", "segment", _SHARD_BYTES
                ),
            )

    sorted_segments = (
        routed_segments.drop("lead")
        .repartition("route")
        .sortWithinPartitions("route", *_DOCUMENT_KEY, "start")
    )
    return sorted_segments.mapInArrow(
        search_partition, f"span long, {_DOCUMENT_KEY_SCHEMA}"
    )


def _remove_repeated_bytes(texts: DataFrame, window_size: int) -> DataFrame:
    def mark_window_starts(spans: pa.Array, offsets: np.ndarray) -> np.ndarray:
        spans, row_indices = arrays.flatten_lists(spans)
        starts, n_windows, _ = _unpack_spans(spans.to_numpy())
        starts = starts + offsets[row_indices]
        return _ranges_to_mask(
            np.sort(starts), np.sort(starts + n_windows), offsets[-1]
        )

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            data, offsets = arrays.to_flat_bytes(batch["text"])
            starts, stops = _mask_to_ranges(
                mark_window_starts(batch["suspects"], offsets)
                & ~mark_window_starts(batch["firsts"], offsets)
            )
            stops = stops + window_size - 1
            row_indices = np.searchsorted(offsets, starts, side="right") - 1
            is_new_span = arrays.run_start_mask(row_indices) | (
                starts > np.roll(stops, 1)
            )
            starts = starts[is_new_span]
            stops = stops[np.roll(is_new_span, -1)]
            row_indices = row_indices[is_new_span]

            spans = pa.StructArray.from_arrays(
                [starts - offsets[row_indices], stops - offsets[row_indices]],
                ["start", "stop"],
            )
            kept_lengths = np.diff(offsets) - np.bincount(
                row_indices, stops - starts, len(batch)
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": np.diff(offsets),
                    "removed": arrays.to_list_array(spans, row_indices, len(batch)),
                    "kept": arrays.to_binary_array(
                        data[~_ranges_to_mask(starts, stops, len(data))],
                        arrays.lengths_to_offsets(kept_lengths),
                    ),
                }
            )

    schema = "doc_id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"
    return texts.select("doc_id", "text", "suspects", "firsts").mapInArrow(
        remove_spans, schema
    )


def _ranges_to_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by sorted, non-overlapping ranges."""
    boundaries = np.concatenate(([0], np.column_stack((starts, stops)).ravel(), [size]))
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def _mask_to_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop index of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
