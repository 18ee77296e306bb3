"""Product quantisation of vectors to one byte per subvector, in integer arithmetic for bit-exact reproducibility.

Each training iteration is one full scan. Tasks assign subvectors to centroids through a `GridCellCache` and emit only
partial sums, so no vectors are shuffled and only the codebooks are collected to the driver.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moundwatch.llm import frames
from moundwatch.llm.grid_cells import GridCellCache
from moundwatch.operators.lookups import literal_table

_CODEBOOK_SCHEMA = "part int, entries array<array<long>>, scale long, n_cells long"
_COMPONENTS_PER_BATCH = 2**20


@dataclass(frozen=True)
class QuantizationSettings:
    """Product quantisation parameters.

    A component `x` becomes `floor(scale * x)`. Each of the `n_parts` subspaces has up to `n_entries` centroids and a
    grid of up to `n_cells` cells.
    """

    n_parts: int = 4
    n_entries: int = 256
    n_rounds: int = 4
    scale: int = 1024
    n_cells: int = 4096

    def __post_init__(self) -> None:
        if (
            min(self.n_parts, self.n_entries, self.scale, self.n_cells) < 1
            or self.n_entries > 256
        ):
            raise ValueError(
                "Parts, entries, scale and cells must each be at least 1, and entries must fit a byte."
            )


class _Assignment(NamedTuple):
    """Subvectors, their nearest centroids and squared errors. Each array is indexed by subspace, then row."""

    parts: np.ndarray
    nearest: np.ndarray
    errors: np.ndarray


@dataclass(frozen=True)
class Codebooks:
    """Product quantisation codebooks. `entries` holds integer centroids, indexed by subspace, centroid and dimension.

    Inputs have `vec_id` and `embedding` columns. Rows whose vector is null or has a null or non-finite component are
    dropped. All other rows are used, including duplicates and rows without an id. Vectors shorter than the total
    codebook width, including empty ones, are zero-padded. Components large enough to overflow 64-bit squared distances
    raise an error.
    """

    entries: np.ndarray
    scale: int
    n_cells: int

    @classmethod
    def fit(
        cls,
        embeddings: DataFrame,
        settings: QuantizationSettings = QuantizationSettings(),
    ) -> Self:
        """Train the codebooks by k-means with floored means, initialised from the vectors with the smallest ids.

        Null ids sort last and ties are broken by vector. The centroid of an empty cluster is left unchanged. The
        subvector length is derived from the longest vector, and empty input gives codebooks without centroids.
        """
        vectors = embeddings.filter(_is_valid_embedding()).select(
            F.col("vec_id").cast("long"), _embedding_as_vector()
        )
        seeds = (
            vectors.orderBy(F.asc_nulls_last("vec_id"), "vector")
            .limit(settings.n_entries)
            .toArrow()
        )
        max_length = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
        shape = (settings.n_parts, 0, math.ceil(max_length / settings.n_parts))
        centroids = _iter_subvector_batches(
            seeds["vector"].combine_chunks(), shape, settings.scale
        )
        codebooks = cls(
            np.hstack([np.zeros(shape, dtype=np.int64), *centroids]),
            settings.scale,
            settings.n_cells,
        )
        for _ in range(settings.n_rounds if seeds.num_rows else 0):
            codebooks = codebooks._improved(vectors.select("vector"))
        return codebooks

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load codebooks written by `save`."""
        rows = sorted(spark.read.schema(_CODEBOOK_SCHEMA).parquet(path).collect())
        return cls(
            np.array([row.entries for row in rows], dtype=np.int64),
            rows[0].scale,
            rows[0].n_cells,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks to a new Parquet directory, one row per subspace."""
        rows = [
            (part, entries, self.scale, self.n_cells)
            for part, entries in enumerate(self.entries.tolist())
        ]
        literal_table(spark, rows, _CODEBOOK_SCHEMA).coalesce(1).write.parquet(path)

    def encode(self, embeddings: DataFrame) -> DataFrame:
        """Add each vector's `code`, one nearest-centroid index byte per subvector, and its total squared `error`.

        Ties resolve to the lower index. All columns are preserved; existing columns with an output name are replaced.
        """
        assign = self._assigner()

        @F.arrow_udf("struct<code binary, error long>")
        def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for parts, nearest, errors in assign(batches):
                codes = pa.py_buffer(np.ascontiguousarray(nearest.T, dtype=np.uint8))
                codes = pa.Array.from_buffers(
                    pa.binary(len(parts)), parts.shape[1], [None, codes]
                ).cast(pa.binary())
                yield pa.StructArray.from_arrays(
                    [codes, errors.sum(axis=0)], ["code", "error"]
                )

        encoded = frames.wrap_rows(
            embeddings.filter(_is_valid_embedding()),
            encode_udf(_embedding_as_vector()).alias("coded"),
        )
        return frames.unwrap_rows(
            encoded.select(frames.ROW_COLUMN, "coded.*"), "code", "error"
        )

    def decode(self, code: Column) -> Column:
        """Reconstruct a vector from its code, on the original scale. A null code gives null."""
        centroids = self.entries / self.scale

        @F.arrow_udf("array<double>")
        def decode_udf(codes: pa.Array) -> pa.Array:
            n_parts, _, part_length = centroids.shape
            nearest = np.frombuffer(
                b"".join(codes.fill_null(bytes(n_parts)).to_pylist()), np.uint8
            )
            components = centroids[
                np.arange(n_parts), nearest.reshape(-1, n_parts)
            ].ravel()
            offsets = np.arange(len(codes) + 1, dtype=np.int32) * n_parts * part_length
            return pa.ListArray.from_arrays(offsets, components)

        return F.when(code.isNotNull(), decode_udf(code))

    def _improved(self, vectors: DataFrame) -> Self:
        assign = self._assigner()
        shape = np.add(self.entries.shape, (0, 0, 1))

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(shape, dtype=np.int64)
            for parts, nearest, _ in assign(batch["vector"] for batch in batches):
                with_counts = np.pad(parts, ((0, 0), (0, 0), (0, 1)), constant_values=1)
                slots = (np.arange(shape[0])[:, None] * shape[1] + nearest)[
                    ..., None
                ] * shape[2] + np.arange(shape[2])
                np.add.at(totals.ravel(), slots.ravel(), with_counts.ravel())
            nonzero_slots = np.flatnonzero(totals)
            yield pa.record_batch(
                {"slot": nonzero_slots, "total": totals.ravel()[nonzero_slots]}
            )

        slot_totals = (
            vectors.mapInArrow(sum_partition, "slot long, total long")
            .groupBy("slot")
            .sum("total")
            .toArrow()
        )
        totals = np.zeros(shape, dtype=np.int64)
        totals.put(*(column.to_numpy() for column in slot_totals.columns))
        sums, counts = totals[..., :-1], totals[..., -1:]
        return replace(
            self,
            entries=np.where(counts > 0, sums // np.maximum(counts, 1), self.entries),
        )

    def _assigner(self) -> Callable[[Iterator[pa.Array]], Iterator[_Assignment]]:
        return partial(
            _assign_codes, entries=self.entries, scale=self.scale, n_cells=self.n_cells
        )


def _assign_codes(
    batches: Iterator[pa.Array], entries: np.ndarray, scale: int, n_cells: int
) -> Iterator[_Assignment]:
    """Assign each subvector to its nearest centroid, reusing the grid caches across all batches of the task."""
    caches = None
    for parts in (
        parts
        for vectors in batches
        for parts in _iter_subvector_batches(vectors, entries.shape, scale)
    ):
        if not entries.size:
            raise ValueError(
                "Codebooks that were fitted on no vectors cannot encode any."
            )
        caches = caches or [GridCellCache(codebook, n_cells) for codebook in entries]
        matches = np.array(
            [cache.nearest(points) for cache, points in zip(caches, parts, strict=True)]
        )
        yield _Assignment(parts, matches[:, 0], matches[:, 1])


def _iter_subvector_batches(
    vectors: pa.Array, codebook_shape: tuple[int, ...], scale: int
) -> Iterator[np.ndarray]:
    """Yield size-limited batches of integer subvectors, indexed by subspace, row and dimension."""
    n_parts, _, part_length = codebook_shape
    width = n_parts * part_length
    batch_size = max(1, _COMPONENTS_PER_BATCH // width)
    for batch in (
        vectors[start : start + batch_size]
        for start in range(0, len(vectors), batch_size)
    ):
        lengths = batch.value_lengths().to_numpy()
        components = np.floor(batch.flatten().to_numpy() * scale)
        if lengths.max() > width:
            raise ValueError(
                f"A vector of {lengths.max()} components is longer than the codebooks' {width}."
            )
        # The grid extends beyond the centroids, so its distances can be several times those between vectors.
        if np.abs(components).max(initial=0) > math.sqrt(2**63 / width) / 4:
            raise ValueError(
                f"A component is too large for exact distances at the scale {scale}."
            )
        padded = np.zeros((len(batch), width), dtype=np.int64)
        padded[np.arange(width) < lengths[:, None]] = components
        yield padded.reshape(-1, n_parts, part_length).transpose(1, 0, 2)


def _embedding_as_vector() -> Column:
    return F.col("embedding").cast("array<double>").alias("vector")


def _is_valid_embedding() -> Column:
    """Check that all components are finite.

    For an array with a null element, the NaN check returns null rather than false, so that row is filtered out too.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = (F.array_min(vector) > -math.inf) & (F.array_max(vector) < math.inf)
    return ~F.array_contains(vector, math.nan) & F.coalesce(is_finite, F.lit(True))
