"""Approximate nearest neighbour search using a permutation index.

The first pivots serve as centroids, and each vector is assigned to the posting list of its nearest centroid (the `home`
column). Large lists are hash-partitioned by id into shards of bounded size, each with its own inverted index over the
pivots. A query probes only the lists of its nearest centroids, ranks their vectors by Spearman footrule distance, and
reranks the top candidates by exact distance. The probe count and rerank fraction are tuned against the exact neighbours
of a sample of the queries.
"""

import json
import math
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundwatch.llm.arrays import to_binary_array
from moundwatch.llm.frames import with_join_hint, stored
from moundwatch.llm.permutations import (
    InvertedIndex,
    find_nearest_pivots,
    smallest_k_indices,
    select_farthest_pivots,
)
from moundwatch.operators.groups import keep_first_per_group, top_n_per_group
from moundwatch.operators.lookups import literal_table

_POSTING_LIST_KEY = ["length", "home"]
_HEADER_SCHEMA = "spaces array<struct<length int, pivots binary, list_sizes array<long>>>, settings string"
_SHARD_TYPES = {
    "ids": "<i8",
    "vectors": "<f8",
    "bounds": "<i4",
    "members": "<i4",
    "ranks": "<i2",
}
_SHARD_SCHEMA = "length int, home long, shard long, " + ", ".join(
    f"{name} binary" for name in _SHARD_TYPES
)
_ROUTED_SCHEMA = (
    "id long, vector array<double>, length int, prefix binary, home long, probe long"
)
_HIT_SCHEMA = (
    "length int, query_id long, vec_id long, score double, probe long, depth double"
)
_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching a permutation index.

    Up to `n_pivots` pivots are selected from a hash-based sample of `pivot_sample` vectors, and each vector is indexed
    under its `prefix_length` nearest pivots. There is about one centroid per `list_rows` vectors, capped at the number
    of pivots. A shard holds about `shard_bytes` of vectors and postings, and each task runs about `block_queries`
    queries against it.

    Searches are tuned to `target_recall` on a hash-based sample of at most `tuning_queries` queries. A vector length
    falls back to exact search if its queries are only partly sampled and the sample has fewer than
    `min_tuning_queries` of them.
    """

    n_pivots: int = 1024
    pivot_sample: int = 2048
    prefix_length: int = 128
    list_rows: int = 1024
    shard_bytes: int = 8 * 2**20
    block_queries: int = 4096
    target_recall: float = 0.97
    tuning_queries: int = 200
    min_tuning_queries: int = 30
    seed: int = 0


class SearchParams(NamedTuple):
    """The number of posting lists a query probes (`n_probes`) and the fraction of each shard it reranks."""

    n_probes: int
    rerank_share: float


EXACT_SEARCH = SearchParams(2**15, 1.0)
# Maps each vector length to (pivots, posting list size per centroid). These are plain tuples because executors without
# this package installed cannot unpickle a custom class from a broadcast variable.
_SpacesByLength = dict[int, tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class PermutationIndex:
    """An index over the valid rows of a DataFrame with `vec_id` and `embedding` columns.

    Vectors of each length are indexed separately, and a query only matches vectors of its own length. Rows with a null
    id are dropped, as are vectors that are null, empty or all zeros, or contain a null or non-finite component. Rows
    are deduplicated by id, keeping the lexicographically smallest vector. Other columns are ignored. The same rules
    apply to queries, and empty input on either side produces an empty result.
    """

    shards: DataFrame
    spaces: Broadcast[_SpacesByLength]
    settings: IndexSettings

    @classmethod
    def build(
        cls, embeddings: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> Self:
        """Select pivots and index every vector. Unless saved, the index lasts only as long as the application."""
        if not 1 <= settings.prefix_length <= settings.n_pivots < 2**15:
            raise ValueError(
                "There must be fewer than 32,768 pivots, and no fewer than a prefix holds."
            )
        vectors = stored(_select_valid_vectors(embeddings), "vectors")
        broadcast = embeddings.sparkSession.sparkContext.broadcast
        samples = dict(
            _group_by_length(
                _sample_vectors(vectors, settings.pivot_sample, settings.seed).toArrow()
            )
        )
        spaces = {}
        for length, n_vectors in (
            vectors.filter(F.col("length").isin(*samples))
            .groupBy("length")
            .count()
            .collect()
        ):
            pivots = select_farthest_pivots(
                _vector_matrix(samples[length]), settings.n_pivots
            )
            n_centroids = min(math.ceil(n_vectors / settings.list_rows), len(pivots))
            spaces[length] = pivots, np.zeros(n_centroids, dtype=np.int64)

        def build_shard(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("id")
            inverted_index = InvertedIndex.post(_prefix_matrix(rows), settings.n_pivots)
            shard_arrays = {
                "ids": rows["id"].to_numpy(),
                "vectors": _vector_matrix(rows),
                **inverted_index._asdict(),
            }
            packed = {
                name: [shard_arrays[name].astype(dtype, copy=False).tobytes()]
                for name, dtype in _SHARD_TYPES.items()
            }
            return pa.table(
                {name: rows[name][:1] for name in (*_POSTING_LIST_KEY, "shard")}
                | packed
            )

        routed_vectors = stored(
            _route_vectors(
                vectors, broadcast(spaces), settings, {}, SearchParams(1, 0.0), 0
            ),
            "homed-vectors",
        )
        list_counts = stored(
            routed_vectors.groupBy(_POSTING_LIST_KEY).count(), "pivot-lists"
        )
        for length, centroid_id, n_vectors in list_counts.filter(
            F.col("length").isin(*spaces)
        ).collect():
            _, list_sizes = spaces[length]
            list_sizes[centroid_id] = n_vectors
        n_shards = F.ceil(
            F.col("count")
            * (8 * F.col("length") + 6 * settings.prefix_length)
            / settings.shard_bytes
        )
        sharded_vectors = routed_vectors.join(
            with_join_hint(list_counts), _POSTING_LIST_KEY
        ).withColumn("shard", F.pmod(F.xxhash64("id"), n_shards))
        shards = sharded_vectors.groupBy(*_POSTING_LIST_KEY, "shard").applyInArrow(
            build_shard, _SHARD_SCHEMA
        )
        return cls(stored(shards, "permutation-index"), broadcast(spaces), settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index written by `save`. Only the header, which holds the pivots, is read eagerly."""
        header = spark.read.schema(_HEADER_SCHEMA).parquet(f"{path}/header").first()
        if header is None:
            raise ValueError(f"The index at {path} was not saved to the end.")
        spaces = {
            length: (
                np.frombuffer(pivots, "<f8").reshape(-1, length),
                np.array(list_sizes),
            )
            for length, pivots, list_sizes in header.spaces
        }
        shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
        return cls(
            shards,
            spark.sparkContext.broadcast(spaces),
            IndexSettings(**json.loads(header.settings)),
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory. The header is written last, so a partial index cannot be loaded."""
        spaces = [
            (length, pivots.astype("<f8").tobytes(), list_sizes.tolist())
            for length, (pivots, list_sizes) in self.spaces.value.items()
        ]
        header = literal_table(
            self.shards.sparkSession,
            [(spaces, json.dumps(asdict(self.settings)))],
            _HEADER_SCHEMA,
        )
        self.shards.write.parquet(f"{path}/shards", compression="zstd")
        header.write.parquet(f"{path}/header")

    def search(
        self, queries: DataFrame, k: int = 10, effort: SearchParams | None = None
    ) -> DataFrame:
        """Return each query's approximate `k` nearest neighbours as `query_id`, `rank`, `vec_id` and `score`.

        A query never matches its own id. The score is the exact Euclidean distance, with ties broken by the smaller id.
        If `effort` is omitted, it is chosen as in `tune`. However low the effort, a query gets `k` results as long as
        the index has enough vectors of its length.
        """
        query_vectors = stored(_select_valid_vectors(queries), "queries")
        neighbours = self._nearest(
            query_vectors,
            k,
            {} if effort else self._tuned(query_vectors, k),
            effort or EXACT_SEARCH,
        )
        return neighbours.select(
            "query_id", F.col("place").alias("rank"), "vec_id", "score"
        )

    def tune(self, queries: DataFrame, k: int = 10) -> dict[int, SearchParams]:
        """Return, for each vector length, the search parameters that reach the target recall on a query sample."""
        return self._tuned(stored(_select_valid_vectors(queries), "queries"), k)

    def recall(
        self, queries: DataFrame, k: int = 10, effort: SearchParams | None = None
    ) -> float | None:
        """Return the recall@k of `search` against exact search, or None if there are no true neighbours."""
        ground_truth = self.search(queries, k, EXACT_SEARCH).select(
            "query_id", "vec_id"
        )
        joined = ground_truth.join(
            self.search(queries, k, effort), ground_truth.columns, "left"
        )
        return joined.agg(F.avg(F.col("rank").isNotNull().cast("double"))).first()[0]

    def _tuned(self, query_vectors: DataFrame, k: int) -> dict[int, SearchParams]:
        """Tune the search parameters, splitting the allowed recall loss evenly between probe count and rerank depth."""
        sample = stored(
            _sample_vectors(
                query_vectors, self.settings.tuning_queries, ~self.settings.seed
            ),
            "tuning-queries",
        )
        ground_truth_by_length = dict(
            _group_by_length(self._nearest(sample, k, {}, EXACT_SEARCH).toArrow())
        )
        quantile = (1 + self.settings.target_recall) / 2
        params_by_length = {}
        for length, n_queries in (
            query_vectors.filter(F.col("length").isin(*ground_truth_by_length))
            .groupBy("length")
            .count()
            .collect()
        ):
            ground_truth = ground_truth_by_length[length]
            if len(ground_truth["query_id"].unique()) >= min(
                n_queries, self.settings.min_tuning_queries
            ):
                probe, depth = (
                    np.quantile(ground_truth[name], quantile, method="higher")
                    for name in ("probe", "depth")
                )
                params_by_length[length] = SearchParams(int(probe) + 1, float(depth))
        return params_by_length

    def _nearest(
        self,
        query_vectors: DataFrame,
        k: int,
        params_by_length: Mapping[int, SearchParams],
        default_params: SearchParams,
    ) -> DataFrame:
        probes = stored(
            _route_vectors(
                query_vectors,
                self.spaces,
                self.settings,
                params_by_length,
                default_params,
                k + 1,
            ),
            "visits",
        )
        n_blocks = F.ceil(F.count("*") / self.settings.block_queries).alias("n_blocks")
        last_shards = self.shards.groupBy(_POSTING_LIST_KEY).agg(
            F.max("shard").alias("last_shard")
        )
        tiling = with_join_hint(
            stored(
                probes.groupBy(_POSTING_LIST_KEY)
                .agg(n_blocks)
                .join(last_shards, _POSTING_LIST_KEY),
                "tiling",
            )
        )
        query_side = probes.join(tiling, _POSTING_LIST_KEY).withColumn(
            "block", F.pmod(F.xxhash64("id"), "n_blocks")
        )
        query_side = query_side.withColumn(
            "shard", F.explode(F.expr("sequence(0L, last_shard)"))
        )
        index_side = self.shards.join(tiling, _POSTING_LIST_KEY).withColumn(
            "block", F.explode(F.expr("sequence(0L, n_blocks - 1)"))
        )

        def search_tile(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            column_names = [column.split()[0] for column in _HIT_SCHEMA.split(",")]
            hits = [
                (
                    np.empty(0, np.int32),
                    *(np.empty(0, dtype) for dtype in (int, int, float, int, float)),
                )
            ]
            if shard.num_rows and query_block.num_rows:
                hits += _search_shard(
                    shard,
                    query_block,
                    k,
                    params_by_length.get(
                        shard["length"][0].as_py(), default_params
                    ).rerank_share,
                )
            return pa.table(
                [np.concatenate(column) for column in zip(*hits, strict=True)],
                column_names,
            )

        tile_key = [*_POSTING_LIST_KEY, "shard", "block"]
        index_side, query_side = (
            side.drop("n_blocks", "last_shard").groupBy(tile_key)
            for side in (index_side, query_side)
        )
        hits = index_side.cogroup(query_side).applyInArrow(search_tile, _HIT_SCHEMA)
        return top_n_per_group(hits, ["query_id"], ["score", "vec_id"], k)


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>").alias("vector")
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("id"), vector)
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return keep_first_per_group(
        vectors.filter(is_valid), ["id"], ["vector"]
    ).withColumn("length", F.size("vector"))


def _sample_vectors(vectors: DataFrame, sample_size: int, seed: int) -> DataFrame:
    return vectors.orderBy(F.xxhash64(F.lit(seed), "id")).limit(sample_size)


def _route_vectors(
    vectors: DataFrame,
    spaces: Broadcast[_SpacesByLength],
    settings: IndexSettings,
    params_by_length: Mapping[int, SearchParams],
    default_params: SearchParams,
    min_vectors: int,
) -> DataFrame:
    """Return one row per vector and probed posting list, with the vector's permutation `prefix`.

    Each vector is routed to its `n_probes` nearest centroids, and to more if needed until their lists hold at least
    `min_vectors` vectors in total. A length too rare to appear in the pivot sample has a single list.
    """

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start : start + _ROWS_PER_BATCH]
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
        )
        for length, rows in (
            group
            for chunk in chunks
            for group in _group_by_length(pa.Table.from_batches([chunk]))
        ):
            pivots, list_sizes = spaces.value.get(length) or (
                np.zeros((1, length)),
                np.zeros(1),
            )
            matrix = _vector_matrix(rows)
            n_probes = params_by_length.get(length, default_params).n_probes
            prefixes = (
                find_nearest_pivots(matrix, pivots, settings.prefix_length)
                .astype("<i2")
                .view(np.uint8)
            )
            centroid_ids = find_nearest_pivots(
                matrix,
                pivots[: len(list_sizes)],
                len(list_sizes) if min_vectors else n_probes,
            )
            n_preceding = (
                np.cumsum(list_sizes[centroid_ids], axis=1) - list_sizes[centroid_ids]
            )
            row_indices, probes = np.nonzero(
                (np.arange(centroid_ids.shape[1]) < n_probes)
                | (n_preceding < min_vectors)
            )
            packed = to_binary_array(
                prefixes.ravel(), np.arange(len(rows) + 1) * prefixes.shape[1]
            )
            rows_with_prefix = rows.append_column("prefix", packed)
            for indices in np.array_split(
                np.arange(len(row_indices)),
                math.ceil(len(row_indices) / (8 * _ROWS_PER_BATCH)),
            ):
                probed_centroids = pa.array(
                    centroid_ids[row_indices[indices], probes[indices]].astype(np.int64)
                )
                routed = rows_with_prefix.take(row_indices[indices]).append_column(
                    "home", probed_centroids
                )
                yield from routed.append_column(
                    "probe", pa.array(probes[indices])
                ).to_batches()

    return vectors.mapInArrow(route_batches, _ROUTED_SCHEMA)


def _search_shard(
    shard: pa.Table, queries: pa.Table, k: int, rerank_share: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each query's top `k` hits in a shard.

    A hit's `depth` is the fraction of the shard that must be reranked to find it.
    """
    shard_arrays = {
        name: np.frombuffer(shard[name][0].as_py(), dtype)
        for name, dtype in _SHARD_TYPES.items()
    }
    ids = shard_arrays.pop("ids")
    length = np.int32(shard["length"][0].as_py())
    vectors = shard_arrays.pop("vectors").reshape(-1, length)
    inverted_index = InvertedIndex(**shard_arrays)
    n_rerank = max(k + 1, math.ceil(rerank_share * len(ids)))
    columns = (
        queries["id"].to_numpy(),
        _vector_matrix(queries),
        _prefix_matrix(queries),
        queries["probe"].to_numpy(),
    )
    for query_id, query, prefix, probe in zip(*columns, strict=True):
        footrule = inverted_index.footrule(prefix, len(ids))
        candidates = smallest_k_indices(footrule, n_rerank)
        candidates = candidates[ids[candidates] != query_id]
        scores = np.sqrt(((vectors[candidates] - query) ** 2).sum(axis=1))
        top_k = smallest_k_indices(scores, k)
        sort_keys = footrule * len(ids) + np.arange(len(ids))
        depths = np.count_nonzero(
            sort_keys <= sort_keys[candidates[top_k], None], axis=1
        ) / len(ids)
        yield tuple(
            np.broadcast_arrays(
                length, query_id, ids[candidates[top_k]], scores[top_k], probe, depths
            )
        )


def _group_by_length(rows: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    lengths = rows["length"].to_numpy()
    return (
        (length, rows.filter(lengths == length))
        for length in np.unique(lengths).tolist()
    )


def _vector_matrix(rows: pa.Table) -> np.ndarray:
    return rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _prefix_matrix(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(rows["prefix"].to_pylist()), "<i2").reshape(
        len(rows), -1
    )
