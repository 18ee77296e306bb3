"""Near-duplicate detection using a multi-index Hamming join on MinHash signatures.

1. Compute a signature for every text, and collapse exact duplicates into one node.
2. Bucket the signatures so that any pair within the distance threshold shares a bucket (see `SignatureScheme`).
   Linking the close pairs in each bucket yields candidate clusters without shuffling any text.
3. Shuffle each text once, to its cluster, and verify pairs with close signatures on their full shingle sets.
   Exact upper bounds on similarity are checked first, to cheaply prune pages sharing a template (see `OverlapBounds`).
4. Compute connected components over the verified edges.

Steps 2 and 3 neither cap bucket sizes nor materialize all pairs in a bucket; see `link_within_groups`.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwatch.llm import arrays, frames
from moundwatch.llm.components import PairTest, connected_components, link_within_groups
from moundwatch.llm.overlap_bounds import OverlapBounds
from moundwatch.llm.signatures import SignatureScheme
from moundwatch.operators.groups import keep_first_per_group
from moundwatch.operators.lookups import broadcast_if_small

# Signatures are truncated to this many bit planes within buckets, which can add false positives but no false negatives.
_BUCKET_PLANES = 4


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for near-duplicate detection. Texts match when their Jaccard similarity is at least `min_percent`.

    Block sizes do not affect results. The byte limits bound memory per tile, and `text_block_rows` bounds the number of
    pairs when texts are short.
    """

    min_percent: int = 75
    scheme: SignatureScheme = SignatureScheme()
    signature_block_bytes: int = 2**17
    text_block_bytes: int = 2**20
    text_block_rows: int = 256


def find_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return `doc_id`, `text_digest`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    Each text is represented by its set of word shingles, after splitting on ASCII whitespace and lowercasing A-Z. A
    text shorter than the shingle size forms a single shingle. `component_id` is the smallest id in the connected
    component, and `kept` flags that canonical document.

    A text that is null or has no words has an empty set and matches nothing, not even its exact duplicates. Rows with
    the same id and text are treated as one document and get the same result. Null ids sort last, and different texts
    with the same id are ordered by digest, so each component keeps exactly one document. Long texts are hashed and
    compared without truncation. Other columns are ignored, and empty input produces an empty result.
    """
    texts = docs.select(frames.doc_id(), frames.text()).withColumn(
        "text_digest", frames.digest(F.col("text"))
    )
    signatures = _compute_signatures(texts, settings.scheme).withColumn(
        "node", F.monotonically_increasing_id()
    )
    signatures = frames.stored(signatures, "signatures")
    nodes = keep_first_per_group(
        signatures.filter("n_shingles > 0"),
        ["text_digest"],
        [F.asc_nulls_last("doc_id"), "node"],
    )
    nodes = frames.stored(nodes, "distinct-texts", n_rows := signatures.count())

    clusters = connected_components(find_similar_signatures(nodes, settings))
    candidates = frames.stored(
        nodes.join(clusters.withColumnRenamed("component", "group"), "node"),
        "clusters",
        n_rows,
    )
    components = connected_components(_verify_candidates(candidates, texts, settings))
    matched_docs = candidates.join(components, "node").select(
        "component", "doc_id", "text_digest"
    )
    matched_docs = frames.stored(matched_docs, "components", n_rows)
    canonical_docs = keep_first_per_group(
        matched_docs, ["component"], [F.asc_nulls_last("doc_id"), "text_digest"]
    )
    canonical_lookup = matched_docs.drop("doc_id").join(
        canonical_docs.select("component", _document_key().alias("keeper")), "component"
    )
    canonical_lookup = nodes.join(canonical_lookup, "text_digest", "left").withColumn(
        "keeper", F.coalesce("keeper", _document_key())
    )
    canonical_lookup = frames.stored(
        canonical_lookup.select("text_digest", "keeper"), "keepers", n_rows
    )

    canonical_key = F.coalesce("keeper", _document_key())
    result_cols = [
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == _document_key()).alias("kept"),
    ]
    return signatures.join(canonical_lookup, "text_digest", "left").select(
        "doc_id", "text_digest", "n_shingles", *result_cols
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return the documents that `find_near_duplicates` flags as `kept`, unmodified and with duplicate rows removed."""
    canonical_keys = (
        find_near_duplicates(docs, settings)
        .filter("kept")
        .select(_document_key().alias("key"))
        .distinct()
    )
    key = F.struct(frames.doc_id(), frames.digest(frames.text()).alias("text_digest"))
    return frames.unwrap_rows(
        frames.deduplicate_by_key(docs, key).join(canonical_keys, "key", "semi")
    )


def find_similar_signatures(
    nodes: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Run the Hamming join on `signature`, returning edges that connect all node pairs within the scheme's distance."""
    scheme = settings.scheme

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in pa.Table.from_batches([batch]).to_batches(max_chunksize=512):
                bucket_keys = scheme.keys(_signature_matrix(rows))
                node_ids = np.repeat(rows["node"].to_numpy(), bucket_keys.shape[1])
                yield pa.record_batch({"group": bucket_keys.ravel(), "node": node_ids})

    def make_pair_test(rows: pa.RecordBatch) -> PairTest:
        signatures = _signature_matrix(rows)
        return lambda left, right: scheme.are_close(
            signatures.take(left, axis=0), signatures.take(right, axis=0)
        )

    postings = (
        nodes.select("node", "signature")
        .hint("rebalance", "node")
        .mapInArrow(emit_postings, "group long, node long")
    )
    n_bytes = min(_BUCKET_PLANES, scheme.bits) * scheme.plane_bytes
    members = frames.stored(
        frames.filter_duplicate_keys(postings, "group"), "buckets"
    ).withColumn("n_bytes", F.lit(n_bytes))
    truncated_signatures = nodes.select(
        "node", F.substring("signature", 1, n_bytes).alias("signature")
    )
    return link_within_groups(
        members, truncated_signatures, make_pair_test, settings.signature_block_bytes
    )


def similarity_test(
    rows: pa.RecordBatch, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> PairTest:
    """Build a predicate that tests whether pairs of `rows` are near-duplicates, using their `signature` and `text`.

    Exact Jaccard similarity is computed only for pairs that pass the overlap bounds and the signature check.
    """
    scheme = settings.scheme
    signatures = _signature_matrix(rows)
    texts = rows["text"]
    get_shingles = cache(lambda index: scheme.shingles(texts[index].as_py()))
    bounds = OverlapBounds(*scheme.distinct_hashes(texts.cast(pa.string())), len(rows))

    def meets_threshold(left: int, right: int) -> bool:
        n_shared = len(get_shingles(left) & get_shingles(right))
        return 100 * n_shared >= settings.min_percent * (
            len(get_shingles(left)) + len(get_shingles(right)) - n_shared
        )

    def are_near_duplicates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mask = bounds.may_reach(left, right, settings.min_percent)
        if mask.any():
            mask[np.flatnonzero(mask)] = scheme.are_close(
                signatures[left[mask]], signatures[right[mask]]
            )
            mask[np.flatnonzero(mask)] = list(
                map(meets_threshold, left[mask].tolist(), right[mask].tolist())
            )
        return mask

    return are_near_duplicates


def _document_key() -> Column:
    return F.struct("doc_id", "text_digest")


def _signature_matrix(rows: pa.RecordBatch) -> np.ndarray:
    return arrays.to_flat_bytes(rows["signature"])[0].reshape(len(rows), -1)


def _compute_signatures(texts: DataFrame, scheme: SignatureScheme) -> DataFrame:
    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in arrays.slice_batches(batches):
            n_shingles, signatures = scheme.sign(rows["text"])
            packed = arrays.to_binary_array(
                signatures.ravel(), np.arange(len(rows) + 1) * signatures.shape[1]
            )
            yield rows.drop_columns("text").append_column(
                "n_shingles", n_shingles
            ).append_column("signature", packed)

    texts_with_size = texts.select(
        "doc_id", "text_digest", F.octet_length("text").alias("n_bytes"), "text"
    )
    return texts_with_size.mapInArrow(
        add_signatures,
        "doc_id long, text_digest binary, n_bytes int, n_shingles long, signature binary",
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return spanning edges that connect the verified near-duplicates within each candidate cluster."""
    candidate_keys = broadcast_if_small(
        candidates.select(_document_key().alias("key"), "node")
    )
    payloads = (
        texts.select(_document_key().alias("key"), F.col("text").cast("binary"))
        .join(candidate_keys, "key")
        .drop("key")
    )
    payloads = keep_first_per_group(payloads, ["node"], ["node"]).join(
        candidates, "node"
    )
    payloads = frames.stored(payloads.select("node", "signature", "text"), "texts")
    min_row_bytes = F.lit(settings.text_block_bytes / settings.text_block_rows)
    members = candidates.select(
        "group", "node", F.greatest("n_bytes", min_row_bytes).alias("n_bytes")
    )
    make_pair_test = partial(similarity_test, settings=settings)
    find_prunable = partial(_find_prunable_members, payloads, settings)
    return link_within_groups(
        members, payloads, make_pair_test, settings.text_block_bytes, find_prunable
    )


def _find_prunable_members(
    payloads: DataFrame, settings: NearDuplicateSettings, members: DataFrame
) -> DataFrame:
    """Return the members with too many unique shingles to be near-duplicates of each other.

    A shingle is unique if no other member of the group contains it. A member is returned if it would fall below the
    threshold even against a hypothetical copy that differs only in those shingles. For any two such members, the one
    with fewer unique shingles is no more similar to the other than to its own hypothetical copy.
    """

    def hash_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in arrays.slice_batches(batches):
            hashes, row_indices = settings.scheme.distinct_hashes(
                rows["text"].cast(pa.string())
            )
            rows_with_size = rows.select(["group", "node"]).append_column(
                "size", np.bincount(row_indices, minlength=len(rows))
            )
            yield rows_with_size.take(row_indices).append_column(
                "shingle", hashes.view(np.int64)
            )

    texts = members.join(payloads, "node").select("group", "node", "text")
    shingles = texts.mapInArrow(
        hash_shingles, "group long, node long, size long, shingle long"
    )
    agg_exprs = [
        F.min("node").alias("node"),
        F.min("size").alias("size"),
        F.count("*").alias("n_holders"),
    ]
    unique_shingles = (
        shingles.groupBy("group", "shingle")
        .agg(*agg_exprs)
        .filter("n_holders = 1")
        .groupBy("group", "node", "size")
    )
    below_threshold = f"100 * (size - count) < {settings.min_percent} * (size + count)"
    return unique_shingles.count().filter(below_threshold).select("group", "node")
