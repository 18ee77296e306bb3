"""Mix sources by target weight into evenly sized, shuffled shards, using only built-in Spark functions.

Each source's documents are concatenated in random order, for as many passes as needed, and the resulting stream is
truncated at the source's word quota and split into blocks. A splitting tree allocates block counts to shards. Each
shard then takes its blocks from a permutation and is shuffled independently. Planning shuffles only counts and keys;
the text is joined in at the final step, if it is needed at all.
"""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundwatch.llm import frames
from moundwatch.llm.splitting_tree import split_quotas
from moundwatch.operators.lookups import literal_table
from moundwatch.operators.ordering import running_totals
from moundwatch.session import shuffle_partitions

log = logging.getLogger(__name__)

# Weights by source name, or a function that builds them from the source names (in code-point order, nulls last).
Weights = (
    Mapping[str | None, float]
    | Callable[[Sequence[str | None]], Mapping[str | None, float]]
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A prime larger than any block count, so multiplying by it modulo the block count is a permutation.
_STRIDE = 2**61 - 1
_SOURCE_SCHEMA = "source string, source_no int, source_size long, target double, quota long, n_blocks long"


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing.

    The mix contains `total_share` times the corpus word count, with at most `max_passes` passes over any source.
    Computing targets collects one row per source to the driver, so exceeding `max_sources` raises an error.
    """

    total_share: float = 1.0
    max_passes: int = 3
    block_words: int = 2048
    shard_blocks: int = 4096
    min_shards: int = 16
    max_sources: int = 50_000
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    `documents` has one row per input row, with `serial`, `doc_id`, `source`, `size`, `source_size` and `target`.
    `spans` has one row per sampled word span, with `shard`, `position` within the shard, `serial`, `pass_no`,
    `first_word` and `n_words`.
    """

    documents: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row with the number of words sampled from it (`taken`), including repeats."""
        words_taken = self.spans.groupBy("serial").agg(F.sum("n_words").alias("taken"))
        usage = self.documents.join(words_taken, "serial", "left").fillna({"taken": 0})
        return usage.select(
            "doc_id", "source", "size", "source_size", "target", "taken"
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of `docs` unsplit, once per pass that selects them, grouped by shard and shuffled.

        `docs` must be the input the plan was built from. Each document is assigned to the shard containing its middle
        word, so a source deviates from its target by at most half a document.
        """
        middle_offset = F.shiftright("size", 1) - F.col("first_word")
        assignments = self.spans.filter(
            (middle_offset >= 0) & (middle_offset < F.col("n_words"))
        ).select("key", "shard", "position")
        assigned_docs = frames.deduplicate_by_key(docs, _document_key()).join(
            frames.stored(assignments, "mix-places"), "key"
        )
        # Assign shards to partitions round-robin; hash partitioning would overload some and leave others empty.
        partitioned = assigned_docs.repartitionById(
            shuffle_partitions(docs.sparkSession), F.col("shard").cast("int")
        )
        return frames.unwrap_rows(partitioned.sortWithinPartitions("shard", "position"))


def mix_sources(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan a mix in which each source contributes its target word count, rounded to the nearest integer.

    Sizes are counts of words delimited by ASCII whitespace. The total is allocated to sources by weight, and any excess
    over a source's pass limit is redistributed to the others. Sources with no weight or no words are excluded. The plan
    is deterministic for the given rows and seed, regardless of row order or cluster configuration.

    A null text has size 0 and is never sampled, and a long text spans multiple blocks. Null is treated as a separate
    source. Rows with a null id and duplicate rows each count as a document. Other columns are ignored, and empty input
    produces an empty mix.
    """
    spark = docs.sparkSession
    word_count = (
        F.regexp_count(frames.text(), F.lit(_WORD_PATTERN)).cast("long").alias("size")
    )
    doc_sizes = docs.select(
        frames.doc_id(), _source_column(), word_count, _document_key().alias("key")
    )
    doc_sizes = frames.stored(
        doc_sizes.withColumn("serial", F.monotonically_increasing_id()), "sizes"
    )

    source_rows = _plan_sources(doc_sizes, weights, settings)
    sources = literal_table(spark, source_rows, _SOURCE_SCHEMA)
    source_lookup = F.broadcast(sources.withColumnRenamed("source", "name"))
    documents = doc_sizes.join(
        source_lookup, F.col("source").eqNullSafe(F.col("name"))
    ).drop("name")

    n_shards = max(
        settings.min_shards,
        math.ceil(sum(row[-1] for row in source_rows) / settings.shard_blocks),
    )
    # Force a sort-merge join: this has one row per block but derives from a tiny table, so Spark would broadcast it.
    block_shards = _assign_blocks_to_shards(sources, n_shards, settings.seed).hint(
        "merge"
    )
    spans = _split_into_blocks(documents, settings).join(
        block_shards, ["source_no", "block"]
    )
    random_order = [
        F.xxhash64(F.lit(settings.seed), "key", "pass_no", "block"),
        "serial",
    ]
    spans = spans.withColumn(
        "position",
        F.row_number().over(Window.partitionBy("shard").orderBy(*random_order)) - 1,
    )
    return MixPlan(documents, spans)


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: Fraction, max_passes: int
) -> list[Fraction]:
    """Allocate `total` by weight, capping each source at `max_passes` times its size and redistributing the excess."""
    targets, weights = [Fraction(0)] * len(sizes), list(map(Fraction, weights))
    if any(weight < 0 for weight in weights):
        raise ValueError("A source's weight cannot be negative.")
    remaining_weight = sum(weights)
    for index in sorted(
        (index for index, weight in enumerate(weights) if weight),
        key=lambda i: sizes[i] / weights[i],
    ):
        targets[index] = min(
            total * weights[index] / remaining_weight,
            Fraction(max_passes * sizes[index]),
        )
        total = total - targets[index]
        remaining_weight = remaining_weight - weights[index]
    return targets


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _document_key() -> Column:
    """Return a digest of the id, source and text. Rows with the same key are interchangeable in a mix."""
    return frames.digest(
        F.concat(F.to_json(F.struct(frames.doc_id(), _source_column())), frames.text())
    )


def _plan_sources(
    doc_sizes: DataFrame, weights: Weights, settings: MixSettings
) -> list[tuple]:
    source_sizes = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size"))
        .orderBy(F.asc_nulls_last("source"))
    )
    source_sizes = dict(source_sizes.limit(settings.max_sources + 1).collect())
    if len(source_sizes) > settings.max_sources:
        raise ValueError(
            f"There are more than {settings.max_sources} sources; group them or raise max_sources."
        )
    weights = weights(list(source_sizes)) if callable(weights) else weights
    if unweighted := [name for name in source_sizes if name not in weights]:
        log.warning(
            "%d sources, such as %r, have no weight and are left out of the mix",
            len(unweighted),
            unweighted[0],
        )
    total_words = Fraction(settings.total_share) * sum(source_sizes.values())
    source_weights = [weights.get(name, 0) for name in source_sizes]
    targets = compute_capped_targets(
        list(source_sizes.values()), source_weights, total_words, settings.max_passes
    )
    return [
        (
            name,
            source_no,
            source_sizes[name],
            float(target),
            round(target),
            -(-round(target) // settings.block_words),
        )
        for source_no, (name, target) in enumerate(
            zip(source_sizes, targets, strict=True)
        )
    ]


def _split_into_blocks(documents: DataFrame, settings: MixSettings) -> DataFrame:
    """Concatenate each source's documents in random order up to its quota, and split them at block boundaries."""
    pass_no = F.explode(
        F.sequence(F.lit(0), F.expr("(quota - 1) div source_size"))
    ).alias("pass_no")
    doc_passes = documents.filter("size > 0 and quota > 0").select(
        "source_no", "quota", "serial", "key", "size", pass_no
    )
    doc_passes = doc_passes.withColumn(
        "draw", F.xxhash64(F.lit(settings.seed), "pass_no", "key")
    )
    offsets = running_totals(
        doc_passes, ["source_no"], ["pass_no", "draw", "serial"], {"end": F.col("size")}
    )
    offsets = offsets.withColumns(
        {"begin": F.col("end") - F.col("size"), "end": F.least("end", "quota")}
    )
    offsets = offsets.filter("begin < end")

    block_size = settings.block_words
    block = F.explode(
        F.sequence(
            F.expr(f"begin div {block_size:d}"), F.expr(f"(end - 1) div {block_size:d}")
        )
    )
    span_start = F.greatest("begin", F.col("block") * block_size)
    span_end = F.least("end", (F.col("block") + 1) * block_size)
    span_cols = [
        (span_start - F.col("begin")).alias("first_word"),
        (span_end - span_start).alias("n_words"),
    ]
    return offsets.withColumn("block", block).select(
        "source_no", "block", "serial", "key", "size", "pass_no", *span_cols
    )


def _assign_blocks_to_shards(sources: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Return the `shard` for each `block` of each source.

    The splitting tree allocates slot ranges to shards, and an affine permutation maps each slot to a block.
    """
    shard_quotas = split_quotas(sources, n_shards, seed).hint("rebalance", "shard")
    slot = F.explode(
        F.sequence("first_slot", F.col("first_slot") + F.col("n_blocks") - 1)
    ).alias("slot")
    slots = shard_quotas.select("shard", "source_no", slot).join(
        F.broadcast(sources), "source_no"
    )
    permuted_slot = F.col("slot").cast("decimal(18)") * _STRIDE + F.xxhash64(
        F.lit(seed), "source_no"
    )
    return slots.select(
        "shard",
        "source_no",
        F.pmod(permuted_slot, "n_blocks").cast("long").alias("block"),
    )
