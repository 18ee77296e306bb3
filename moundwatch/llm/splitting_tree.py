"""Sharing exact quotas among shards as a perfect shuffle would, from the counts alone and in built-in functions.

The root of a binary tree holds every source's quota of blocks. Each node deals its blocks to its two halves by one
multivariate hypergeometric draw, so every source keeps its total and every shard gets its exact size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwatch.llm.frames import evaluate_once, cumulative_sums
from moundwatch.session import shuffle_partitions

# A draw looks this many standard deviations around its mean; what lies beyond is below the precision of a double.
_MAX_STD_DEVS = 9


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Share `n_blocks` of each `source_no` among shards whose sizes differ by one block at most.

    Returns `shard`, `source_no`, `first_slot` and `n_blocks`. A source's slots count from 0 through the shards, so its
    ranges are disjoint. A node holds one entry per source, so the caller must bound the rows of `quotas`.
    """
    entry = F.struct("source_no", F.lit(0).cast("long").alias("first_slot"), "n_blocks")
    root = quotas.filter("n_blocks > 0").agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    nodes = root.select(
        F.lit(0).cast("long").alias("shard"),
        F.lit(n_shards).cast("long").alias("width"),
        "entries",
    )
    n_tasks = 1
    middle = (F.col("shard") + F.col("width") / 2) / n_shards
    for level in range((n_shards - 1).bit_length()):
        # Each node gets a task of its own until all tasks are in use; from there on a task keeps its subtrees.
        if n_tasks < (wanted := min(2**level, shuffle_partitions(quotas.sparkSession))):
            nodes = nodes.repartitionById(wanted, (middle * wanted).cast("int"))
            n_tasks = wanted
        nodes = _split_nodes(nodes, seed)
    return nodes.select("shard", F.inline("entries"))


def sample_hypergeometric(
    population: Column, marked: Column, drawn: Column, seed: Column
) -> Column:
    """How many marked items are among `drawn` of a `population`, as a function of `seed`.

    It walks the possible outcomes once, with each weight from the one before, and keeps a weighted reservoir of one.
    """
    share = marked / F.greatest(population, F.lit(1))
    reach = _MAX_STD_DEVS * (
        F.sqrt(F.least(drawn, population - drawn) * share * (1 - share)) + 1
    )
    low = F.greatest(
        F.lit(0), drawn + marked - population, F.floor(drawn * share - reach)
    )
    high = F.least(marked, drawn, F.ceil(drawn * share + reach))

    def state(weight: Column, total: Column, choice: Column) -> Column:
        return F.struct(
            weight.alias("weight"), total.alias("total"), choice.alias("choice")
        )

    def visit(so_far: Column, outcome: Column) -> Column:
        total = so_far["total"] + so_far["weight"]
        uniform = F.shiftrightunsigned(F.xxhash64(seed, outcome), 11) / 2.0**53
        growth = (
            (marked - outcome)
            / (outcome + 1)
            * (drawn - outcome)
            / (population - marked - drawn + outcome + 1)
        )
        choice = F.when(uniform * total < so_far["weight"], outcome).otherwise(
            so_far["choice"]
        )
        return state(so_far["weight"] * growth, total, choice)

    return F.aggregate(
        F.sequence(low, high),
        state(F.lit(1.0), F.lit(0.0), low),
        visit,
        lambda end: end["choice"],
    )


def sample_multivariate_hypergeometric(
    sizes: Column, drawn: Column, seed: Column
) -> Column:
    """How many items of each kind are among `drawn` of all, for an array of the kinds' `sizes`.

    One draw shares the items between the two halves of the kinds, and each half is shared out in the same way. That
    takes about one draw per kind, and builds the result by doubling instead of copying it for every kind.
    """

    def share_out(ends: Column) -> Column:
        n_kinds = F.size(ends)

        def items_before(kind: Column) -> Column:
            return F.coalesce(F.get(ends, F.least(kind, n_kinds) - 1), F.lit(0))

        def halve(counts: Column, level: Column) -> Column:
            def urn_of(n_drawn: Column, number: Column) -> Column:
                firsts = (
                    F.call_function("shiftleft", 2 * number + n_halves, level)
                    for n_halves in range(3)
                )
                low, middle, high = map(items_before, firsts)
                figures = F.struct(
                    high - low, middle - low, n_drawn, F.xxhash64(seed, level, number)
                )
                return figures.cast(
                    "struct<population long, marked long, drawn long, seed long>"
                )

            return F.flatten(F.transform(F.transform(counts, urn_of), _split_draws))

        levels = F.sequence(
            F.length(F.bin(F.greatest(n_kinds - 1, F.lit(1)))) - 1, F.lit(0)
        )
        return F.slice(
            F.aggregate(levels, F.array(drawn.cast("long")), halve), 1, n_kinds
        )

    return evaluate_once(cumulative_sums(sizes), share_out)


def _split_draws(urn: Column) -> Column:
    marked = sample_hypergeometric(
        urn["population"], urn["marked"], urn["drawn"], urn["seed"]
    )
    return evaluate_once(marked, lambda n: F.array(n, urn["drawn"] - n))


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node's range of shards in two. A node of one shard passes through as its own right half."""
    shard = F.col("shard")
    width = F.col("width")
    entries = F.col("entries")
    total = F.aggregate(
        "entries.n_blocks",
        F.lit(0).cast("long"),
        lambda so_far, n_blocks: so_far + n_blocks,
    )
    sized = nodes.withColumns({"half": F.shiftright(width, 1), "total": total})
    room = F.expr("(total div width) * half + least(total % width, half)")
    node_seed = F.xxhash64(F.lit(seed), shard, width)
    drawn = sized.withColumn(
        "left", sample_multivariate_hypergeometric(entries["n_blocks"], room, node_seed)
    )

    def child(first_shard: Column, n_shards: Column, shares: Column) -> Column:
        filled = F.filter(shares, lambda entry: entry["n_blocks"] > 0)
        return F.struct(
            first_shard.alias("shard"), n_shards.alias("width"), filled.alias("entries")
        )

    def remainder(entry: Column, n: Column) -> Column:
        return entry.withField("first_slot", entry["first_slot"] + n).withField(
            "n_blocks", entry["n_blocks"] - n
        )

    left = child(
        shard,
        F.col("half"),
        F.zip_with(entries, "left", lambda entry, n: entry.withField("n_blocks", n)),
    )
    right = child(
        shard + F.col("half"),
        width - F.col("half"),
        F.zip_with(entries, "left", remainder),
    )
    return drawn.select(F.inline(F.array(left, right))).filter("width > 0")
