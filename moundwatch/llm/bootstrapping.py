"""Pattern bootstrapping: propagate confidence from seed instances to their patterns, then to other matching instances.

Follows Agichtein and Gravano, "Snowball" (2000). Each round runs two joins over the edges of the bipartite graph.
Sums use partial aggregation, so very frequent patterns or instances do not skew the work onto a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwatch.llm.frames import stored
from moundwatch.operators.groups import keep_first_per_group

# Standard normal quantile for a one-sided 95% confidence bound.
_Z_SCORE = 1.645
_MIN_GROWTH = 0.01


@dataclass(frozen=True)
class BootstrapSettings:
    """Bootstrapping thresholds. A pattern is trusted for a kind if it meets both `min_support` and `min_confidence`.

    Support counts its known instances. Confidence is the Wilson lower bound on the fraction of its distinct instances
    with that kind, each weighted by its own confidence. Iteration stops early once total confidence stops increasing.
    """

    max_rounds: int = 3
    min_support: int = 5
    min_confidence: float = 0.6

    def __post_init__(self) -> None:
        if self.max_rounds < 1 or not 0.5 <= self.min_confidence < 1:
            raise ValueError(
                "There must be a round, and a confidence of at least 0.5, so that a pattern has one kind."
            )


@dataclass(frozen=True)
class BootstrapResult:
    """The trusted `patterns` and the `instances` they discovered, each with a `kind` and `confidence`."""

    patterns: DataFrame
    instances: DataFrame


def bootstrap(
    edges: DataFrame,
    seeds: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
) -> BootstrapResult:
    """Score a graph of `edges` (`pattern`, `instance`), starting from `seeds` (`instance`, `kind`).

    Seeds have a fixed confidence of 1, and a seed with several kinds uses the first alphabetically. Other instances
    inherit the kind and confidence of their best trusted pattern, so confidence decays with distance from the seeds.
    Edges are deduplicated, rows with nulls are ignored, and empty seeds produce an empty result.
    """
    seeds = (
        seeds.dropna(subset=["instance", "kind"])
        .groupBy("instance")
        .agg(F.min("kind").alias("kind"))
    )
    seeds = stored(seeds.withColumn("confidence", F.lit(1.0)), "seeds").hint("merge")
    edges = stored(
        edges.select("pattern", "instance").dropna().distinct(), "pattern-edges"
    )
    pattern_sizes = edges.groupBy("pattern").agg(F.count("*").alias("n_instances"))
    pattern_sizes = stored(
        pattern_sizes.filter(F.col("n_instances") >= settings.min_support),
        "pattern-sizes",
    ).hint("merge")

    labeled, total_confidence = seeds, 0.0
    for _ in range(settings.max_rounds):
        votes = edges.join(labeled.hint("merge"), "instance").groupBy("pattern", "kind")
        votes = votes.agg(
            F.count("*").alias("support"), F.sum("confidence").alias("weight")
        ).join(pattern_sizes, "pattern")
        scored = votes.withColumn(
            "confidence", _wilson_lower_bound(F.col("weight"), F.col("n_instances"))
        ).drop("weight")
        is_trusted = (F.col("support") >= settings.min_support) & (
            F.col("confidence") >= settings.min_confidence
        )
        patterns = stored(scored.filter(is_trusted), "trusted-patterns")

        candidates = edges.join(patterns.hint("merge"), "pattern").select(
            "instance", "kind", "confidence"
        )
        best_matches = keep_first_per_group(
            candidates, ["instance"], [F.desc("confidence"), "kind"]
        )
        instances = stored(
            best_matches.join(seeds, "instance", "anti"), "discovered-instances"
        )
        labeled = seeds.unionByName(instances)
        previous_total = total_confidence
        total_confidence = instances.agg(F.zeroifnull(F.sum("confidence"))).first()[0]
        if total_confidence - previous_total < _MIN_GROWTH:
            break
    return BootstrapResult(patterns, instances)


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the Wilson score lower bound, rounded so that floating-point summation order cannot affect results."""
    margin = _Z_SCORE * F.sqrt(
        F.greatest(successes * (trials - successes) / trials, F.lit(0.0))
        + _Z_SCORE**2 / 4
    )
    return F.round((successes + _Z_SCORE**2 / 2 - margin) / (trials + _Z_SCORE**2), 9)
