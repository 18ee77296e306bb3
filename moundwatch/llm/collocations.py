"""Collocation mining based on the exact n-gram counts from `count_ngrams`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwatch.llm import frames
from moundwatch.llm.ngrams import NgramCountSettings, count_ngrams
from moundwatch.operators.lookups import broadcast_if_small
from moundwatch.operators.ordering import with_row_numbers

# These products fit in a 38-digit decimal for any count below 10^16.
_SCORE = "(CAST(a AS decimal(16)) * a * 1000000) div (CAST(l AS decimal(16)) * r)"


def mine_phrases(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    nested_percent: int = 50,
    sizes: NgramCountSettings = NgramCountSettings(),
) -> DataFrame:
    """Find phrases of 2 to `max_words` words occurring at least `min_count` times in a language and score cohesion.

    Returns `lang`, `phrase`, the phrase count `a`, the left and right counts `l` and `r` at its lowest-scoring split,
    the language's total word count `n`, and `score`, defined as `floor(1000000 * a * a / (l * r))`. Ties use the first
    split. A phrase is excluded if a longer frequent phrase containing it has at least `nested_percent` of its count.

    Nulls, long texts, duplicate rows, extra columns and empty input are handled as in `count_ngrams`.
    """
    counts = count_ngrams(docs, max_words, min_count, sizes)
    candidates = counts.frequencies.filter("length > 1").withColumnRenamed("count", "a")
    subphrases = (
        candidates.filter("length > 2")
        .withColumn("n_words", F.explode(F.expr("sequence(2, length - 1)")))
        .withColumn("last", F.explode(F.expr("sequence(n_words, length)")))
        .groupBy(
            F.expr(
                "substring_index(substring_index(phrase, ' ', last), ' ', -n_words)"
            ).alias("phrase"),
            "lang",
        )
        .agg(F.max("a").alias("longer"))
    )
    with_longer_counts = candidates.join(
        subphrases.hint("merge"), ["phrase", "lang"], "left"
    )
    non_nested = with_longer_counts.filter(
        100 * F.zeroifnull("longer") < nested_percent * F.col("a")
    )

    splits = non_nested.withColumn("k", F.explode(F.expr("sequence(1, length - 1)")))
    for side, n_words in (("l", "k"), ("r", "k - length")):
        part_counts = counts.frequencies.selectExpr(
            "phrase AS part", "lang", f"count AS {side}"
        ).hint("merge")
        splits = splits.withColumn(
            "part", F.expr(f"substring_index(phrase, ' ', {n_words})")
        ).join(part_counts, ["part", "lang"])
    scored_split = F.struct(F.expr(_SCORE).alias("score"), "k", "l", "r")
    weakest_splits = splits.groupBy("phrase", "lang", "a").agg(
        F.min(scored_split).alias("cut")
    )
    return weakest_splits.join(broadcast_if_small(counts.totals), "lang").selectExpr(
        "lang", "phrase", "a", "cut.l", "cut.r", "n_words AS n", "cut.score"
    )


def top_phrases(phrases: DataFrame, per_language: int) -> DataFrame:
    """Return the top `mine_phrases` results per language, with a 1-based `rank` by score, count, then UTF-8 order."""
    order_by = [F.desc("score"), F.desc("a"), "phrase"]
    ranked = with_row_numbers(
        frames.stored(phrases, "phrases"), ["lang"], order_by, "rank"
    )
    return ranked.filter(F.col("rank") <= per_language).select(
        "lang", "rank", *phrases.drop("lang").columns
    )
