"""Detection and masking of personal data (PII), using only built-in Spark functions.

Values in a strict format, such as an email address or a card number with a valid checksum, are always detected. They
also serve as seeds for bootstrapping context patterns. If "call me on" is mostly followed by phone numbers, it also
identifies one in a local format; that number is then detected wherever it occurs and used to learn further patterns.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwatch.llm import frames
from moundwatch.llm.bootstrapping import BootstrapSettings, bootstrap
from moundwatch.llm.personal_formats import (
    ANY_HINT_PATTERN,
    FORMATS,
    MENTION_PATTERN,
    detect_format,
    find_format_spans,
    find_matches,
    detect_shape,
)
from moundwatch.operators.groups import keep_first_per_group

# Context window of each pattern, as (words before, words after) the mention.
_PATTERN_WORDS = ((1, 0), (2, 0), (3, 0), (0, 2), (1, 1))
_CONTEXT_CHARS = 64
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class DiscoveredIdentifiers:
    """The trusted `patterns`, readable as in "call me on <number>", and the `spans` they add to each `text_digest`."""

    patterns: DataFrame
    spans: DataFrame


def discover_identifiers(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DiscoveredIdentifiers:
    """Learn context patterns from the whole corpus and use them to detect identifiers that have no strict format.

    `seeds` can supply known identifiers as `value` and `kind` columns; the kind may be a new one, such as `passport`.
    Values are compared ignoring case and punctuation, and are stored only as digests. Duplicate texts count once.
    """
    mentions = _extract_mentions(docs)
    seed_instances = mentions.select("instance", "kind")
    if seeds is not None:
        user_seeds = seeds.select(
            _instance_key(F.col("value").cast("string")).alias("instance"), "kind"
        ).dropna()
        seed_instances = seed_instances.union(user_seeds)
    learned = bootstrap(_build_edges(mentions), seed_instances, settings)
    # Include the seeds so they are also detected where they appear without their strict format.
    identifiers = learned.instances.select(*seed_instances.columns).union(
        seed_instances.dropna()
    )
    instance_kinds = identifiers.groupBy("instance").agg(F.min("kind").alias("kind"))
    return DiscoveredIdentifiers(
        learned.patterns, _discovered_spans(mentions, instance_kinds)
    )


def recognise_identifiers(
    docs: DataFrame, patterns: DataFrame
) -> DiscoveredIdentifiers:
    """Detect identifiers with previously learned `patterns`, for batches that may be too small to learn from.

    A value gets the kind of its strict format, falling back to that of its highest-confidence pattern, and is then
    detected wherever it occurs in the batch. Pattern rows containing a null are ignored. With no patterns, only other
    occurrences of strict-format values are detected.
    """
    mentions = _extract_mentions(docs)
    valid_patterns = frames.stored(
        patterns.select("pattern", "kind", "confidence").dropna(), "given-patterns"
    )
    matched = (
        _build_edges(mentions)
        .join(frames.with_join_hint(valid_patterns), "pattern")
        .drop("pattern")
    )
    strict = mentions.select(
        "instance", "kind", F.lit(1.0).alias("confidence")
    ).dropna()
    instance_kinds = keep_first_per_group(
        matched.unionByName(strict), ["instance"], [F.desc("confidence"), "kind"]
    )
    return DiscoveredIdentifiers(
        patterns, _discovered_spans(mentions, instance_kinds.drop("confidence"))
    )


def find_personal_data(
    docs: DataFrame, discovered: DiscoveredIdentifiers | None = None
) -> DataFrame:
    """Add the columns `base_spans` (strict-format matches) and `spans` (all matches, including discovered ones).

    A span has a `kind` and zero-based `start` and `end` offsets in code points, with `end` exclusive. Spans may overlap
    and are sorted by kind (in `FORMATS` order, then by name) and then by start. `discovered` must come from a corpus
    that contains these texts; by default it is learned from `docs`.

    Null or empty text has no spans, and long text is scanned in full. All rows and columns are preserved, including
    duplicates and rows without an id; existing columns with an output name are overwritten. Empty input gives an empty
    result.
    """
    return frames.unwrap_rows(_with_spans(docs, discovered), "base_spans", "spans")


def mask_personal_data(
    docs: DataFrame, discovered: DiscoveredIdentifiers | None = None
) -> DataFrame:
    """Replace each span from `find_personal_data` with a placeholder such as `[EMAIL]`, keeping all rows and columns.

    Overlapping spans are merged and take the kind of the first. Text without spans, including null, is left unchanged.
    """

    def apply_masks(doc: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            raw_bytes = F.substr(
                doc["points"],
                (4 * start + 1).cast("int"),
                (4 * (end - start)).cast("int"),
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), raw_bytes), "UTF-32")

        def render_gap_and_mask(span: Column, prev_end: Column) -> Column:
            mask = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), mask),
            )

        # With starts and ends sorted independently, no span covers the text between the k-th end and the next start.
        sorted_spans = F.array_sort(
            doc["spans"], lambda a, b: F.signum(a["start"] - b["start"]).cast("int")
        )
        ends = F.array_prepend(F.sort_array(doc["spans"]["end"]), 0)
        tail = slice_text(F.array_max(ends), F.length(doc["points"]) / 4)
        return F.concat(
            F.array_join(F.zip_with(sorted_spans, ends, render_gap_and_mask), ""), tail
        )

    # UTF-32 has a fixed four bytes per code point, so each slice is taken by offset without rescanning the text.
    masked_text = frames.evaluate_once(
        F.struct(F.encode("text", "UTF-32").alias("points"), "spans"), apply_masks
    )
    row = F.col(frames.ROW_COLUMN)
    masked_row = row.withField(
        "text", F.when(F.size("spans") > 0, masked_text).otherwise(row["text"])
    )
    return frames.unwrap_rows(
        _with_spans(docs, discovered).withColumn(frames.ROW_COLUMN, masked_row)
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return each candidate identifier's text digest, offsets, `instance` key, strict-format `kind` and `patterns`."""

    def to_mention(match: Column) -> Column:
        fields = {
            "start": match["start"],
            "end": match["end"],
            "instance": _instance_key(match["value"]),
            "kind": detect_format(match["value"]),
            "patterns": _context_patterns(match),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    text = F.col("text")
    mentions_col = F.when(
        text.rlike(ANY_HINT_PATTERN),
        F.transform(find_matches(text, MENTION_PATTERN), to_mention),
    ).alias("mentions")
    by_text = docs.select(frames.text()).select(
        frames.digest(text).alias("text_digest"), mentions_col
    )
    # With plain `inline`, Spark would add a non-empty filter on the array, which would scan the text a second time.
    mentions = by_text.select("text_digest", F.inline_outer("mentions")).filter(
        F.isnotnull("instance")
    )
    return frames.stored(mentions, "mentions")


def _build_edges(mentions: DataFrame) -> DataFrame:
    return mentions.select(F.explode("patterns").alias("pattern"), "instance")


def _discovered_spans(mentions: DataFrame, instance_kinds: DataFrame) -> DataFrame:
    """Collect, per text, the mentions that have no strict format but whose instance is in `instance_kinds`."""
    instance_kinds = frames.stored(instance_kinds, "identifiers").hint("merge")
    matched = (
        mentions.filter(F.isnull("kind"))
        .drop("kind", "patterns")
        .distinct()
        .join(instance_kinds, "instance")
    )
    spans = matched.groupBy("text_digest").agg(
        F.collect_list(F.struct("kind", "start", "end")).alias("added")
    )
    return frames.stored(spans, "discovered-spans")


def _with_spans(docs: DataFrame, discovered: DiscoveredIdentifiers | None) -> DataFrame:
    def with_sort_key(span: Column) -> Column:
        kind_rank = F.nullif(
            F.array_position(F.lit(list(FORMATS)), span["kind"]), F.lit(0)
        )
        return F.struct(
            F.coalesce(kind_rank, F.lit(len(FORMATS) + 1)).alias("place"),
            span.alias("span"),
        )

    added_spans = frames.with_join_hint(
        (discovered or discover_identifiers(docs)).spans
    )
    text = F.col("text")
    scan_columns = {
        "text_digest": frames.digest(text),
        "base_spans": find_format_spans(text),
    }
    joined = (
        frames.wrap_rows(docs, frames.text())
        .withColumns(scan_columns)
        .join(added_spans, "text_digest", "left")
    )
    all_spans = F.sort_array(
        F.transform(F.concat("base_spans", "added"), with_sort_key)
    )["span"]
    return joined.withColumn("spans", F.coalesce(all_spans, "base_spans"))


def _instance_key(value: Column) -> Column:
    return frames.digest(
        F.regexp_replace(F.lower(value), r"[\[(](?:at|dot)[\])]|[^\p{L}\p{N}]", "")
    )


def _context_patterns(match: Column) -> Column:
    """Build a pattern from the mention's shape and neighbouring words for each context window that fits its line."""

    def build_patterns(context: Column) -> Column:
        before = context["before"]
        after = context["after"]
        patterns = []
        for n_before, n_after in _PATTERN_WORDS:
            words = (
                F.reverse(F.slice(before, 1, n_before)),
                context["slot"],
                F.slice(after, 1, n_after),
            )
            patterns.append(
                F.when(
                    (F.size(before) >= n_before) & (F.size(after) >= n_after),
                    F.concat_ws(" ", *words),
                )
            )
        return F.array_compact(F.array(*patterns))

    def extract_words(text: Column) -> Column:
        return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)

    before = F.substring_index(
        F.substring(match["before"], -_CONTEXT_CHARS, _CONTEXT_CHARS), "\n", -1
    )
    after = F.substring_index(F.substring(match["after"], 1, _CONTEXT_CHARS), "\n", 1)
    slot = F.concat(F.lit("<"), detect_shape(match["value"]), F.lit(">")).alias("slot")
    context = F.struct(
        F.reverse(extract_words(before)).alias("before"),
        slot,
        extract_words(after).alias("after"),
    )
    return frames.evaluate_once(context, build_patterns)
