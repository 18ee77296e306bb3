"""Convert chat logs to training text.

Chat logs often contain a snapshot of the full conversation after every exchange, which would duplicate early turns
in the training data. Rolling hashes of turn prefixes identify conversations that are a prefix of another. An anti-join
removes them, so only maximal conversations are rendered.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwatch.llm import frames
from moundwatch.operators.ordering import running_totals, total_column_name

_UNKNOWN_ROLE = "unknown"
_HASH_COLUMNS = ("hash_1", "hash_2")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: `opening`, role, `after_role`, text, `closing`, then `after_turn`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Deduplicate conversation snapshots and render the result. See `collapse_snapshots` and `render_chats`."""
    return render_chats(collapse_snapshots(turns), template)


def collapse_snapshots(turns: DataFrame) -> DataFrame:
    """Drop conversations that are a prefix of another, returning `conv_id`, 1-based `position`, `role` and `text`.

    `turns` must have `conv_id`, `turn`, `role` and `text`. Conversations are compared by their ordered roles and
    texts, not by their turn numbers. Among identical conversations, the one with the smallest ID is kept.

    Duplicate rows are dropped. Ties on turn number are broken by role and text, and null turn numbers sort last. A
    null role becomes `unknown` and a null text becomes an empty string. Rows with a null ID form one conversation,
    which is dropped in favor of any identical one. Other columns are ignored, and empty input returns an empty result.
    Conversations too long for one task are hashed in slices.
    """
    normalized = turns.select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("chat"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit(_UNKNOWN_ROLE)).alias("role"),
        frames.text(),
    )
    max_turns = normalized.groupBy("chat").count().agg(F.max("count")).first()[0] or 0
    order_by = [F.asc_nulls_last("turn"), "role", "text"]
    numbered = running_totals(
        normalized.distinct(), ["chat"], order_by, {"position": F.lit(1)}, max_turns
    )
    numbered = frames.stored(numbered, "turns")

    # A prefix hash is the sum of its turn hashes. Each turn hash includes the position, so the sum is order-sensitive.
    turn_hashes = {
        name: F.xxhash64(F.lit(name), "position", "role", "text").cast("decimal(20)")
        for name in _HASH_COLUMNS
    }
    hashed = numbered.withColumns(turn_hashes).drop("turn", "role", "text")
    rolling_hashes = running_totals(
        hashed,
        ["chat"],
        ["position"],
        {f"prefix_{name}": F.col(name) for name in turn_hashes},
        max_turns,
    )
    prefix_hash = F.struct(*(f"prefix_{name}" for name in turn_hashes)).alias("prefix")
    is_last_turn = (F.col("position") == F.col(total_column_name("position"))).alias(
        "is_whole"
    )
    prefixes = frames.stored(
        rolling_hashes.select("chat.conv_id", prefix_hash, is_last_turn),
        "turn-prefixes",
    )

    unique_chats = (
        prefixes.filter("is_whole")
        .groupBy("prefix")
        .agg(F.min("conv_id").alias("conv_id"))
    )
    maximal_chats = unique_chats.join(
        prefixes.filter("not is_whole").select("prefix").distinct(), "prefix", "anti"
    )
    deduplicated = numbered.join(
        maximal_chats.select(F.struct("conv_id").alias("chat")), "chat", "semi"
    )
    return deduplicated.select("chat.conv_id", "position", "role", "text")


def render_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Apply `template` to the output of `collapse_snapshots`, returning `conv_id`, `n_turns`, `text` and `loss_spans`.

    Each conversation becomes one row regardless of length, so like any document, its text must fit in a single task.
    `loss_spans` holds the 0-based `start` and `stop` code point offsets of each text from a trained role, including its
    closing marker. To prevent turn injection, markers in a role or text get a space after their first character.
    """
    header = F.concat(
        F.lit(template.opening),
        _escape_template_markers(F.col("role"), template),
        F.lit(template.after_role),
    )
    body = F.concat(
        _escape_template_markers(F.col("text"), template), F.lit(template.closing)
    )
    turn = F.struct(
        "position",
        F.concat(header, body, F.lit(template.after_turn)).alias("written"),
        F.when(F.col("role").isin(list(template.trained_roles)), F.length(body)).alias(
            "trained"
        ),
    )
    chats = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )

    def build_loss_span(span_length: Column, turn_end: Column) -> Column:
        stop = turn_end - len(template.after_turn)
        return F.when(
            span_length.isNotNull(),
            F.struct((stop - span_length).alias("start"), stop.alias("stop")),
        )

    turn_ends = frames.cumulative_sums(
        F.transform("turns.written", lambda turn_text: F.length(turn_text))
    )
    return chats.select(
        "conv_id",
        F.size("turns").alias("n_turns"),
        F.array_join("turns.written", "").alias("text"),
        F.array_compact(F.zip_with("turns.trained", turn_ends, build_loss_span)).alias(
            "loss_spans"
        ),
    )


def _escape_template_markers(value: Column, template: ChatTemplate) -> Column:
    for marker in (template.opening, template.closing):
        if re.fullmatch(r"\S\S+", marker):
            value = F.replace(value, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
    return value
