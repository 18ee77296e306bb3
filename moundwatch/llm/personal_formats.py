"""Regular expressions for personal data (PII): strict formats that need no context, and looser shapes that do.

Every pattern is possessive and only matches from the start of a run of its characters, so scanning takes linear time.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from moundwatch.llm import frames


class PiiFormat(NamedTuple):
    """A regex `pattern`, a validator for its matches, and a cheap prefilter (`hint`) that never skips a valid match."""

    pattern: str
    is_valid: Callable[[Column], Column]
    hint: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return value.rlike(r"\A(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}")


def _is_card_number(value: Column) -> Column:
    """Check for 13 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        # Double every second digit from the right and sum the digits of the product.
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), luhn_term
    )
    return F.length(_extract_digits(value)).between(13, 19) & (
        F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    )


FORMATS = {
    "email": PiiFormat(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        lambda text: text.contains("@"),
    ),
    "ip": PiiFormat(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _has_valid_octets,
        lambda text: text.rlike(r"\.[0-9]++\.[0-9]"),
    ),
    "card": PiiFormat(
        r"[0-9](?:[ -]?[0-9])++",
        _is_card_number,
        lambda text: text.rlike(r"[0-9](?:[ -]?[0-9]){12}"),
    ),
    "phone": PiiFormat(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
        lambda text: text.contains("+"),
    ),
}

# Values matching these shapes are candidate identifiers. Context patterns are learned separately for each shape.
SHAPES = {
    # name@host, including the obfuscated "[at]" and "(dot)" forms
    "address": r"[\w.%+-]++(?:@| ?[\[(](?i:at)[\])] ?)[\w-]++(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[\w-]++)*+",
    # Four dot-separated numbers, or hexadecimal groups with at least three colons
    "network": r"(?:[0-9]++(?:\.[0-9]++){3}|\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){3,7}+)(?!\w|\.[0-9])",
    # Seven or more digits, with optional separators
    "number": r"\+?\(?[0-9](?:(?:[ ./-]|\) ?| ?\()?[0-9]){6,}+\w*+",
    # Alphanumeric, with at least one letter and four consecutive digits
    "code": r"(?=[A-Za-z0-9-]*?[0-9]{4})(?=[0-9-]*+[A-Za-z])[A-Za-z0-9]++(?:-[A-Za-z0-9]++)*+",
}
MENTION_PATTERN = rf"(?<![\w.%+-])(?:{'|'.join(SHAPES.values())})"
# Prefilter: a text that does not match this contains no mention and no strict-format match.
ANY_HINT_PATTERN = r"[0-9@\[(](?:(?<=[0-9@])|(?i:at)[\])])"


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches, with `value`, `start`, `end` and the text `before` and `after`.

    Offsets are zero-based code points, with `end` exclusive. The surrounding text extends to the adjacent match.
    """

    def add_offsets(parts: Column) -> Column:
        values = parts["values"]
        n_values = F.size(parts["values"])
        before, after = (F.slice(parts["gaps"], start, n_values) for start in (1, 2))
        ends = frames.cumulative_sums(
            F.zip_with(
                before, values, lambda gap, value: F.length(gap) + F.length(value)
            )
        )
        zipped = F.arrays_zip(values, ends, before, after)
        matches = zipped.cast(
            "array<struct<value string, end long, before string, after string>>"
        )
        return F.transform(
            matches,
            lambda match: match.withField(
                "start", match["end"] - F.length(match["value"])
            ),
        )

    values = F.regexp_extract_all(text, F.lit(pattern), 0).alias("values")
    return frames.evaluate_once(
        F.struct(values, F.split(text, pattern).alias("gaps")), add_offsets
    )


def find_format_spans(text: Column) -> Column:
    """Return the valid matches of all `FORMATS` as `kind`, `start` and `end`, ordered by kind and then by offset."""

    def find_spans(kind: str, fmt: PiiFormat) -> Column:
        valid_matches = F.filter(
            find_matches(text, fmt.pattern), lambda match: fmt.is_valid(match["value"])
        )
        spans = F.transform(
            valid_matches,
            lambda match: F.struct(F.lit(kind), match["start"], match["end"]),
        )
        return F.when(
            fmt.hint(text),
            spans.cast("array<struct<kind string, start long, end long>>"),
        )

    spans_by_kind = F.array(*(find_spans(kind, fmt) for kind, fmt in FORMATS.items()))
    return F.when(
        text.rlike(ANY_HINT_PATTERN), F.flatten(F.array_compact(spans_by_kind))
    ).otherwise(F.array())


def detect_format(value: Column) -> Column:
    """Return the kind of the first format that fully matches and validates the value, or null."""
    conditions = {
        kind: _is_full_match(value, fmt.pattern) & fmt.is_valid(value)
        for kind, fmt in FORMATS.items()
    }
    return F.coalesce(
        *(F.when(condition, kind) for kind, condition in conditions.items())
    )


def detect_shape(value: Column) -> Column:
    """Return the name of the first shape in `SHAPES` that fully matches the value, or null."""
    return F.coalesce(
        *(
            F.when(_is_full_match(value, pattern), shape)
            for shape, pattern in SHAPES.items()
        )
    )


def _is_full_match(value: Column, pattern: str) -> Column:
    return value.rlike(rf"\A(?:{pattern})\z")
