"""Parse CSV records whose schema can vary from row to row, and cast their fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's CSV reader silently pads short records and reads past unclosed quotes. To detect this, a sentinel is
# appended to each line: it is parsed as a separate field at the expected index only if the line is well formed.
_END_MARKER = "\x1eend\x1e"
_CSV_OPTIONS = {"escape": '"', "unescapedQuoteHandling": "STOP_AT_DELIMITER"}
# A line with more than `maxColumns` fields fails the whole job, so long lines have their fields counted first.
_SHORT_LINE_BYTES = 4096
_QUOTED_FIELD = r'(?<![^,])"(?:[^"]++|"")*+"'

_TIME_OF_DAY = (
    r"(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?"
)
_ISO_DATE = rf"\A *\d{{4}}-\d\d-\d\d(?:[ T]{_TIME_OF_DAY})? *\z"


def parse_csv_line(line: Column, n_fields: Column, max_fields: int) -> Column:
    """Parse a line expected to have `n_fields` fields (at most `max_fields`) into a struct of strings.

    Empty fields become null. Malformed input never fails the job: a long line with too many fields returns null.
    """
    n_delimiters = F.regexp_count(F.regexp_replace(line, _QUOTED_FIELD, ""), F.lit(","))
    parsable_line = F.when(
        (F.octet_length(line) <= _SHORT_LINE_BYTES) | (n_delimiters < n_fields), line
    )
    padded_line = F.concat(
        parsable_line,
        F.lit(f",{_END_MARKER}"),
        F.repeat(F.lit(","), max_fields - n_fields),
    )
    options = _CSV_OPTIONS | {"maxColumns": str(_SHORT_LINE_BYTES + 2 * max_fields + 2)}
    return F.from_csv(
        padded_line,
        ", ".join(f"field_{index} string" for index in range(max_fields + 1)),
        options,
    )


def is_complete_record(fields: Column, n_fields: Column) -> Column:
    """Check that an array of `parse_csv_line` fields came from exactly `n_fields` fields with no unclosed quotes."""
    return F.get(fields, n_fields) == _END_MARKER


def to_integer(text: Column) -> Column:
    """Parse an integer, allowing space padding and a trailing `.0`. Return null for anything else."""
    trimmed = F.rtrim(text)
    digits = F.when(
        trimmed.endswith(".0"), F.left(trimmed, F.length(trimmed) - 2)
    ).when(_has_numeric_suffix(text), text)
    return digits.try_cast("bigint")


def to_double(text: Column) -> Column:
    """Parse a decimal number, allowing space padding. Return null for anything else, including `NA` and `nan`."""
    is_hexadecimal = text.contains("x") | text.contains("X")
    return F.when(_has_numeric_suffix(text) & ~is_hexadecimal, text.try_cast("double"))


def to_date(text: Column) -> Column:
    """Parse an ISO date, ignoring an optional time component. Return null for anything else."""
    return F.when(
        text.rlike(_ISO_DATE), F.substring(F.ltrim(text), 1, 10).try_cast("date")
    )


def _has_numeric_suffix(text: Column) -> Column:
    """Check that the text ends in a digit or decimal point.

    This cheap pre-check avoids costly failed casts on non-numeric strings and rejects Java's `1f` and `1d` literals.
    """
    return F.lit("0123456789.").contains(F.substring(F.rtrim(text), -1, 1))
