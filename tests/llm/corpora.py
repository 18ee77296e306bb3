"""Small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundwatch.operators.lookups import literal_table

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = "row key place node serial size start count counts kept values scores host token draw a.b".split()
_SYLLABLES = "ka lo mi ren tu sha ve ön dri pé qua no bel is or um".split()
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "two\twords ",
    "ÄÖ İß no\u00a0break\u2003em\u3000wide\x85next\x1cfile \u00a0 x",
    "it's we'll I'M  don't 'tis '' 12,345.6 a1b2 -- ... \n\n\nend  \n",
    "a  <|endoftext|>b\n\n<|endoftext|> <|endoftext|><|endoftext| <b>",
    "日本語のテキスト。 カタカナ 😀😀 👩‍👩‍👧 e\u0301\x00nul",
    "ha " * 300,
    "a" * 700,
)


def generate_text(n_words: int, seed: object) -> str:
    """Generate random sentences. Texts from different seeds share no long passages."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices((" ", ", ", ". ", ".\n"), (24, 2, 2, 1))[0] for word in words
    ).strip()


def replace_random_words(text: str, n_edits: int, seed: object) -> str:
    """Replace `n_edits` randomly chosen words in the text."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build (ID, text) rows with nulls, special characters, a very long text, and duplicate rows, IDs and texts."""
    rows = list(enumerate(EDGE_CASE_TEXTS, start=-3))
    rows += [
        (20, generate_text(30_000, "long")),
        (21, generate_text(120, 1)),
        (21, generate_text(120, 1)),
        (22, generate_text(120, 1)),
    ]
    rows += [
        (23, generate_text(90, 2)),
        (23, generate_text(90, 3)),
        (None, generate_text(80, 4)),
        (None, generate_text(90, 2)),
        (None, None),
    ]
    return [*rows, (2**62, generate_text(70, 5))]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Build a three-partition DataFrame with extra columns that collide with the operators' internal column names."""
    df = literal_table(spark, rows, schema)
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    ).repartition(3)


def count_value_combinations(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in the given columns."""
    return Counter(map(tuple, df.select(*columns).collect()))
