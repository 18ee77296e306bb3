"""Document-level text counts and the derived ratios used by quality rules."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from moundwatch.llm.arrays import to_flat_bytes, flatten_lists, slice_texts, split_words

# The byte values included in each count. A code point is counted by its UTF-8 lead byte.
_BYTE_CLASSES = {
    "word_chars": bytes(
        byte
        for byte in range(256)
        if not (bytes([byte]).isspace() or 0x80 <= byte < 0xC0)
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_stops": b".!?",
}
COUNT_FIELDS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_BYTE_CLASSES,
)
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def text_counts(text: Column) -> Column:
    """Return a struct of the `COUNT_FIELDS` for a non-null text column.

    Words are split on ASCII whitespace. `n_lines` counts non-blank lines, and `n_dup_lines` counts those that duplicate
    an earlier line. `n_repeat_words` counts the words covered by word trigrams that occur more than once.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNT_FIELDS))
    def count_texts(texts: pa.Array) -> pa.Array:
        batch_counts = [
            _word_counts(batch) | _line_counts(batch) | _byte_counts(batch)
            for batch in slice_texts(texts)
        ]
        return pa.StructArray.from_arrays(
            [
                np.concatenate([counts[name] for counts in batch_counts])
                for name in COUNT_FIELDS
            ],
            COUNT_FIELDS,
        )

    # Mark the UDF nondeterministic, or Catalyst would inline it into any filter on its result and evaluate it twice.
    return count_texts.asNondeterministic()(text)


def text_measures(counts: Column) -> dict[str, Column]:
    """Derive named metrics from a `text_counts` struct. A ratio with a zero denominator is 0."""
    ratios = {
        name: counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        for name, (numerator, denominator) in _RATIOS.items()
    }
    return ratios | {"n_words": counts["n_words"].cast("double")}


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words, text_indices = split_words(texts)
    vocab_size = len(words.dictionary)
    word_ids = words.indices.to_numpy()
    # Factorize (text, word) pairs, then bigrams, so that trigram keys are collision-free and fit in 64 bits.
    unigram_ids, unigram_keys = pd.factorize(text_indices * vocab_size + word_ids)
    bigram_ids, _ = pd.factorize(unigram_ids[:-1] * vocab_size + word_ids[1:])
    trigram_starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    repeat_starts = trigram_starts[
        pd.Series(
            bigram_ids[trigram_starts] * vocab_size + word_ids[trigram_starts + 2]
        )
        .duplicated(keep=False)
        .to_numpy()
    ]
    in_repeated_trigram = np.zeros(len(word_ids), dtype=bool)
    in_repeated_trigram[repeat_starts[:, None] + np.arange(3)] = True
    return {
        "n_words": np.bincount(text_indices, minlength=len(texts)),
        "n_distinct_words": np.bincount(
            unigram_keys // max(vocab_size, 1), minlength=len(texts)
        ),
        "n_repeat_words": np.bincount(
            text_indices[in_repeated_trigram], minlength=len(texts)
        ),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines, text_indices = flatten_lists(pc.split_pattern(texts, "\n"))
    non_blank = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    keys = (text_indices << 32 | lines.dictionary_encode().indices.to_numpy())[
        non_blank
    ]
    duplicate_keys = keys[pd.Series(keys).duplicated().to_numpy()]
    return {
        "n_lines": np.bincount(keys >> 32, minlength=len(texts)),
        "n_dup_lines": np.bincount(duplicate_keys >> 32, minlength=len(texts)),
    }


def _byte_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_flat_bytes(texts)
    raw_bytes = data.tobytes()
    non_empty = np.diff(offsets) > 0
    counts = {}
    for name, byte_class in _BYTE_CLASSES.items():
        flags = np.frombuffer(
            raw_bytes.translate(bytes(byte in byte_class for byte in range(256))),
            np.uint8,
        )
        counts[name] = np.zeros(len(texts), dtype=np.int64)
        counts[name][non_empty] = np.add.reduceat(
            flags, offsets[:-1][non_empty], dtype=np.uint32
        )
    return counts
