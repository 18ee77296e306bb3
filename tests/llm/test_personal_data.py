"""Tests for personal data (PII) detection and masking. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from moundwatch.llm import queries
from moundwatch.llm.bootstrapping import BootstrapSettings, bootstrap
from moundwatch.llm.personal_data import (
    discover_identifiers,
    find_personal_data,
    mask_personal_data,
    recognise_identifiers,
)
from moundwatch.llm.personal_formats import MENTION_PATTERN, find_format_spans
from moundwatch.operators.lookups import literal_table
from moundwatch.sources.datasets import read_dataset
from tests.building import physical_plan
from tests.llm.corpora import make_edge_case_rows, documents, count_value_combinations


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + idx % 2), 10))
            for idx, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_FORMATS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
}
BOOTSTRAP_CORPUS = {
    **{n: f"Please call me on +1 (555) 010-{n:04} today" for n in range(100, 200)},
    **{
        n: f"call me on 555-{n:04}. Or try the front desk: 555-{n:04}"
        for n in range(200, 225)
    },
    **{n: f"Passport no. X{n}987, order {n}0000, ships soon" for n in range(300, 310)},
    400: "😀 front desk 020 7946 0000, order 7654321",
    401: "passport no K55512 and 555.0200 again",
    402: "\ufeffMail a.b@c.invalid\ufeff or 10.0.0.1@h.invalid, +4111 1111 1111 9",
}


def reference_spans(text):
    return [
        (kind, match.start(), match.end())
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def reference_bootstrap(edges, seeds, settings):
    labels, z = {instance: (kind, 1.0) for instance, kind in seeds}, 1.645
    for _ in range(settings.max_rounds):
        candidates = defaultdict(list)
        for pattern in {pattern for pattern, _ in edges}:
            members = {
                instance for edge_pattern, instance in edges if edge_pattern == pattern
            }
            for kind in {kind for _, kind in seeds}:
                scores = [
                    labels[member][1]
                    for member in members
                    if labels.get(member, [0])[0] == kind
                ]
                n = len(members)
                p = sum(scores) / n
                wilson_lower = (
                    p
                    + z * z / (2 * n)
                    - z * math.sqrt(p * (1 - p) / n + z * z / (4 * n * n))
                ) / (1 + z * z / n)
                if (
                    len(scores) >= settings.min_support
                    and wilson_lower >= settings.min_confidence
                ):
                    for instance in members - set(dict(seeds)):
                        candidates[instance].append((wilson_lower, kind))
        labels |= {
            instance: max(scored_kinds)[::-1]
            for instance, scored_kinds in candidates.items()
        }
    return {
        instance: (kind, pytest.approx(confidence))
        for instance, (kind, confidence) in labels.items()
        if confidence < 1
    }


@pytest.fixture(scope="module")
def story(spark):
    docs = documents(
        spark,
        [
            *BOOTSTRAP_CORPUS.items(),
            (400, BOOTSTRAP_CORPUS[400]),
            *make_edge_case_rows(),
        ],
    ).withColumn("added", F.lit(1))
    passport_seeds = [(f"x{n}987", "passport") for n in range(300, 310)] + [
        (None, "passport"),
        ("7654321", None),
    ]
    return docs, discover_identifiers(
        docs, literal_table(spark, passport_seeds, "value string, kind string")
    )


def test_format_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [
        *"@.+- ()_é😀\n",
        "a",
        "b.c",
        "@d.e",
        "1",
        "25",
        "256",
        "007",
        ".1.2",
        "+1",
        "555 0100",
        "4111111111111111",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(4000)]
    texts += [
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0" * 30 + "1.2.3.255",
        "9" * 40 + ".1.1.1",
    ]
    rows = (
        documents(spark, enumerate(texts))
        .select("text", find_format_spans(F.col("text")))
        .collect()
    )
    assert [list(map(tuple, spans)) for _, spans in rows] == [
        reference_spans(text) for text, _ in rows
    ]
    assert (
        min(
            Counter(span.kind for _, spans in rows for span in spans)[kind]
            for kind in REFERENCE_FORMATS
        )
        > 10
    )


def test_adversarial_texts_are_fully_scanned_in_linear_time(spark):
    units = ("a", "1", "1 ", "1.", "a.", "a@", "a-", "+1", "(", "f:", "x@y.z ")
    texts = [unit * (300_000 // len(unit)) + " and z@z.invalid" for unit in units]
    scan_exprs = F.array_max(
        find_format_spans(F.col("text"))["end"]
    ), F.regexp_extract_all("text", F.lit(MENTION_PATTERN), 0)
    result_df = documents(spark, enumerate(texts)).select(
        scan_exprs[0] == F.length("text"), F.element_at(scan_exprs[1], -1)
    )
    assert set(map(tuple, result_df.collect())) == {(True, "z@z.invalid")}


def test_bootstrap_scores_match_reference(spark):
    rng = random.Random(1)
    settings = BootstrapSettings(min_support=3, min_confidence=0.5)
    edges = [
        (f"p{start}", start + rng.randrange(30))
        for start in range(0, 200, 3)
        for _ in range(60)
    ]
    seeds = [(n, "email") for n in range(30)] + [(n, "phone") for n in range(190, 230)]
    edges_df = literal_table(
        spark, [*edges, (None, 5)], "pattern string, instance long"
    )
    learned = bootstrap(
        edges_df,
        literal_table(spark, [*seeds, (77, None)], "instance long, kind string"),
        settings,
    )
    expected, single_round = (
        reference_bootstrap(edges, seeds, config)
        for config in (settings, BootstrapSettings(1, 3, 0.5))
    )
    assert {
        row.instance: (row.kind, row.confidence) for row in learned.instances.collect()
    } == expected
    assert len(expected) > len(single_round) > 0


def test_context_patterns_find_new_identifiers_over_two_rounds_and_ignore_other_numbers(
    story,
):
    docs, discoveries = story
    patterns = dict(discoveries.patterns.select("pattern", "kind").collect())
    assert patterns["call me on <number>"] == patterns["front desk <number>"] == "phone"
    assert (
        patterns["passport no <code>"] == "passport"
        and "order <number>" not in patterns
    )

    result_df = find_personal_data(docs, discoveries)
    rows = result_df.collect()
    assert (
        result_df.columns == [*docs.columns, "base_spans", "spans"]
        and len(rows) == docs.count()
    )
    assert not re.search("Python|Arrow|Pandas|UDF", physical_plan(result_df))
    assert all(
        list(map(tuple, row.base_spans)) == reference_spans(row.text) for row in rows
    )
    assert all(
        set(row.base_spans) <= set(row.spans)
        and (row.doc_id in BOOTSTRAP_CORPUS or not row.spans)
        for row in rows
    )
    values = {
        row.doc_id: [(kind, row.text[start:end]) for kind, start, end in row.spans]
        for row in rows
    }
    assert values[400] == [("phone", "020 7946 0000")] and values[300] == [
        ("passport", "X300987")
    ]
    assert values[401] == [("phone", "555.0200"), ("passport", "K55512")]


def test_masking_merges_overlapping_spans_and_preserves_other_rows(story):
    masked = count_value_combinations(mask_personal_data(*story), "doc_id", "text")
    assert Counter(make_edge_case_rows()) <= masked
    assert masked[400, "😀 front desk [PHONE], order 7654321"] == 2
    assert masked[200, "call me on [PHONE]. Or try the front desk: [PHONE]"] == 1
    assert masked[402, "\ufeffMail [EMAIL]\ufeff or [EMAIL], [PHONE]"] == 1


def test_saved_patterns_mask_batch_too_small_for_bootstrapping(spark, story, tmp_path):
    story[1].patterns.write.parquet(f"{tmp_path}/patterns")
    patterns_df = spark.read.parquet(f"{tmp_path}/patterns")
    expected = {
        "Call me on 555 0777 about order 5550888": "Call me on [PHONE] about order 5550888",
        "it was 555-0777, passport no Z12345": "it was [PHONE], passport no [PASSPORT]",
        "call me on 4111 1111 1111 9 or 4111.1111.1111.9": "call me on [CARD] or [CARD]",
        "": "",
        None: None,
    }
    batch_df = documents(spark, [*enumerate(expected)] * 2)
    masked_df = mask_personal_data(
        batch_df, recognise_identifiers(batch_df, patterns_df)
    )
    assert count_value_combinations(masked_df, "doc_id", "text") == Counter(
        [*enumerate(expected.values())] * 2
    )
    assert recognise_identifiers(
        batch_df.limit(0), patterns_df.limit(0)
    ).spans.isEmpty()


def test_personal_data_spans_match_reference_on_sample_corpus(spark, sample_dir):
    texts = dict(
        read_dataset(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    for doc_id, *counts, checksum, spans in queries.personal_data_spans(
        spark, sample_dir
    ).collect():
        expected = reference_spans(texts.pop(doc_id))
        serialised = ",".join(":".join(map(str, span)) for span in expected)
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in REFERENCE_FORMATS
        ]
        assert (checksum, spans) == (
            hashlib.sha256(serialised.encode()).hexdigest(),
            serialised,
        )
    assert not texts


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
