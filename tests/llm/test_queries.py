"""Tests for the built-in corpus queries and the corpus pipeline."""

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from moundwatch.llm import queries, queries_sql
from moundwatch.llm.frames import stored
from moundwatch.llm.tokenizing import get_tokenizer_path
from moundwatch.operators.lookups import literal_table
from moundwatch.session import run_concurrently
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    WORD_PATTERN,
    make_edge_case_rows,
    documents,
    replace_random_words,
    generate_text,
    count_value_combinations,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SQL_BY_QUERY = {
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.formatted_chats: queries_sql.FORMATTED_CHATS,
    queries.collocations: queries_sql.COLLOCATIONS,
}


def write_tables(spark, data_dir, rows, labels):
    sources = (None, "a", "b")
    doc_rows = [
        (doc_id, text, None, sources[(doc_id or 0) % 3], text and len(text) or None)
        for doc_id, text in rows
    ]
    documents(spark, doc_rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    literal_table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_queries_match_reference_sql(spark, sample_dir, query):
    assert_same_rows(query(spark, sample_dir), run_sql(SQL_BY_QUERY[query], sample_dir))


def test_queries_compute_expected_derived_columns(spark, tmp_path):
    passage = "<" + generate_text(40, "passage") + ">"
    other_text = generate_text(700, "other")
    texts = {
        3: passage,
        4: f"a{passage}b{passage}c",
        5: other_text,
        7: "x y z " * 20,
        8: None,
    }
    write_tables(spark, tmp_path, texts.items(), [])
    texts[8], tokenizer = "", Tokenizer.from_file(get_tokenizer_path())
    ids_by_doc = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }

    expected_deduped = {
        3: (passage, 0),
        4: ("abc", 2),
        5: (other_text, 0),
        7: ("x y z ", 1),
        8: ("", 0),
    }
    for doc_id, n_bytes, n_removed, n_spans, checksum in queries.repeated_passages(
        spark, tmp_path
    ).collect():
        original = texts[doc_id].encode()
        retained = expected_deduped[doc_id][0].encode()
        assert (n_bytes, n_removed, n_spans) == (
            len(original),
            len(original) - len(retained),
            expected_deduped.pop(doc_id)[1],
        )
        assert checksum == hashlib.sha256(retained).hexdigest()
    expected_counts = [
        (doc_id, len(texts[doc_id].encode()), len(token_ids), doc_id == 5)
        for doc_id, token_ids in ids_by_doc.items()
    ]
    assert (
        not expected_deduped
        and sorted(queries.token_counts(spark, tmp_path).collect()) == expected_counts
    )

    pieces = queries.packed_pieces(spark, tmp_path).collect()
    for doc_id, start, length, checksum, doc_tokens, _, offset in pieces:
        token_ids = np.array([*ids_by_doc[doc_id], 0], "<u4")
        assert (checksum, doc_tokens, offset) == (
            zlib.crc32(token_ids[start : start + length]),
            len(token_ids),
            0,
        )
    assert sum(piece.length for piece in pieces) == sum(
        len(token_ids) + 1 for token_ids in ids_by_doc.values()
    )

    word_counts = {
        doc_id: len(WORD_PATTERN.findall(text)) for doc_id, text in texts.items()
    }
    verdicts = (
        queries.quality_verdicts(spark, tmp_path)
        .select("doc_id", "n_words", "base_failed", "kept")
        .collect()
    )
    assert sorted(verdicts) == [
        (doc_id, n_words, doc_id != 5, doc_id == 5)
        for doc_id, n_words in word_counts.items()
    ]

    # Sources a, b and null have weights 1, 2 and 3. Null is capped at three times its size; a and b split the rest.
    remaining_words = sum(word_counts.values()) - 3 * word_counts[3]
    targets = {
        "a": remaining_words / 3,
        "b": 2 * remaining_words / 3,
        None: 3 * word_counts[3],
    }
    mix = queries.source_mix(spark, tmp_path).collect()
    assert {row.source: row.target for row in mix} == pytest.approx(targets)
    sampled_counts = {
        name: sum(row.taken for row in mix if row.source == name) for name in targets
    }
    assert sampled_counts == pytest.approx(targets, abs=1)


def test_chained_stages_produce_expected_output(spark, tmp_path):
    # Some texts are deliberately uppercased to simulate low-quality documents. The password is a dummy value.
    rows = [
        (n, generate_text(100, n).upper() if n % 5 == 0 else generate_text(100, n))
        for n in range(100, 200)
    ]
    rows += [
        (200, replace_random_words(generate_text(100, 101), 1, 0)),
        (201, f"{generate_text(60, 'x')} password=7c1e09b4a6f35d82e0 end"),
    ]
    docs = write_tables(
        spark,
        tmp_path,
        rows + make_edge_case_rows(),
        [(n, int(n % 5 > 0)) for n in range(100, 180)],
    )
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], str(tmp_path)), name))
    assert all(result_df.dtypes == docs.dtypes for result_df in results[:-1])

    filtered, deduped, masked, mixed = (
        count_value_combinations(result_df, "doc_id", "text")
        for result_df in results[1:5]
    )
    clean_rows = (
        [row for row in rows if row[0] % 5 or row[0] == 200]
        + make_edge_case_rows()[12:-2]
        + make_edge_case_rows()[-1:]
    )
    assert filtered == Counter(clean_rows)
    assert deduped == Counter(
        set(clean_rows)
        - {rows[-2], (22, generate_text(120, 1)), (None, generate_text(90, 2))}
    )
    assert list(masked - deduped) == [
        (201, f"{generate_text(60, 'x')} password=[SECRET] end")
    ]
    assert len(masked) == len(deduped)
    assert results[3].filter(F.length("text") != F.col("n_chars")).isEmpty()
    assert set(mixed) <= set(masked) and max(mixed.values()) == 3

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = Counter()
    packed = Counter()
    for doc_id, text in mixed.elements():
        expected.update(
            (doc_id, *indexed_token)
            for indexed_token in enumerate([*tokenizer.encode(text).ids, 0])
        )
    for piece in results[-1].collect():
        assert (piece.ids_crc32, piece.offset) == (zlib.crc32(piece.ids), 0)
        token_ids = np.frombuffer(piece.ids, "<u4").tolist()
        packed.update(
            (piece.doc_id, *indexed_token)
            for indexed_token in enumerate(token_ids, piece.start)
        )
    assert packed == expected


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_nulls_duplicates_and_column_name_collisions(
    spark, tmp_path, name
):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(80, 3)),
        (3, generate_text(80, 3)),
        (None, generate_text(80, 4)),
        (None, None),
    ]
    docs = write_tables(spark, tmp_path, rows, [(3, None), (None, 0)])
    result_df = stored(
        dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path)), name
    )
    if name == "packing":
        assert count_value_combinations(
            result_df.filter("start = 0"), "doc_id"
        ) == Counter((doc_id,) for doc_id, _ in rows)
        return
    expected = {
        "quality_rules": rows[2:5],
        "near_dedup": set(rows),
        "secret_scan": rows,
        "source_mixing": rows[2:5],
    }
    assert result_df.dtypes == docs.dtypes and {
        row[column]
        for row in result_df.collect()
        for column in CONFLICTING_COLUMN_NAMES
    } == {"extra"}
    assert count_value_combinations(result_df, "doc_id", "text") == Counter(
        expected[name]
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_pipeline_resumes_after_any_stage_failure_and_deletes_scratch_tables(
    spark, tmp_path, monkeypatch
):
    calls = []
    scratch_files = []
    pending_failures = ["a", "b", "c"]

    def make_stage(name):
        def stage(spark, docs, sf_dir):
            calls.append(name)
            scratch_df = stored(
                docs.withColumn("text", F.concat("text", F.lit(name))), "test"
            )
            scratch_files.extend(scratch_df.inputFiles())
            if name in pending_failures:
                pending_failures.remove(name)
                raise RuntimeError("made-up power cut")
            return scratch_df

        return name, stage

    write_tables(spark, tmp_path, [(1, ">")], [])
    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, "abc")))
    for _ in range(3):
        with pytest.raises(RuntimeError, match="power cut"):
            corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    for _ in range(2):
        assert (
            corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").first().text
            == ">abc"
        )
    assert calls == list("aabbcc") and scratch_files
    assert not any(Path(file.removeprefix("file:")).exists() for file in scratch_files)


def test_concurrent_writes_restore_session_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    run_concurrently(
        spark, [lambda n=n: stored(spark.range(10**n), "test") for n in range(6)]
    )
    assert spark.conf.get(config_key) == original_value
