"""Tests for near-duplicate detection, its Hamming index and its graph steps, using all-pairs references."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moundwatch.llm import components
from moundwatch.llm.components import connected_components, find_tile_roots
from moundwatch.llm.near_duplicates import (
    NearDuplicateSettings,
    find_near_duplicates,
    similarity_test,
)
from moundwatch.llm.overlap_bounds import OverlapBounds
from moundwatch.llm.signatures import SignatureScheme
from moundwatch.operators.lookups import literal_table
from tests.llm.corpora import (
    WORD_PATTERN,
    make_edge_case_rows,
    documents,
    replace_random_words,
    generate_text,
    count_value_combinations,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def reference_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return groups


def reference_groups(rows):
    shingles = {}
    for row in rows:
        words = WORD_PATTERN.findall(
            "".join(c.lower() if "A" <= c <= "Z" else c for c in row[1] or "")
        )
        shingles[row] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words
        }
    overlaps = {
        (a, b): len(shingles[a] & shingles[b]) for a, b in combinations(shingles, 2)
    }
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n and 4 * n >= 3 * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    groups = reference_components(shingles, edges)
    canonical = {
        row: min(group, key=lambda member: (member[0] is None, member[0]))
        for row, group in groups.items()
    }
    return Counter(
        (row[0], len(shingles[row]), canonical[row][0], canonical[row] == row)
        for row in rows
    )


@pytest.mark.parametrize(
    "scheme", [SignatureScheme(), SignatureScheme(n_chunks=6, chunk_errors=2, bits=4)]
)
def test_signatures_within_max_distance_always_share_a_key(scheme):
    rng = np.random.default_rng(0)
    bits = rng.integers(
        0, 2, (300, scheme.bits, 8 * scheme.plane_bytes), dtype=np.uint8
    )
    # Worst case: all but one of the chunks exceed the per-chunk error limit by one.
    over_limit = (
        rng.random((300, scheme.n_chunks, scheme.chunk_size)).argsort(axis=2)
        <= scheme.chunk_errors
    )
    at_limit = over_limit.copy()
    for row, chunk in enumerate(rng.integers(0, scheme.n_chunks, 300)):
        at_limit[row, chunk, at_limit[row, chunk].argmax()] = False
    for error_mask, should_match in ((at_limit, True), (over_limit, False)):
        perturbed = bits.copy()
        perturbed[:, -1, : scheme.n_symbols] ^= error_mask.reshape(300, -1)
        left, right = (
            np.packbits(side, axis=2).reshape(300, -1) for side in (bits, perturbed)
        )
        assert (scheme.are_close(left, right) == should_match).all()
        assert (
            (scheme.keys(left) == scheme.keys(right)).any(axis=1) == should_match
        ).all()


def test_signature_distances_have_binomial_mean_and_variance():
    scheme = SignatureScheme()
    texts = [
        " ".join(f"w{pair}x{i}" for i in range(length))
        for pair in range(1500)
        for length in (64, 49)
    ]
    sizes, signatures = scheme.sign(pa.array(texts))
    planes = np.unpackbits(
        (signatures[::2] ^ signatures[1::2]).reshape(1500, scheme.bits, -1), axis=2
    )
    distances = planes.any(axis=1).sum(axis=1)
    assert sizes[:2].tolist() == [60, 45] and distances.max() <= scheme.max_distance
    assert distances.mean() == pytest.approx(scheme.n_symbols / 4, rel=0.02)
    assert distances.var() == pytest.approx(scheme.n_symbols * 3 / 16, rel=0.15)


@settings(max_examples=100)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 60)), min_size=1, max_size=80)
)
def test_tile_search_matches_all_pairs_components(rows):
    tiles, values = np.array(sorted(rows, key=lambda row: row[0])).T
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if tiles[a] == tiles[b] and abs(values[a] - values[b]) < 4
    ]
    groups = reference_components(range(len(rows)), edges)
    roots = find_tile_roots(
        tiles, lambda left, right: abs(values[left] - values[right]) < 4
    )
    assert roots.tolist() == [min(groups[row]) for row in range(len(rows))]


@settings(max_examples=300)
@given(
    st.lists(st.frozensets(st.integers(0, 14)), min_size=2, max_size=12),
    st.integers(1, 100),
)
def test_overlap_bounds_never_prune_pairs_meeting_threshold(sets, min_percent):
    hashes = np.random.default_rng(min_percent).integers(0, 2**64, 15, dtype=np.uint64)
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    bounds = OverlapBounds(
        hashes[[element for elements in sets for element in elements]],
        set_ids,
        len(sets),
    )
    candidate_mask = bounds.may_reach(*np.triu_indices(len(sets), 1), min_percent)
    for (left, right), is_candidate in zip(
        combinations(sets, 2), candidate_mask, strict=True
    ):
        assert is_candidate or 100 * len(left & right) < min_percent * len(left | right)


def test_connected_components_on_path_star_and_pair_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(25)]
        + [(100, 101 + n) for n in range(50)]
        + [(-1, -2), (-2, -1)]
    )
    roots = dict(
        connected_components(
            literal_table(spark, edges, "node long, root long")
        ).collect()
    )
    groups = reference_components({node for edge in edges for node in edge}, edges)
    assert {
        node: {other for other in roots if roots[other] == roots[node]}
        for node in roots
    } == groups


def test_handles_edge_cases_threshold_boundary_and_transitive_matches(spark):
    words = [f"w{n}" for n in range(200)]
    rows = make_edge_case_rows() + [
        (40, " ".join(words[:104])),
        (41, " ".join(words[:79]).upper()),
    ]
    rows += [(42, " ".join(words[:103:-1])), (43, " ".join(words[:127:-1]))]
    rows += [
        (60 - step, " ".join(f"c{n}" for n in range(10 * step, 10 * step + 100)))
        for step in range(8)
    ]
    expected = reference_groups(rows)
    assert {(41, 75, 40, False), (43, 68, 43, True), (60, 96, 53, False)} <= set(
        expected
    )
    assert (
        count_value_combinations(find_near_duplicates(documents(spark, rows)), *COLUMNS)
        == expected
    )


def test_cluster_spanning_many_blocks_loses_no_matches(spark):
    rng = random.Random(1)
    base_text = generate_text(150, "family")
    variants = [
        replace_random_words(base_text, rng.choice((1, 2, 4, 6, 7)), n)
        for n in range(90)
    ]
    rows = list(
        enumerate(
            variants
            + [
                replace_random_words(text, 1, -n)
                for n, text in enumerate(variants[:40])
            ]
            + [variants[0]] * 60
        )
    )
    small_block_settings = NearDuplicateSettings(
        signature_block_bytes=2000, text_block_bytes=10_000
    )
    expected = reference_groups(rows)
    assert len({component for _, _, component, _ in expected}) > 10
    assert (
        count_value_combinations(
            find_near_duplicates(documents(spark, rows), small_block_settings), *COLUMNS
        )
        == expected
    )


def template_pages(n_pages):
    """Generate texts from one template with about 67% pairwise similarity."""
    return [
        f"{generate_text(124, 'template')} {generate_text(30, n)}"
        for n in range(n_pages)
    ]


def pages_of_recurring_parts(n_pages):
    """Generate texts with no unique shingles. Any two share at most one of three parts (67% similar if they do)."""
    pages = [enumerate((n % 25, n // 25, (n + n // 25) % 25)) for n in range(n_pages)]
    return [
        " ".join(
            f"{generate_text(40, slot)} {generate_text(14, (slot, part))}"
            for slot, part in page
        )
        for page in pages
    ]


@pytest.mark.parametrize("make_pages", [template_pages, pages_of_recurring_parts])
def test_template_pages_are_pruned_without_comparing_shingle_sets(
    monkeypatch, make_pages
):
    texts, scheme, compared_texts = make_pages(600), SignatureScheme(), []
    texts += [replace_random_words(texts[0], 1, 0)]
    signatures = [signature.tobytes() for signature in scheme.sign(pa.array(texts))[1]]
    batch = pa.record_batch(
        {"signature": signatures, "text": [text.encode() for text in texts]}
    )
    original_shingles = SignatureScheme.shingles
    monkeypatch.setattr(
        SignatureScheme,
        "shingles",
        lambda self, text: compared_texts.append(text) or original_shingles(self, text),
    )
    assert find_tile_roots(np.zeros(601), similarity_test(batch)).tolist() == [
        *range(600),
        0,
    ]
    assert len(compared_texts) == 2


def test_template_pages_are_compared_only_with_candidate_matches(spark, monkeypatch):
    texts = template_pages(300)
    assignment_counts = []
    original_search = components._search_tiles

    def record_assignment_count(assignments, payloads, make_test):
        assignment_counts.append(
            assignments.count() if "text" in payloads.columns else 0
        )
        return original_search(assignments, payloads, make_test)

    monkeypatch.setattr(components, "_search_tiles", record_assignment_count)
    rows = list(
        enumerate(
            texts
            + [f"{texts[0]} {n}" for n in range(12)]
            + [f"{text} x" for text in texts[1:4]]
        )
    )
    result_df = find_near_duplicates(
        documents(spark, rows), NearDuplicateSettings(text_block_bytes=7000)
    )
    assert count_value_combinations(result_df, *COLUMNS) == reference_groups(rows)
    # The texts span about 50 blocks. Without pruning, each text would be compared against every block.
    assert sum(assignment_counts) < 12 * len(rows)


def test_short_near_duplicates_are_split_into_tiles_with_bounded_row_counts(
    spark, monkeypatch
):
    tile_sizes = []
    original_search = components._search_tiles

    def record_tile_sizes(assignments, payloads, make_test):
        if "text" in payloads.columns:
            tile_sizes.extend(count_value_combinations(assignments, "tile").values())
        return original_search(assignments, payloads, make_test)

    monkeypatch.setattr(components, "_search_tiles", record_tile_sizes)
    rows = [(n, f"{generate_text(40, 'short')} {n}") for n in range(400)]
    result_df = find_near_duplicates(
        documents(spark, rows), NearDuplicateSettings(text_block_rows=40)
    )
    assert count_value_combinations(result_df, *COLUMNS) == reference_groups(rows)
    assert len(tile_sizes) >= 9 and max(tile_sizes) < 3 * 40


def test_empty_input_returns_no_rows(spark):
    assert not count_value_combinations(
        find_near_duplicates(documents(spark, [])), *COLUMNS
    )
