"""Tests for URL rules, checked against matching every rule to every URL. All URLs are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from moundwatch.llm.url_rules import RULE_SCHEMA, build_rule_index, classify_urls
from moundwatch.operators.lookups import literal_table
from moundwatch.session import BROADCAST_ROWS_SETTING
from tests.building import physical_plan, session_settings
from tests.llm.corpora import documents, count_value_combinations

PAGES_SCHEMA = "page_id long, url string"


def reference_verdict(url, rules):
    host, path = (
        match.groups()
        if (match := re.search(r"://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = re.sub("[A-Z]", lambda letter: letter[0].lower(), host)
    domains = [host] + [host[dot.end() :] for dot in re.finditer(r"\.", host)]

    def matches_glob(glob, value):
        return re.fullmatch(
            ".*".join(map(re.escape, glob.split("*"))), value, re.DOTALL
        )

    matching_rules = [
        (len(domain + prefix), verdict, domain + prefix)
        for domain, prefix, verdict in (
            ((rule[0] or "").lower(), rule[1] or "", rule[2]) for rule in rules
        )
        if (not domain or any(matches_glob(domain, name) for name in domains))
        and matches_glob(f"{prefix}*", path)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


@pytest.mark.parametrize(("n_pairs", "join"), [(25, None), (60, "SortMergeJoin")])
def test_classification_matches_reference_without_broadcasting_large_tables(
    spark, n_pairs, join
):
    rng = random.Random(0)

    def random_name(parts, separator, max_parts):
        return separator.join(rng.choices(parts, k=rng.randint(1, max_parts)))

    labels = ["a", "ab", "b-a", "org", "test"]
    segments = ["en", "en1", "1", "12", "a.b", "c+(d)", ""]
    rules = [
        (
            random_name([*labels, "*", "a*"], ".", 2),
            "/" + random_name([*segments, "*", "e*1"], "/", 2),
            verdict,
        )
        for verdict in ("allow", "block") * n_pairs
    ]
    rules += [
        rules[0],
        (None, "/12/", "block"),
        ("B-A.test", None, "block"),
        ("*", "/*+", "block"),
    ]
    urls = [
        f"https://{random_name(labels, '.', 3)}/{random_name(segments, '/', 3)}"
        for _ in range(500)
    ]
    urls += [
        None,
        "",
        "a.org/en",
        "://",
        "http://A.ORG",
        "http://a.org?x=/en",
        "http://a.org:80/e#f",
        "x://É.Org/E\n1",
    ]
    urls += [
        "http://xorg/en/",
        "http://a.test/r?u=http://ab.org/en",
        "http://b-a.test/" + "en/" * 5000,
    ]
    pages = [*enumerate(urls), (1, urls[1]), (None, urls[2])]
    with session_settings(spark, {BROADCAST_ROWS_SETTING: "20"}):
        classified_df = classify_urls(
            documents(spark, pages, PAGES_SCHEMA),
            literal_table(spark, rules, RULE_SCHEMA),
        )
    assert re.findall(r"\w+Join", physical_plan(classified_df)) == (
        [join] if join else []
    )
    expected = Counter(
        (page_id, *reference_verdict(url, rules), "extra") for page_id, url in pages
    )
    assert (
        count_value_combinations(
            classified_df, "page_id", "host", "path", "rule", "verdict", "token"
        )
        == expected
    )


def test_indexes_each_rule_by_its_rarest_complete_token(spark):
    rules = [
        ("shop.test", "/en/1", "block"),
        ("test", "/fr/", "allow"),
        ("ad*", "/x", "block"),
    ]
    tokens_df = literal_table(
        spark, [("test",)] * 5 + [("shop",)] * 3 + [("/en",)] * 2, "token string"
    )
    index_df = build_rule_index(literal_table(spark, rules, RULE_SCHEMA), tokens_df)
    assert dict(index_df.select("rule", "token").collect()) == {
        "shop.test/en/1": "/en",
        "test/fr/": "/fr",
        "ad*/x": "",
    }


def test_handles_empty_input_and_rejects_invalid_verdict(spark):
    page_df = documents(spark, [(1, "http://a.test/")], PAGES_SCHEMA)
    empty_rules_df = literal_table(spark, [], RULE_SCHEMA)
    assert count_value_combinations(
        classify_urls(page_df, empty_rules_df, default="block"), "rule", "verdict"
    ) == {(None, "block"): 1}
    assert classify_urls(documents(spark, [], PAGES_SCHEMA), empty_rules_df).isEmpty()
    with pytest.raises(PySparkException, match="neither allows nor blocks"):
        classify_urls(page_df, literal_table(spark, [("test", "/", None)], RULE_SCHEMA))
