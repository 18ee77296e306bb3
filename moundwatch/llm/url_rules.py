"""Allow or block URLs by pattern rules, using only built-in Spark functions.

Each rule is indexed by one literal token that every matching URL must contain: the least frequent one among the URLs.
A URL's tokens then look up a few candidate rules, and only those regular expressions are evaluated. The cost therefore
scales with the number of URLs, not URLs times rules. A small index is inlined as a map literal; a large one is joined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from moundwatch.llm import frames
from moundwatch.operators.groups import keep_first_per_group
from moundwatch.operators.lookups import broadcast_if_small

RULE_SCHEMA = "host string, path string, verdict string"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# A rule's token is literal if neither a wildcard nor the open end of the path prefix could extend it.
_LITERAL_TOKEN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
# Every URL has this token, so rules without a literal token are indexed under it.
_ANY_URL = ""
_MAX_RULES_IN_SCAN = 64
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, the best matching `rule`, and the `verdict`.

    The host runs from the first `://` to `/`, `?`, `#` or the end, with A-Z lower-cased; the path continues to `?`, `#`
    or the end. `rules` follows `RULE_SCHEMA`, and `*` in a host or path matches any characters. A rule matches its host
    and all subdomains if the path starts with the rule's path; an empty or null host matches all hosts. The longest
    rule takes precedence, then `block`, then the last in code-point order. If no rule matches, `rule` is null and the
    verdict is `default`. Rules whose verdict is neither `allow` nor `block` raise an error.

    A null URL, or one without `://`, has an empty host and path. Long URLs are not truncated. All rows and columns are
    preserved, including duplicate rows; existing columns with an output name are replaced. Empty input gives an empty
    result.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host")
    parsed = frames.wrap_rows(
        pages, host, F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path")
    )
    tokens = F.array_append(
        _extract_tokens(F.col("host"), F.col("path"), _TOKEN_PATTERN), _ANY_URL
    )

    index = frames.stored(
        build_rule_index(rules, parsed.select(F.explode(tokens).alias("token"))),
        "url-index",
    )
    precedence = [F.length("rule").desc(), F.desc("verdict"), F.desc("rule")]
    if (
        0
        < len(top_rules := index.orderBy(precedence).take(_MAX_RULES_IN_SCAN + 1))
        <= _MAX_RULES_IN_SCAN
    ):
        classified = parsed.withColumn(
            "winner", _first_matching_rule(top_rules, tokens)
        ).select("*", "winner.*")
    else:
        url_tokens = (
            parsed.select("host", "path")
            .distinct()
            .withColumn("token", F.explode(tokens))
        )
        candidates = url_tokens.join(frames.with_join_hint(index), "token")
        matches = candidates.filter(F.regexp_like(F.concat("host", "path"), "pattern"))
        verdicts = keep_first_per_group(matches, ["host", "path"], precedence).select(
            "host", "path", "rule", "verdict"
        )
        classified = parsed.join(
            frames.with_join_hint(frames.stored(verdicts, "url-verdicts")),
            ["host", "path"],
            "left",
        )
    return frames.unwrap_rows(
        classified.fillna({"verdict": default}), "host", "path", "rule", "verdict"
    )


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct `rule` with its `verdict`, regex `pattern` and least frequent `token` in `url_tokens`."""
    host = _lower_ascii(F.coalesce(F.col("host"), F.lit("")))
    path = F.coalesce(F.col("path"), F.lit(""))
    literals = _extract_tokens(host, F.concat(path, F.lit("*")), _LITERAL_TOKEN)
    error_message = F.concat(
        F.lit("A URL rule neither allows nor blocks: "), host, path
    )
    verdict = F.when(
        F.col("verdict").isin("allow", "block"), F.col("verdict")
    ).otherwise(F.raise_error(error_message))
    rule_tokens = rules.select(
        F.concat(host, path).alias("rule"),
        verdict.alias("verdict"),
        _rule_to_regex(host, path).alias("pattern"),
        F.explode(
            F.when(F.size(literals) > 0, literals).otherwise(F.array(F.lit(_ANY_URL)))
        ).alias("token"),
    )
    matched_tokens = url_tokens.join(
        broadcast_if_small(rule_tokens.select("token").distinct()), "token", "semi"
    )
    counted = rule_tokens.join(matched_tokens.groupBy("token").count(), "token", "left")
    return keep_first_per_group(
        counted, ["pattern", "verdict"], [F.asc_nulls_first("count"), "token"]
    ).drop("count")


def _first_matching_rule(index: Sequence[Row], tokens: Column) -> Column:
    """Return the `rule` and `verdict` of the first entry indexed under one of `tokens` whose pattern matches."""
    rule_ids = {
        entry.token: [n for n, other in enumerate(index) if other.token == entry.token]
        for entry in index
    }
    token_map = F.create_map(
        *(F.lit(item) for pair in rule_ids.items() for item in pair)
    )
    candidates = F.flatten(
        F.array_compact(F.transform(tokens, lambda token: token_map[token]))
    )

    def matches_url(rule_id: Column) -> Column:
        url = F.concat("host", "path")
        return F.coalesce(
            *(
                F.when(rule_id == n, url.rlike(entry.pattern))
                for n, entry in enumerate(index)
            )
        )

    results = [
        F.struct(F.lit(entry.rule).alias("rule"), F.lit(entry.verdict).alias("verdict"))
        for entry in index
    ]
    return frames.evaluate_once(
        F.array_min(F.filter(candidates, matches_url)),
        lambda i: F.get(F.array(*results), i),
    )


def _extract_tokens(host: Column, path: Column, pattern: str) -> Column:
    """Return the distinct host and path tokens. Path tokens are prefixed with a slash to avoid collisions."""
    path_tokens = F.transform(
        F.regexp_extract_all(path, F.lit(pattern), 0),
        lambda token: F.concat(F.lit("/"), token),
    )
    return F.array_union(F.regexp_extract_all(host, F.lit(pattern), 0), path_tokens)


def _rule_to_regex(host: Column, path: Column) -> Column:
    """Convert a rule to a regular expression over the concatenated host and path; the first slash starts the path."""

    def glob_to_regex(glob: Column, wildcard: str) -> Column:
        return F.regexp_replace(
            F.regexp_replace(glob, r"[\p{Punct}&&[^*]]", r"\\$0"), r"\*+", wildcard
        )

    host_regex = F.when(host == "", "[^/]*").otherwise(
        F.concat(F.lit(r"(?:[^/]*\.)?"), glob_to_regex(host, "[^/]*"))
    )
    return F.concat(
        F.lit(r"(?s)\A"), host_regex, F.lit(r"(?=/|\z)"), glob_to_regex(path, ".*")
    )


def _lower_ascii(value: Column) -> Column:
    return F.translate(value, _CAPITALS, _CAPITALS.lower())
