"""DuckDB SQL reference implementations for a subset of the corpus queries."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (s) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reachable LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

URL_VERDICTS = """
WITH rules (domain, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), decided AS (
    SELECT host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule,
           arg_max(verdict, length(domain || prefix)) AS verdict
    FROM urls JOIN rules ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
    GROUP BY host, path
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM urls LEFT JOIN decided USING (host, path)
"""

FORMATTED_CHATS = """
WITH turns AS (
    SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text) AS place
    FROM (SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
          FROM conversations)
), chats AS (
    SELECT conv_id, list([role, text] ORDER BY place) AS said FROM turns GROUP BY conv_id
), maximal AS (
    SELECT min(conv_id) AS conv_id FROM chats
    ANTI JOIN (SELECT unnest([said[:n] FOR n IN range(1, len(said))]) AS said FROM chats) USING (said)
    GROUP BY said
), written AS (
    SELECT turns.conv_id, place, role,
           regexp_replace(text, '<([|]im_(start|end)[|]>)', '< \\1', 'g') || '<|im_end|>' AS body,
           '<|im_start|>' || regexp_replace(role, '<([|]im_(start|end)[|]>)', '< \\1', 'g') || chr(10)
               || body || chr(10) AS whole
    FROM turns JOIN maximal ON turns.conv_id IS NOT DISTINCT FROM maximal.conv_id
), located AS (
    SELECT *, (sum(length(whole)) OVER (PARTITION BY conv_id ORDER BY place) - 1)::BIGINT AS stop FROM written
)
SELECT conv_id, count(*)::INT AS n_turns, string_agg(whole, '' ORDER BY place) AS text,
       '[' || coalesce(string_agg(format('{{"start":{},"stop":{}}}', stop - length(body), stop), ',' ORDER BY place)
                       FILTER (role = 'assistant'), '') || ']' AS loss_spans
FROM located GROUP BY conv_id
"""

COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS w
    FROM documents
), counts AS MATERIALIZED (
    SELECT lang, phrase, size, count(*) AS f
    FROM (SELECT lang, size, unnest([array_to_string(w[i:i + size - 1], ' ') FOR i IN range(1, len(w) - size + 2)])
                 AS phrase
          FROM pieces, range(1, 4) AS sizes(size))
    GROUP BY ALL
), candidates AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS w, f AS a FROM counts WHERE size > 1 AND f >= 10
), around AS (
    SELECT lang, unnest([w[1] || ' ' || w[2], w[2] || ' ' || w[3]]) AS phrase, a FROM candidates WHERE len(w) = 3
), cuts AS (
    SELECT own.lang, own.phrase, own.a, w, unnest(range(1, len(w))) AS k FROM candidates own
    ANTI JOIN around ON own.lang = around.lang AND own.phrase = around.phrase AND 100 * around.a >= 50 * own.a
), scored AS (
    SELECT cuts.lang, cuts.phrase, a, head.f AS l, tail.f AS r,
           (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts
    JOIN counts head ON head.lang = cuts.lang AND head.phrase = array_to_string(w[:k], ' ')
    JOIN counts tail ON tail.lang = cuts.lang AND tail.phrase = array_to_string(w[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
