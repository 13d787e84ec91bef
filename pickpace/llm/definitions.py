"""Reference DuckDB SQL for the parts of the queries that can be expressed in SQL. Not designed to scale."""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
)"""

_REACHABLE_CTE = """reachable(node, other) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT reachable.node, links.other FROM reachable JOIN links ON links.node = reachable.other
)"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE nodes AS (
    SELECT doc_id AS node,
        CASE WHEN len(words) < 2 THEN words
            ELSE list_distinct([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) END AS shingles
    FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents)
),
members AS (SELECT node, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes),
links AS (
    SELECT a.node, b.node AS other
    FROM members AS a JOIN members AS b USING (shingle)
    GROUP BY a.node, b.node, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
{_REACHABLE_CTE}
SELECT node AS doc_id, len(shingles) AS n_shingles, min(other) AS component_id, node = min(other) AS kept
FROM nodes JOIN reachable USING (node)
GROUP BY node, len(shingles)
"""

EMBEDDING_GROUPS_SQL = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS node, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    FROM nodes WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x != 0]) > 0
),
links AS (
    SELECT a.node, b.node AS other
    FROM usable AS a JOIN usable AS b ON a.node != b.node
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.9
),
{_REACHABLE_CTE}
SELECT node AS vec_id, (SELECT count(*) FROM links WHERE links.node = reachable.node) AS n_links,
    min(other) AS component_id, node = min(other) AS kept
FROM reachable
GROUP BY node
"""

ADD_ONE_SCORES_SQL = f"""
WITH tokens AS (
    -- No word holds a blank, so a blank can stand for the end of a text. The table held_out lists ids.
    SELECT doc_id, doc_id IN (FROM held_out) AS held_out, unnest({_WORDS_SQL} || [' ']) AS token FROM documents
),
counts AS (SELECT token, count(*) AS count FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(count)::BIGINT AS train_tokens, count(*) AS words FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(count) AS n_known, train_tokens,
    sum(log10((coalesce(count, 0) + 1) / (train_tokens + words + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
"""

URL_RULE_VERDICTS_SQL = """
WITH rules(verdict, domain, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
urls AS (
    SELECT page_id, coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path,
        translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, host, path, arg_max(domain || prefix, len(domain || prefix)) AS rule,
    arg_max(verdict, len(domain || prefix)) AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY ALL
"""
