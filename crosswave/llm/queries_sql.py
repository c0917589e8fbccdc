"""DuckDB SQL equivalents of the corpus queries that can be fully expressed in SQL."""

TOP_INNER_PRODUCTS = """
WITH weights AS (
    SELECT DISTINCT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM weights q JOIN weights c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

# Brute force: apply every filter ordering to every document instead of deriving the counts from a cooperative game.
FILTER_STEPS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), verdicts AS (
    SELECT part,
           concat(IF(len(words) < 200, 'A', ''),
                  IF(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
                  IF(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
                  IF(regexp_matches(body, '[#$%&*|]'), 'D', ''),
                  IF(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), steps AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order, step::INT AS step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS numbers(step)
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), fates AS (
    SELECT *, contains(failed, filter_order[step]) AS fails,
           coalesce(list_min([n FOR n IN range(1, 6) IF contains(failed, filter_order[n])]), 6) AS goes_at
    FROM verdicts, steps
)
SELECT part, filter_order, step,
       count(*) FILTER (goes_at > step) AS kept,
       count(*) FILTER (goes_at = step) AS removed,
       count(*) FILTER (fails AND goes_at < step) AS redundant,
       count(*) FILTER (fails AND length(failed) = 1) AS unique_fails,
       count(*) FILTER (goes_at = step AND good) AS good_lost,
       count(*) FILTER (goes_at = step AND toxic) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley,
       filter_order[step] AS filter_name
FROM fates GROUP BY part, filter_order, step
"""
