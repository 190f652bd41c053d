-- Per successful page of round 1: ids new to the round and the running known total.
WITH pages AS (
    SELECT DISTINCT ON (fetch_id) fetch_id, round_id, page, status, body FROM page_responses
), ok AS (
    SELECT page, body FROM pages
    WHERE round_id = 1 AND status = 200
      AND CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END
), visited AS (SELECT DISTINCT page FROM ok),
ads AS (
    SELECT page, body, unnest(range(CAST(json_array_length(body, '$.ads') AS BIGINT))) AS position
    FROM ok WHERE json_type(body, '$.ads') = 'ARRAY'
), shown AS (
    SELECT page, json_extract_string(body, '$.ads[' || position || '].list_id') AS list_id FROM ads
    WHERE json_type(body, '$.ads[' || position || '].list_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT')
), fresh AS (
    SELECT list_id, min(page) AS page FROM shown
    WHERE list_id NOT IN (SELECT list_id FROM known_ids) GROUP BY list_id
), per_page AS (SELECT page, count(*) AS n FROM fresh GROUP BY page)
SELECT CAST(v.page AS INTEGER) AS page, coalesce(p.n, 0) AS new_ids,
       CAST((SELECT count(DISTINCT list_id) FROM known_ids)
            + sum(coalesce(p.n, 0)) OVER (ORDER BY v.page) AS BIGINT) AS total_ids
FROM visited v LEFT JOIN per_page p ON p.page = v.page
