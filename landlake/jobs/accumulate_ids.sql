-- Saved ids and ids on successful pages of any round, with the first round seen (0 = saved).
WITH pages AS (
    SELECT DISTINCT ON (fetch_id) fetch_id, round_id, status, body FROM page_responses
), ok AS (
    SELECT round_id, body FROM pages
    WHERE status = 200
      AND CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END
      AND json_type(body, '$.ads') = 'ARRAY'
), ads AS (
    SELECT round_id, body, unnest(range(CAST(json_array_length(body, '$.ads') AS BIGINT))) AS position FROM ok
), shown AS (
    SELECT round_id, json_extract_string(body, '$.ads[' || position || '].list_id') AS list_id FROM ads
    WHERE json_type(body, '$.ads[' || position || '].list_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT')
)
SELECT list_id, CAST(min(r) AS INTEGER) AS first_round
FROM (SELECT list_id, 0 AS r FROM known_ids UNION ALL SELECT list_id, round_id FROM shown)
GROUP BY list_id
