-- Known (saved or shown in round 1), stored and pending id counts.
WITH pages AS (
    SELECT DISTINCT ON (fetch_id) fetch_id, round_id, status, body FROM page_responses
), ok AS (
    SELECT body FROM pages
    WHERE round_id = 1 AND status = 200
      AND CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END
      AND json_type(body, '$.ads') = 'ARRAY'
), ads AS (
    SELECT body, unnest(range(CAST(json_array_length(body, '$.ads') AS BIGINT))) AS position FROM ok
), shown AS (
    SELECT json_extract_string(body, '$.ads[' || position || '].list_id') AS list_id FROM ads
    WHERE json_type(body, '$.ads[' || position || '].list_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT')
), kd AS (SELECT list_id FROM known_ids UNION SELECT list_id FROM shown)
SELECT (SELECT count(*) FROM kd) AS known,
       (SELECT count(DISTINCT list_id) FROM stored_listings) AS stored,
       (SELECT count(*) FROM kd WHERE list_id NOT IN (SELECT list_id FROM stored_listings)) AS pending
