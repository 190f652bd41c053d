-- Known or round-1 page ids without a stored payload.
WITH pages AS (
    SELECT DISTINCT ON (fetch_id) fetch_id, round_id, status, body FROM page_responses
), ok AS (
    SELECT body FROM pages
    WHERE round_id = 1 AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.ads') = 'ARRAY'
), ads AS (
    SELECT body, unnest(range(CAST(json_array_length(body, '$.ads') AS BIGINT))) AS position FROM ok
), shown AS (
    SELECT json_extract_string(body, '$.ads[' || position || '].list_id') AS list_id FROM ads
    WHERE json_type(body, '$.ads[' || position || '].list_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT')
)
SELECT DISTINCT list_id FROM (SELECT list_id FROM known_ids UNION ALL SELECT list_id FROM shown)
WHERE list_id NOT IN (SELECT list_id FROM stored_listings)
