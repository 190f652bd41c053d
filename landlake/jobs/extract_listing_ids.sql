-- Listing ids on successful list pages, with their position in the ads array.
WITH pages AS (
    SELECT DISTINCT ON (fetch_id) fetch_id, round_id, page, status, body FROM page_responses
), ok AS (
    SELECT fetch_id, round_id, page, body FROM pages
    WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.ads') = 'ARRAY'
), ads AS (
    SELECT fetch_id, round_id, page, body,
           unnest(range(CAST(json_array_length(body, '$.ads') AS BIGINT))) AS position
    FROM ok
), typed AS (
    SELECT *, json_type(body, '$.ads[' || position || '].list_id') AS id_type FROM ads
)
SELECT fetch_id, round_id, page, CAST(position AS INTEGER) AS position,
       json_extract_string(body, '$.ads[' || position || '].list_id') AS list_id
FROM typed
WHERE id_type IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT')
