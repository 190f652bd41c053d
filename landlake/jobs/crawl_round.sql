-- The crawl state after round 1 from the saved ids, payloads and the round's logs.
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
    SELECT DISTINCT json_extract_string(body, '$.ads[' || position || '].list_id') AS list_id FROM ads
    WHERE json_type(body, '$.ads[' || position || '].list_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT')
), kd AS (SELECT list_id FROM known_ids UNION SELECT list_id FROM shown),
ids AS (SELECT list_id FROM kd UNION SELECT list_id FROM stored_listings),
latest AS (
    SELECT list_id, arg_max(status, (fetched_at, fetch_id)) AS status,
           arg_max(body, (fetched_at, fetch_id)) AS body
    FROM detail_responses WHERE round_id = 1 GROUP BY list_id
), outcomes AS (
    SELECT ids.list_id, s.payload AS stored_payload, s.list_id IS NOT NULL AS stored,
           ids.list_id IN (SELECT list_id FROM kd) AS in_kd, l.body,
           CASE WHEN s.list_id IS NOT NULL THEN 'stored_before'
                WHEN l.list_id IS NULL THEN 'not_fetched'
                WHEN l.status = 200 AND coalesce(json_valid(l.body), false) THEN 'ok'
                WHEN l.status = 404 THEN 'gone' ELSE 'retry' END AS outcome
    FROM ids LEFT JOIN stored_listings s ON s.list_id = ids.list_id
             LEFT JOIN latest l ON l.list_id = ids.list_id
)
SELECT list_id, outcome, in_kd AND outcome <> 'gone' AS known_after,
       stored OR outcome = 'ok' AS stored_after,
       CASE WHEN stored THEN stored_payload WHEN outcome = 'ok' THEN body END AS payload
FROM outcomes
