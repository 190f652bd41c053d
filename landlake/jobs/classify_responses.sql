-- Outcome of each distinct detail request: ok, gone or retry.
SELECT DISTINCT ON (fetch_id) fetch_id, round_id, list_id,
       CASE WHEN status = 200 AND coalesce(json_valid(body), false) THEN 'ok'
            WHEN status = 404 THEN 'gone' ELSE 'retry' END AS outcome
FROM detail_responses
