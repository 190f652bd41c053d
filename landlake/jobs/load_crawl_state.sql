-- Saved crawl state per id: known, stored, payload and whether it is a JSON object.
WITH ids AS (SELECT list_id FROM known_ids UNION SELECT list_id FROM stored_listings)
SELECT ids.list_id,
       ids.list_id IN (SELECT list_id FROM known_ids) AS is_known,
       s.list_id IS NOT NULL AS is_stored,
       s.payload,
       CASE WHEN s.list_id IS NULL THEN NULL
            WHEN coalesce(json_valid(s.payload), false) THEN json_type(s.payload) = 'OBJECT'
            ELSE false END AS payload_ok
FROM ids LEFT JOIN stored_listings s ON s.list_id = ids.list_id
