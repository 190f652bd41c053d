-- Exact five nearest other vectors of every vector by rounded cosine similarity.
WITH v AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e,
           embedding IS NOT NULL AND NOT coalesce(list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x))), false)
               AND len(embedding) > 0 AS usable
    FROM embeddings
), n AS (SELECT *, CASE WHEN usable THEN sqrt(list_dot_product(e, e)) END AS norm FROM v),
pairs AS (
    SELECT a.vec_id, b.vec_id AS neighbour_id,
           CASE WHEN a.usable AND b.usable AND len(a.e) = len(b.e) AND a.norm > 0 AND b.norm > 0
                THEN round(list_dot_product(a.e, b.e) / (a.norm * b.norm), 6) ELSE 0.0 END AS score
    FROM n a JOIN n b ON a.vec_id <> b.vec_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY score DESC, neighbour_id) AS rank FROM pairs
)
SELECT vec_id, CAST(rank AS INTEGER) AS rank, neighbour_id, score FROM ranked WHERE rank <= 5
