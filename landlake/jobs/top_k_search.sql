-- The five vectors nearest to vector 0 by rounded cosine similarity.
WITH q AS (SELECT CAST(embedding AS DOUBLE[]) AS qv FROM embeddings WHERE vec_id = 0),
scored AS (
    SELECT e.vec_id,
           CASE WHEN e.embedding IS NULL OR q.qv IS NULL OR len(e.embedding) <> len(q.qv)
                     OR list_bool_or(list_transform(e.embedding, lambda x: x IS NULL OR isnan(x)))
                     OR list_bool_or(list_transform(q.qv, lambda x: x IS NULL OR isnan(x)))
                     OR list_dot_product(CAST(e.embedding AS DOUBLE[]), CAST(e.embedding AS DOUBLE[])) = 0
                     OR list_dot_product(q.qv, q.qv) = 0 THEN 0.0
                ELSE round(list_dot_product(CAST(e.embedding AS DOUBLE[]), q.qv)
                           / (sqrt(list_dot_product(CAST(e.embedding AS DOUBLE[]), CAST(e.embedding AS DOUBLE[])))
                              * sqrt(list_dot_product(q.qv, q.qv))), 6) END AS score
    FROM embeddings e LEFT JOIN q ON true
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, vec_id) AS INTEGER) AS rank, vec_id, score
FROM scored ORDER BY score DESC, vec_id LIMIT 5
