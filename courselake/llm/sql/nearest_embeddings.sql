WITH quantised AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))
),
scored AS (
    SELECT asker.vec_id AS query_id, candidate.vec_id,
           list_inner_product(asker.weights, candidate.weights)::BIGINT AS score
    FROM quantised AS asker JOIN quantised AS candidate ON asker.vec_id <> candidate.vec_id
    WHERE asker.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
