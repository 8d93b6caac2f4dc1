WITH vectors AS (
    SELECT vec_id, min(list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT)) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL
        AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    GROUP BY vec_id
),
scores AS (
    SELECT
        asked.vec_id AS query_id,
        other.vec_id,
        list_sum(list_transform(list_zip(asked.vector, other.vector), lambda p: p[1] * p[2])) AS score
    FROM vectors asked JOIN vectors other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY coalesce(score, 0) DESC, vec_id)::INT AS rank,
    vec_id,
    coalesce(score, 0)::BIGINT AS score
FROM scores
QUALIFY rank <= 5
