-- Every query against every other vector.
WITH vectors AS (
    SELECT vec_id, min(list_transform(embedding, lambda x: floor(1024 * x::DOUBLE))) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL
        AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    GROUP BY vec_id
),
scored AS (
    SELECT
        asked.vec_id AS query_id,
        other.vec_id,
        coalesce(
            list_sum(list_transform(list_zip(asked.vector, other.vector), lambda xy: xy[1] * xy[2])),
            0
        )::BIGINT AS score
    FROM vectors AS asked
    JOIN vectors AS other ON asked.vec_id != other.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id,
    score
FROM scored
QUALIFY rank <= 10
