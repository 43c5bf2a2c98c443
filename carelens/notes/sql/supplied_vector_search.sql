WITH usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), measured AS (
    SELECT label, vec_id, round(1 - coalesce(list_dot_product(v, q)
        / nullif(sqrt(list_dot_product(v, v)) * sqrt(list_dot_product(q, q)), 0), 0), 9) AS distance
    FROM usable, (SELECT v AS q FROM usable ORDER BY vec_id LIMIT 1)
)
SELECT label, row_number() OVER (PARTITION BY label ORDER BY distance, vec_id)::INT AS rank,
       vec_id, distance
FROM measured
QUALIFY rank <= 5
