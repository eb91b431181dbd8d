WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0 AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other_id
    FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
), reached (vec_id, origin) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (vec_id)
)
SELECT vec_id, coalesce(max(n_links), 0) AS n_links, min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reached LEFT JOIN (SELECT vec_id, count(*) AS n_links FROM links GROUP BY vec_id) USING (vec_id)
GROUP BY vec_id
