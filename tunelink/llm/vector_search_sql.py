"""Unoptimized DuckDB SQL reference implementation of the ``similar_vectors`` query."""

TOP_INNER_PRODUCTS = """
WITH usable AS (
    SELECT vec_id, embedding FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), quantised AS MATERIALIZED (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS steps FROM usable
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
           list_inner_product(asked.steps, other.steps)::BIGINT AS score
    FROM quantised AS asked JOIN quantised AS other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""
