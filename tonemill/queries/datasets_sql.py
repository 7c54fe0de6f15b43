"""DuckDB SQL equivalents of the dataset queries that have a fixed result."""

LOAD_SPLITS = """
SELECT review_id, film_id, split, text, label FROM reviews WHERE split IN ('train', 'test')
"""

LABELED_CORPUS = """
SELECT doc_id, text, quality::BIGINT AS label
FROM documents JOIN labels USING (doc_id)
WHERE text IS NOT NULL AND quality IS NOT NULL
"""

ASSIGN_BATCHES = """
WITH numbered AS (
    SELECT review_id, split, if(split = 'train', 32, 64) AS size,
           row_number() OVER (PARTITION BY split ORDER BY review_id) - 1 AS number
    FROM reviews
    WHERE text IS NOT NULL AND label IN (0, 1) AND split IN ('train', 'test')
)
SELECT review_id, split, number // size AS batch_no, (number % size)::INT AS slot FROM numbered
"""
