"""Independent reference implementation of the digit batches in DuckDB SQL."""

SCALED_BATCHES = """
WITH splits AS (
    SELECT unnest(if(source_set = 'test', ['valid', 'test'], ['train'])) AS split, image_id, label,
           regexp_extract_all(hex(pixel_bytes), '..') AS bytes
    FROM digit_images WHERE octet_length(pixel_bytes) = 784 AND source_set IN ('train', 'test')
)
SELECT split, image_id, row_number() OVER (PARTITION BY split ORDER BY image_id) - 1 AS row_index,
       row_index // 512 AS batch_idx, label,
       [((('0x' || x)::INT / 255 - 0.5e0) / 0.5e0)::FLOAT FOR x IN bytes] AS pixels
FROM splits
"""
