"""Independent DuckDB SQL reference implementation of the hand-sign pixel profile."""

PIXEL_PROFILE = """
WITH checked AS (
    SELECT source_set, pixels,
           if(label BETWEEN 0 AND 24 AND len(pixels) = 784 AND len([x FOR x IN pixels IF x BETWEEN 0 AND 255]) = 784,
              label, -1) AS label
    FROM sign_images
), counted AS (SELECT source_set, label, count(*) AS pictures FROM checked GROUP BY ALL),
levels AS (
    SELECT source_set, label, min(x)::INT AS min_level, max(x)::INT AS max_level, avg(x) AS pixel_mean,
           stddev_pop(x) AS pixel_std
    FROM (SELECT source_set, label, unnest(pixels) AS x FROM checked WHERE label >= 0) GROUP BY ALL
)
SELECT source_set, label, pictures, pictures / sum(pictures) OVER (PARTITION BY source_set) AS share,
       min_level, max_level, pixel_mean, pixel_std
FROM counted LEFT JOIN levels USING (source_set, label)
"""
