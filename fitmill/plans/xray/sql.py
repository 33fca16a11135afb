"""Independent DuckDB SQL reference implementations of the X-ray queries that need no image decoding."""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_IMAGES = """
images AS (
    SELECT file_path[8:] AS image_index FROM xray_files WHERE regexp_full_match(file_path, 'images/[^/]*[.]png')
)"""
_KEYS = f"""
keys AS (
    SELECT list_name, regexp_replace(line_text, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g') AS image_index
    FROM xray_lists WHERE list_name IN ('train_val', 'test') AND image_index <> ''
)"""
LABELLED_IMAGES = f"""{_IMAGES},
firsts AS (SELECT * FROM xray_entries QUALIFY row_number() OVER (PARTITION BY image_index ORDER BY line_no) = 1),
labelled AS (
    SELECT image_index, line_no, coalesce(nullif(finding_labels, ''), 'No Finding') AS finding_label,
           (finding_label <> 'No Finding')::INT AS target
    FROM images LEFT JOIN firsts USING (image_index)
)"""
_DATASET = f"""{LABELLED_IMAGES}, {_KEYS},
dataset AS (
    SELECT DISTINCT list_name, image_index, finding_label, target FROM labelled JOIN keys USING (image_index)
)"""

KEY_LISTS = f"""
WITH {_KEYS}
SELECT image_index, count(*) FILTER (list_name = 'train_val') AS train_val_lines,
       count(*) FILTER (list_name = 'test') AS test_lines
FROM keys GROUP BY image_index
"""

FIRST_ENTRIES = f"""
WITH {LABELLED_IMAGES}
SELECT image_index, kept.line_no, kept.finding_labels, kept.patient_id, count(*) AS entries,
       count(*) FILTER (other.finding_labels IS DISTINCT FROM kept.finding_labels) AS disagreeing
FROM images JOIN firsts AS kept USING (image_index) JOIN xray_entries AS other USING (image_index) GROUP BY ALL
"""

SOURCE_RECONCILIATION = f"""
WITH {_IMAGES}, {_KEYS},
entries AS (SELECT image_index FROM xray_entries WHERE image_index <> ''),
names AS (SELECT image_index FROM images UNION SELECT image_index FROM entries UNION SELECT image_index FROM keys),
flagged AS (
    SELECT image_index, image_index IN (FROM images) AS has_file, image_index IN (FROM entries) AS has_entry,
           image_index IN (SELECT image_index FROM keys WHERE list_name = 'train_val') AS in_train_val,
           image_index IN (SELECT image_index FROM keys WHERE list_name = 'test') AS in_test
    FROM names
)
SELECT has_file, has_entry, in_train_val, in_test, count(*) AS name_count, min(image_index) AS first_name
FROM flagged GROUP BY ALL
"""

LABELLED_DATASET = f"WITH {_DATASET} SELECT * FROM dataset"

CLASS_BALANCE = f"""
WITH {_DATASET}, members AS (SELECT list_name, target FROM dataset UNION ALL SELECT 'all', target FROM labelled)
SELECT list_name, count(*) FILTER (target = 0) AS negatives, count(*) FILTER (target = 1) AS positives,
       positives / nullif(positives + negatives, 0) AS pos_share, negatives / nullif(positives, 0) AS pos_weight
FROM (VALUES ('train_val'), ('test'), ('all')) AS lists(list_name) LEFT JOIN members USING (list_name)
GROUP BY list_name
"""

FILE_LISTING = """
SELECT file_path, regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder,
       regexp_extract(file_path, '[^/]*$') AS file_name,
       regexp_extract(file_name, '(?s)^(.*)[.]', 1) AS stem, lower(regexp_extract(file_path, '[^.]*$')) AS extension,
       octet_length(file_bytes) AS size_bytes
FROM xray_files WHERE regexp_matches(file_path, '[.](jpe?g|png|bmp|tiff?|JPE?G|PNG|BMP|TIFF?)$')
"""
