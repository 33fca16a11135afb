"""DuckDB reference SQL defining the expected results of selected corpus queries."""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH pages AS MATERIALIZED (
    SELECT *, row_number() OVER () AS page, count(*) OVER (PARTITION BY source) AS host_pages,
           string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
), lines AS (
    SELECT page, source, host_pages, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM pages
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM lines
), counted AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, bare) AS on_pages FROM trimmed
), judged AS (
    SELECT *, bare <> '' AND on_pages >= 3 AND 100 * on_pages > host_pages AS dropped FROM counted
), rebuilt AS (
    SELECT page, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped_lines,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS kept
    FROM judged GROUP BY page
)
SELECT doc_id, source, CASE WHEN text IS NOT NULL THEN kept END AS text, n_lines, n_dropped_lines
FROM pages JOIN rebuilt USING (page)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), firsts AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id FROM payloads
), judged AS (
    SELECT *, payload_bytes >= 100 AND page_id IS DISTINCT FROM first_id AS revisits FROM firsts
)
SELECT page_id, payload_bytes, payload_digest, CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisits THEN first_id END AS refers_to
FROM judged
"""
