"""Reference SQL (DuckDB dialect) for parsing counted flower files."""

FLOWER_COUNTED_SCAN = """
WITH l AS (
  SELECT file_id, file_name, line_no, regexp_replace(line, '\\r\\z', '') AS txt FROM flower_lines),
h AS (SELECT file_id, string_split(txt, ',') AS hf FROM l WHERE line_no = 0),
b AS (SELECT *, string_split(txt, ',') AS f FROM l WHERE line_no > 0)
SELECT b.file_id, b.line_no,
  CASE WHEN contains(b.file_name, 'test') THEN 'test' ELSE 'training' END AS split,
  [CAST(f[1] AS FLOAT), CAST(f[2] AS FLOAT), CAST(f[3] AS FLOAT), CAST(f[4] AS FLOAT)]
    AS features,
  CAST(f[5] AS INTEGER) AS label,
  hf[3 + CAST(f[5] AS INTEGER)] AS class_name
FROM b LEFT JOIN h ON b.file_id = h.file_id
WHERE len(f) = 5
  AND regexp_full_match(f[1], '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
  AND regexp_full_match(f[2], '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
  AND regexp_full_match(f[3], '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
  AND regexp_full_match(f[4], '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
  AND regexp_full_match(f[5], '[0-2]')"""
