"""Reference SQL (DuckDB dialect) for the matrix product of matrices 1 and 2."""

MATMUL = """
WITH l AS (SELECT DISTINCT i, j, value FROM matrix_entries WHERE matrix_id = 1),
r AS (SELECT DISTINCT i, j, value FROM matrix_entries WHERE matrix_id = 2)
SELECT l.i, r.j, sum(l.value * r.value) AS value
FROM l JOIN r ON l.j = r.i
GROUP BY l.i, r.j"""
