"""Reference SQL (DuckDB dialect) for the deterministic digit-image queries."""

# Complete images (784 bytes), one per image_id, with pixels as byte / 255.
_DECODED = """
WITH d AS (
  SELECT image_id, split, label,
    list_transform(range(784), lambda i: CAST(
      CAST(('0x' || substr(hex(pixels), 2 * i + 1, 2)) AS INTEGER) / 255.0 AS FLOAT)) AS p
  FROM (SELECT DISTINCT ON (image_id) * FROM digit_images)
  WHERE octet_length(pixels) = 784)
"""

DIGIT_DECODE = _DECODED + "SELECT image_id, split, label, p AS pixels FROM d"

DIGIT_MAX_POOL = _DECODED + """
SELECT image_id, list_transform(range(196), lambda k: greatest(
  p[(2 * (k // 14)) * 28 + 2 * (k % 14) + 1], p[(2 * (k // 14)) * 28 + 2 * (k % 14) + 2],
  p[(2 * (k // 14) + 1) * 28 + 2 * (k % 14) + 1], p[(2 * (k // 14) + 1) * 28 + 2 * (k % 14) + 2]))
  AS pooled
FROM d"""

DIGIT_CLASS_MEANS = _DECODED + """
, tr AS (SELECT * FROM d WHERE split = 'train' AND label IS NOT NULL),
u AS (SELECT label, unnest(p) AS v, unnest(range(784)) AS idx FROM tr),
m AS (SELECT label, idx, avg(v) AS mv FROM u GROUP BY label, idx),
k AS (SELECT label, count(*) AS images,
             avg(len(list_filter(p, lambda x: x > 0)) / 784.0) AS ink
      FROM tr GROUP BY label)
SELECT k.label, k.images, list(m.mv ORDER BY m.idx) AS mean_pixels, k.ink
FROM k JOIN m ON k.label = m.label
GROUP BY k.label, k.images, k.ink"""

# The default kernel: one 5×5 kernel of 1/25 with bias 0, zero padding, stride 1.
DIGIT_CONV_FEATURES = _DECODED + """
SELECT image_id, list_transform(range(784), lambda k: list_sum(list_transform(range(25),
  lambda q: CASE WHEN k // 28 + q // 5 - 2 BETWEEN 0 AND 27 AND k % 28 + q % 5 - 2 BETWEEN 0 AND 27
    THEN CAST(p[(k // 28 + q // 5 - 2) * 28 + (k % 28 + q % 5 - 2) + 1] AS DOUBLE) * (1.0 / 25)
    ELSE CAST(0 AS DOUBLE) END))) AS features
FROM d"""
