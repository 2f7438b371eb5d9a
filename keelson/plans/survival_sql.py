"""Reference SQL (DuckDB dialect) for the deterministic passenger queries.

Each constant states, in plain SQL over the raw tables, what the query of
the same name returns.  Tests run both and compare.
"""

# Current version of every passenger of both manifests, with trimmed age and fare text.
_CURRENT = """
WITH tr AS (
  SELECT 'train' AS source, passenger_id, survived, pclass, name, sex, age, sibsp, parch,
         fare, embarked, updated_at
  FROM passenger_train
  QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY updated_at DESC) = 1),
te AS (
  SELECT 'test' AS source, passenger_id, CAST(NULL AS INTEGER) AS survived, pclass, name, sex,
         age, sibsp, parch, fare, embarked, updated_at
  FROM passenger_test
  QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY updated_at DESC) = 1),
cur AS (
  SELECT *, regexp_replace(age, '^\\s+|\\s+$', '', 'g') AS a,
            regexp_replace(fare, '^\\s+|\\s+$', '', 'g') AS f
  FROM (SELECT * FROM tr UNION ALL SELECT * FROM te)),
chk AS (
  SELECT *, CASE
    WHEN pclass IS NULL OR pclass NOT IN (1, 2, 3) THEN 'pclass'
    WHEN sibsp IS NULL THEN 'sibsp'
    WHEN parch IS NULL THEN 'parch'
    WHEN source = 'train' AND survived IS NULL THEN 'survived'
    WHEN a IS NOT NULL AND a <> '' AND NOT regexp_full_match(a, '[0-9]+(\\.[0-9]+)?') THEN 'age'
    WHEN f IS NOT NULL AND f <> '' AND NOT regexp_full_match(f, '[0-9]+(\\.[0-9]+)?') THEN 'fare'
  END AS reason
  FROM cur),
valid AS (
  SELECT passenger_id, source, survived, pclass, name, sex,
         CAST(nullif(a, '') AS DOUBLE) AS age, sibsp, parch,
         CAST(nullif(f, '') AS DOUBLE) AS fare, embarked, updated_at
  FROM chk WHERE reason IS NULL)
"""

PASSENGER_INGEST = _CURRENT + "SELECT * FROM valid"

PASSENGER_INVALID_ROWS = _CURRENT + """
SELECT source, passenger_id, updated_at, reason FROM chk WHERE reason IS NOT NULL"""

PASSENGER_FEATURES_ONEHOT = _CURRENT + """
SELECT source, passenger_id, survived AS label,
  [CASE WHEN pclass = 1 THEN 1.0 ELSE 0.0 END, CASE WHEN pclass = 2 THEN 1.0 ELSE 0.0 END,
   CASE WHEN pclass = 3 THEN 1.0 ELSE 0.0 END,
   CASE WHEN sex IS NOT DISTINCT FROM 'male' THEN 1.0 ELSE 0.0 END,
   coalesce(age, 0.0), CASE WHEN age IS NULL THEN 0.0 ELSE 1.0 END,
   CAST(sibsp AS DOUBLE), CAST(parch AS DOUBLE),
   coalesce(fare, 0.0), CASE WHEN fare IS NULL THEN 0.0 ELSE 1.0 END,
   CASE WHEN embarked IS NOT NULL AND embarked <> '' THEN 1.0 ELSE 0.0 END,
   CASE WHEN embarked IS NOT DISTINCT FROM 'S' THEN 1.0 ELSE 0.0 END,
   CASE WHEN embarked IS NOT DISTINCT FROM 'C' THEN 1.0 ELSE 0.0 END,
   CASE WHEN embarked IS NOT DISTINCT FROM 'Q' THEN 1.0 ELSE 0.0 END] AS features
FROM valid"""

PASSENGER_FEATURES_ORDINAL = _CURRENT + """
SELECT source, passenger_id, survived AS label,
  [CAST(pclass - 1 AS DOUBLE),
   CASE WHEN sex IS NOT DISTINCT FROM 'male' THEN 1.0 ELSE 0.0 END,
   coalesce(age, 0.0), CASE WHEN age IS NULL THEN 0.0 ELSE 1.0 END,
   CAST(sibsp AS DOUBLE), CAST(parch AS DOUBLE),
   coalesce(fare, 0.0), CASE WHEN fare IS NULL THEN 0.0 ELSE 1.0 END,
   CASE WHEN embarked IS NOT NULL AND embarked <> '' THEN 1.0 ELSE 0.0 END,
   CASE WHEN embarked IS NOT DISTINCT FROM 'S' THEN 1.0 ELSE 0.0 END,
   CASE WHEN embarked IS NOT DISTINCT FROM 'C' THEN 1.0 ELSE 0.0 END,
   CASE WHEN embarked IS NOT DISTINCT FROM 'Q' THEN 1.0 ELSE 0.0 END] AS features
FROM valid"""

RULE_BASELINE_PREDICTIONS = """
SELECT passenger_id, CAST(CASE WHEN sex IS NOT DISTINCT FROM 'female' THEN 1 ELSE 0 END AS INTEGER)
       AS survived
FROM passenger_test
QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY updated_at DESC) = 1"""

WRITE_PREDICTIONS_CSV = RULE_BASELINE_PREDICTIONS

_LABELLED = """
WITH lab AS (
  SELECT passenger_id, survived, pclass, sex,
         CAST(CASE WHEN sex IS NOT DISTINCT FROM 'female' THEN 1 ELSE 0 END AS INTEGER)
           AS prediction
  FROM passenger_train
  QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY updated_at DESC) = 1)
"""

RULE_BASELINE_ERROR_RATE = _LABELLED + """
SELECT count(*) AS rows, count(*) FILTER (WHERE prediction <> survived) AS mismatches,
       CAST(count(*) FILTER (WHERE prediction <> survived) AS DOUBLE) / nullif(count(*), 0)
         AS error_rate
FROM lab WHERE survived IS NOT NULL"""

RULE_BASELINE_MISMATCHES = _LABELLED + """
SELECT passenger_id, survived, prediction
FROM lab WHERE survived IS NOT NULL AND prediction <> survived"""

SURVIVAL_RATE_BY_GROUP = _LABELLED + """
SELECT pclass, sex, count(*) AS passengers, count(*) FILTER (WHERE survived = 1) AS survivors,
       CAST(count(*) FILTER (WHERE survived = 1) AS DOUBLE) / count(*) AS survival_rate
FROM lab WHERE survived IS NOT NULL
GROUP BY pclass, sex"""

PASSENGER_CSV_ROUNDTRIP = """
SELECT passenger_id, survived, pclass, nullif(name, '') AS name, nullif(sex, '') AS sex,
       nullif(age, '') AS age, sibsp, parch, nullif(ticket, '') AS ticket,
       nullif(fare, '') AS fare, nullif(cabin, '') AS cabin, nullif(embarked, '') AS embarked,
       updated_at
FROM passenger_train
QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY updated_at DESC) = 1"""

CONTIGUOUS_BATCHES_PASSENGERS = _CURRENT + """
, t AS (SELECT passenger_id, row_number() OVER (ORDER BY passenger_id) - 1 AS r,
               count(*) OVER () AS n
        FROM valid WHERE source = 'train')
SELECT passenger_id,
       CAST(CASE WHEN n < 10 THEN 9 ELSE least(floor(r / (n // 10)), 9) END AS INTEGER) AS batch
FROM t"""

PASSENGER_DRIFT_REPORT = "WITH encoded AS (" + PASSENGER_FEATURES_ONEHOT + """),
slots AS (SELECT source, unnest(range(1, 15)) AS slot, unnest(features) AS v FROM encoded)
SELECT CAST(s.range AS INTEGER) AS slot, avg(v) FILTER (source = 'train') AS train_mean, avg(v) FILTER (source = 'test') AS test_mean,
  CASE WHEN min(v) FILTER (source = 'train') < max(v) FILTER (source = 'train')
    THEN (avg(v) FILTER (source = 'test') - avg(v) FILTER (source = 'train')) / stddev_pop(v) FILTER (source = 'train') END AS shift
FROM range(1, 15) s LEFT JOIN slots ON slots.slot = s.range GROUP BY s.range"""
