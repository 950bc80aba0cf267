"""Reference SQL (DuckDB dialect) for the jobs that judge model inputs."""

from __future__ import annotations

from riskloom import schema as S
from riskloom.plans.features_sql import PROFILE_SQL, RATIO_SQL, RECORDS_CTE

_DERIVED = {**RATIO_SQL, **PROFILE_SQL}


def _values(names: list[str], segment: str) -> str:
    columns = ", ".join(f"({_DERIVED.get(n, n)})::DOUBLE AS {n}" for n in names)
    test = "IS NOT NULL" if segment == "fin" else "IS NULL"
    return f"""SELECT '{segment}' AS segment, dataset, record_id, default_12m, feature, value
  FROM (SELECT dataset, record_id, default_12m, COLUMNS('^__') FROM (
          SELECT dataset, record_id, default_12m, {columns.replace(' AS ', ' AS __')}
          FROM recs WHERE ar_revenue {test}))
  UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^__')))"""


def _long(fin: list[str], nofin: list[str]) -> str:
    return f"""vals AS (
  SELECT segment, dataset, record_id, default_12m, feature[3:] AS feature,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM ({_values(fin, 'fin')} UNION ALL {_values(nofin, 'nofin')}))"""


INPUT_DRIFT = f"""WITH {RECORDS_CTE}, {_long(S.STATEMENT_INPUTS, S.NO_STATEMENT_INPUTS)},
sizes AS (SELECT segment, feature, count(value) FILTER (dataset = 'train') AS a,
                 count(value) FILTER (dataset = 'test') AS b,
                 avg((value IS NULL)::INT) FILTER (dataset = 'train') AS train_missing,
                 avg((value IS NULL)::INT) FILTER (dataset = 'test') AS test_missing
          FROM vals GROUP BY ALL),
steps AS (SELECT segment, feature,
                 count(*) FILTER (dataset = 'train') OVER w AS a_to, count(*) FILTER (dataset = 'test') OVER w AS b_to
          FROM vals WHERE value IS NOT NULL WINDOW w AS (PARTITION BY segment, feature ORDER BY value))
SELECT z.segment, z.feature, z.train_missing, z.test_missing,
       max(abs(s.a_to / nullif(z.a, 0) - s.b_to / nullif(z.b, 0))) AS distance
FROM sizes z LEFT JOIN steps s USING (segment, feature) GROUP BY ALL"""

_CANDIDATES = S.NUMERIC_RAW + S.DERIVED_NAMES
SCREEN_FEATURES = f"""WITH {RECORDS_CTE}, {_long(_CANDIDATES, _CANDIDATES)},
ranks AS (
  SELECT segment, record_id, default_12m, feature, value,
         rank() OVER (PARTITION BY segment, feature ORDER BY value NULLS FIRST)
         + (count(*) OVER (PARTITION BY segment, feature, value) - 1) / 2 AS r
  FROM vals WHERE dataset = 'train'),
aucs AS (
  SELECT segment, feature, count(value) AS present,
         (sum(r) FILTER (default_12m = 1) - p * (p + 1) / 2) / (p * (n - p)) AS auc, round(abs(auc - 0.5), 9) AS gap
  FROM (SELECT *, count(*) FILTER (default_12m = 1) OVER w AS p, count(*) OVER w AS n
        FROM ranks WINDOW w AS (PARTITION BY segment, feature))
  GROUP BY segment, feature, p, n),
pairs AS (
  SELECT a.segment, a.feature, b.feature AS other,
         CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS c
  FROM ranks a JOIN ranks b ON a.segment = b.segment AND a.record_id = b.record_id AND a.feature <> b.feature
  GROUP BY ALL),
better AS (
  SELECT p.*, row_number() OVER (PARTITION BY p.segment, p.feature ORDER BY round(abs(p.c), 9) DESC, p.other) AS k
  FROM pairs p JOIN aucs a ON a.segment = p.segment AND a.feature = p.feature
  JOIN aucs b ON b.segment = p.segment AND b.feature = p.other
  WHERE p.c IS NOT NULL AND (b.gap > a.gap OR (b.gap = a.gap AND b.feature < a.feature)))
SELECT a.segment, a.feature, a.present, a.auc, b.other AS repeats, b.c AS correlation
FROM aucs a LEFT JOIN better b ON b.segment = a.segment AND b.feature = a.feature AND b.k = 1"""

SQL = {"input_drift": INPUT_DRIFT, "screen_features": SCREEN_FEATURES}
