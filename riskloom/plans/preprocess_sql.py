"""Reference SQL (DuckDB dialect) for the fitted preprocessing jobs."""

from __future__ import annotations

from riskloom import schema as S
from riskloom.plans.features_sql import RATIO_SQL, RECORDS_CTE


def _forest_cols() -> str:
    out = []
    for c in S.FOREST_CONTINUOUS:
        expr = RATIO_SQL.get(c, c)
        out.append(f"(CASE WHEN isinf({expr}) THEN 0.0 ELSE {expr} END)::DOUBLE AS {c}")
    return ", ".join(out)


_FOREST = f"""{RECORDS_CTE},
seg AS (SELECT dataset, record_id, ul_staff_range, {_forest_cols()}
        FROM recs WHERE ar_revenue IS NOT NULL),
fit AS (SELECT * FROM seg WHERE dataset = 'train'),
fit_long AS (UNPIVOT fit ON {', '.join(S.FOREST_CONTINUOUS)} INTO NAME column_name VALUE value)"""

IMPUTE_MEDIAN = f"""WITH {_FOREST}
SELECT column_name, count(value) AS present, quantile_cont(value, 0.5) AS median
FROM fit_long GROUP BY column_name"""

IMPUTE_ALTERNATIVES = f"""WITH {_FOREST},
freq AS (SELECT column_name, value, count(*) AS c FROM fit_long GROUP BY 1, 2),
top AS (SELECT column_name, max(c) AS m FROM freq GROUP BY 1),
mode AS (SELECT f.column_name, min(f.value) AS most_frequent FROM freq f
         JOIN top t ON f.column_name = t.column_name AND f.c = t.m GROUP BY 1)
SELECT l.column_name, avg(l.value) AS mean, any_value(mode.most_frequent) AS most_frequent,
       0.0 AS constant
FROM fit_long l JOIN mode USING (column_name) GROUP BY l.column_name"""

_FILLED = f"""{_FOREST},
med AS (SELECT column_name, quantile_cont(value, 0.5) AS median FROM fit_long GROUP BY 1),
n AS (SELECT count(*) AS n FROM fit),
filled_fit AS (
  SELECT column_name, value FROM fit_long
  UNION ALL
  SELECT m.column_name, m.median FROM med m, n,
    range(0, (n.n - (SELECT count(value) FROM fit_long l WHERE l.column_name = m.column_name))) r
),
stats AS (SELECT column_name, quantile_cont(value, 0.5) AS median,
                 quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.75) AS q75
          FROM filled_fit GROUP BY 1)"""

ROBUST_SCALE_STATS = f"""WITH {_FILLED}
SELECT column_name, median, q25, q75, CASE WHEN q75 - q25 = 0 THEN 1.0 ELSE q75 - q25 END AS scale
FROM stats"""

IMPUTE_AND_SCALE_ROWS = f"""WITH {_FILLED},
seg_long AS (SELECT dataset, record_id, column_name, value FROM seg
             UNPIVOT INCLUDE NULLS (value FOR column_name IN ({', '.join(S.FOREST_CONTINUOUS)})))
SELECT s.dataset, s.record_id, s.column_name,
       (COALESCE(s.value, m.median) - st.median)
         / (CASE WHEN st.q75 - st.q25 = 0 THEN 1.0 ELSE st.q75 - st.q25 END) AS value
FROM seg_long s JOIN med m USING (column_name) JOIN stats st USING (column_name)"""

MISSING_INDICATORS = f"""WITH {_FOREST},
flagged AS (SELECT column_name FROM (SELECT column_name, value FROM fit UNPIVOT INCLUDE NULLS
                                      (value FOR column_name IN ({', '.join(S.FOREST_CONTINUOUS)})))
            GROUP BY column_name HAVING count(*) FILTER (WHERE value IS NULL) > 0),
seg_long AS (SELECT dataset, record_id, column_name, value FROM seg
             UNPIVOT INCLUDE NULLS (value FOR column_name IN ({', '.join(S.FOREST_CONTINUOUS)})))
SELECT dataset, record_id, column_name || '_missing_flag' AS flag_name,
       CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END AS flag
FROM seg_long JOIN flagged USING (column_name)"""

ONE_HOT_STAFF_RANGE = f"""WITH {_FOREST},
cats AS (SELECT DISTINCT ul_staff_range AS category FROM fit)
SELECT dataset, record_id, category,
       CASE WHEN ul_staff_range IS NOT DISTINCT FROM category THEN 1.0 ELSE 0.0 END AS indicator
FROM seg, cats"""

SQL = {
    "impute_median": IMPUTE_MEDIAN,
    "impute_alternatives": IMPUTE_ALTERNATIVES,
    "robust_scale_stats": ROBUST_SCALE_STATS,
    "impute_and_scale_rows": IMPUTE_AND_SCALE_ROWS,
    "missing_indicators": MISSING_INDICATORS,
    "one_hot_staff_range": ONE_HOT_STAFF_RANGE,
}
