"""Reference SQL (DuckDB dialect) for the duplicate-profile jobs."""

from __future__ import annotations

from riskloom import schema as S
from riskloom.plans.features_sql import PROFILE_SQL, RATIO_SQL, RECORDS_CTE

_KEY = ", ".join(S.RAW_FEATURES)

DEDUP_KEEP_LAST = f"""WITH {RECORDS_CTE}
SELECT arg_max(record_id, record_id) AS record_id, arg_max(default_12m, record_id) AS default_12m
FROM recs WHERE dataset = 'train' GROUP BY {_KEY}"""

GROUP_DUPLICATES = f"""WITH {RECORDS_CTE}
SELECT dataset, record_id,
       min(record_id) OVER (PARTITION BY dataset, {_KEY}) AS duplicates_group,
       count(*) OVER (PARTITION BY dataset, {_KEY}) AS group_rows
FROM recs"""

GROUP_DUPLICATES_ACROSS_TABLES = f"""WITH {RECORDS_CTE}
SELECT dataset, record_id,
       min(record_id) OVER (PARTITION BY {_KEY}) AS duplicates_group,
       count(*) FILTER (WHERE dataset = 'train') OVER (PARTITION BY {_KEY}) AS train_rows,
       count(*) FILTER (WHERE dataset = 'test') OVER (PARTITION BY {_KEY}) AS test_rows
FROM recs"""

DUPLICATE_GROUP_SIZES = f"""WITH {RECORDS_CTE},
g AS (SELECT count(*) AS group_size, count(*) FILTER (WHERE default_12m = 1) AS defaults
      FROM recs WHERE dataset = 'train' GROUP BY {_KEY})
SELECT group_size, count(*) AS groups, sum(group_size)::BIGINT AS records,
       sum(defaults)::BIGINT AS defaults
FROM g GROUP BY group_size"""

DUPLICATE_LABEL_CONFLICTS = f"""WITH {RECORDS_CTE},
g AS (SELECT min(record_id) AS duplicates_group, count(*) AS records,
             count(*) FILTER (WHERE default_12m = 1) AS defaults,
             arg_max(default_12m, record_id) AS last_label
      FROM recs WHERE dataset = 'train' GROUP BY {_KEY})
SELECT * FROM g WHERE defaults > 0 AND defaults < records"""

SQL = {
    "dedup_keep_last": DEDUP_KEEP_LAST,
    "group_duplicates": GROUP_DUPLICATES,
    "group_duplicates_across_tables": GROUP_DUPLICATES_ACROSS_TABLES,
    "duplicate_group_sizes": DUPLICATE_GROUP_SIZES,
    "duplicate_label_conflicts": DUPLICATE_LABEL_CONFLICTS,
}

FOLD_LEAKAGE_CHECK = f"""WITH {RECORDS_CTE},
t AS (SELECT * FROM recs WHERE dataset = 'train'),
g AS (SELECT min(record_id) OVER (PARTITION BY {_KEY}) AS duplicates_group, record_id FROM t)
SELECT o.model_run, g.duplicates_group, count(DISTINCT o.fold) AS folds, count(*) AS records
FROM oof_scores o JOIN g USING (record_id)
GROUP BY o.model_run, g.duplicates_group HAVING count(DISTINCT o.fold) >= 2"""

SQL["fold_leakage_check"] = FOLD_LEAKAGE_CHECK

_HAS_NA = "CAST(" + " OR ".join(f"{c} IS NULL" for c in S.RAW_FEATURES) + " AS INTEGER)"

BUILD_FEATURE_TABLES = f"""WITH {RECORDS_CTE}
SELECT dataset, record_id, {_HAS_NA} AS has_na, ar_revenue IS NOT NULL AS has_fin,
       ar_revenue IS NULL AS no_fin,
       {', '.join(f'{v} AS {k}' for k, v in {**RATIO_SQL, **PROFILE_SQL}.items())},
       min(record_id) OVER (PARTITION BY dataset, {_KEY}) AS duplicates_group
FROM recs"""

SQL["build_feature_tables"] = BUILD_FEATURE_TABLES


def _parity_key() -> list[str]:
    code = ("(CASE ul_staff_range WHEN '[1-100]' THEN 1 WHEN '(100-500]' THEN 2 "
            "WHEN '> 500' THEN 3 END)")
    cols = []
    for c in S.RAW_FEATURES:
        if c == S.STAFF_RANGE:
            cols += [f"(ul_staff_range IS NOT NULL AND {code} IS NULL)::INTEGER",
                     f"(CASE WHEN ul_staff_range IS NULL THEN -1.0 ELSE {code} END)::DOUBLE",
                     f"(CASE WHEN {code} IS NULL THEN ul_staff_range END)"]
        else:
            cols.append(f"COALESCE({c}, -1.0)")
    cols.append("(ar_revenue IS NOT NULL)::INTEGER")
    cols += [f"COALESCE({v}, -1.0)" for v in {**RATIO_SQL, **PROFILE_SQL}.values()]
    cols.append("(CASE WHEN dataset = 'test' THEN 1 ELSE 0 END)")
    return cols


_PKEY = _parity_key()

GROUP_DUPLICATES_DENSE_PARITY = f"""WITH {RECORDS_CTE},
k AS (SELECT dataset, record_id, {', '.join(f'{e} AS k{i}' for i, e in enumerate(_PKEY))}
      FROM recs)
SELECT dataset, record_id, k{len(_PKEY) - 1}::INTEGER AS test_flg,
       dense_rank() OVER (ORDER BY {', '.join(f'k{i} ASC NULLS FIRST' for i in range(len(_PKEY)))})
         - 1 AS duplicates_group,
       count(*) OVER (PARTITION BY {', '.join(f'k{i}' for i in range(len(_PKEY)))}) AS group_rows
FROM k"""

SQL["group_duplicates_dense_parity"] = GROUP_DUPLICATES_DENSE_PARITY
