"""Reference SQL (DuckDB dialect) for the held-out fold sets."""

from riskloom import schema as S
from riskloom.plans.features_sql import RATIO_SQL, RECORDS_CTE

_ROUNDED = ", ".join(
    f"(round_even(({RATIO_SQL.get(c, c)}) * 1000000.0, 0) / 1000000.0) AS {c}"
    for c in S.STATEMENT_INPUTS)

FOLD_HELD_OUT_FEATURES = f"""WITH {RECORDS_CTE},
t AS (SELECT record_id, {_ROUNDED} FROM recs WHERE dataset = 'train')
SELECT o.fold, t.* FROM oof_scores o JOIN t USING (record_id) WHERE o.model_run = 'fin_lgbm'"""

SQL = {"fold_held_out_features": FOLD_HELD_OUT_FEATURES}
