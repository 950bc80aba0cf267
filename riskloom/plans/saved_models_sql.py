"""Reference SQL (DuckDB dialect) for rescoring the saved tree ensembles.

A recursive walk takes every (model, record, tree) from the root to its
leaf: a present value goes left when ``value <= threshold``, a missing one
follows ``missing_left``; a split without a feature or threshold sends every
row the missing way (right when ``missing_left`` is missing).
"""

from riskloom import schema as S
from riskloom.plans.features_sql import RATIO_SQL, RECORDS_CTE

_NAMES = sorted(set(S.STATEMENT_INPUTS) | set(S.NO_STATEMENT_INPUTS))
_VALUES = ", ".join(f"(round_even(({RATIO_SQL.get(c, c)}) * 1000000.0, 0) / 1000000.0)::DOUBLE "
                    f"AS {c}" for c in _NAMES)

RESCORE_SAVED_MODELS = f"""WITH RECURSIVE {RECORDS_CTE},
wide AS (SELECT dataset, record_id, ar_revenue IS NOT NULL AS has_fin, {_VALUES} FROM recs),
vals AS (SELECT dataset, record_id, name, v FROM wide
         UNPIVOT INCLUDE NULLS (v FOR name IN ({', '.join(_NAMES)}))),
pairs AS (
  SELECT m.model_id, 'train' AS dataset, o.record_id
  FROM oof_scores o JOIN model_manifest m ON m.model_run = o.model_run AND m.fold = o.fold
  WHERE o.record_id IN (SELECT record_id FROM recs WHERE dataset = 'train')
  UNION ALL
  SELECT m.model_id, 'test', w.record_id
  FROM wide w JOIN model_manifest m
    ON (m.model_run = 'fin_lgbm' AND w.has_fin) OR (m.model_run = 'nofin_lgbm' AND NOT w.has_fin)
  WHERE w.dataset = 'test'
),
trees AS (SELECT DISTINCT n.model_id, n.tree_id FROM tree_nodes n
          JOIN model_manifest m USING (model_id) WHERE n.tree_id < m.best_iteration),
walk AS (
  SELECT p.model_id, p.dataset, p.record_id, t.tree_id, 0 AS node_id
  FROM pairs p JOIN trees t USING (model_id)
  UNION ALL
  SELECT w.model_id, w.dataset, w.record_id, w.tree_id,
         CASE WHEN v.v IS NULL OR isnan(v.v) OR n.threshold IS NULL OR n.feature IS NULL
              THEN (CASE WHEN n.missing_left THEN n.left_child ELSE n.right_child END)
              WHEN v.v <= n.threshold THEN n.left_child ELSE n.right_child END
  FROM walk w
  JOIN tree_nodes n ON n.model_id = w.model_id AND n.tree_id = w.tree_id
                   AND n.node_id = w.node_id
  LEFT JOIN vals v ON v.dataset = w.dataset AND v.record_id = w.record_id AND v.name = n.feature
  WHERE n.left_child <> -1
),
leaves AS (
  SELECT w.model_id, w.dataset, w.record_id, n.leaf_value
  FROM walk w JOIN tree_nodes n ON n.model_id = w.model_id AND n.tree_id = w.tree_id
                               AND n.node_id = w.node_id
  WHERE n.left_child = -1
)
SELECT l.model_id, l.dataset, l.record_id, any_value(m.base_value) + sum(l.leaf_value) AS margin,
       1 / (1 + exp(-(any_value(m.base_value) + sum(l.leaf_value)))) AS probability
FROM leaves l JOIN model_manifest m USING (model_id)
GROUP BY l.model_id, l.dataset, l.record_id"""

SQL = {"rescore_saved_models": RESCORE_SAVED_MODELS}
