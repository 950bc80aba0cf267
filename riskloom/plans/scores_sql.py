"""Reference SQL (DuckDB dialect) for the jobs over stored run outputs."""

from __future__ import annotations

_LABELS = "labels AS (SELECT DISTINCT record_id, default_12m FROM company_train)"
_SCORED = f"""{_LABELS},
scored AS (
  SELECT o.model_run, o.record_id, o.fold, o.seed_probs, o.weight,
         list_sum(o.seed_probs) / len(o.seed_probs) AS probability, l.default_12m AS label
  FROM oof_scores o JOIN labels l USING (record_id)
),
cut AS (SELECT model_run, max(cutoff) AS cutoff FROM model_manifest GROUP BY model_run)"""
_LATEST = """latest AS (
  SELECT model_run, record_id, arg_max(model_probs, scored_at) AS model_probs
  FROM test_scores GROUP BY model_run, record_id
)"""


def _auc(source: str, group: str, score: str, weight: str = "COALESCE(weight, 1.0)") -> str:
    """Exact weighted AUC per group: sum over scores of pos weight x (neg weight below + half)."""
    return f"""(
  SELECT {group}, sum(pw * (nbelow + nw / 2)) / (sum(pw) * sum(nw)) AS auc_raw,
         sum(pn) AS positives, sum(nn) AS negatives
  FROM (
    SELECT *, COALESCE(sum(nw) OVER (PARTITION BY {group} ORDER BY s
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nbelow
    FROM (SELECT {group}, {score} AS s,
                 sum(CASE WHEN round(label) = 1 THEN {weight} ELSE 0 END) AS pw,
                 sum(CASE WHEN round(label) = 0 THEN {weight} ELSE 0 END) AS nw,
                 count(*) FILTER (WHERE round(label) = 1) AS pn,
                 count(*) FILTER (WHERE round(label) = 0) AS nn
          FROM {source} GROUP BY {group}, {score})
  ) GROUP BY {group}
)"""


ATTACH_PREDICTIONS = f"""WITH {_SCORED}
SELECT model_run, record_id, fold, probability, label AS default_12m FROM scored"""

AVERAGE_SEEDS = """SELECT model_run, record_id, fold,
  list_sum(seed_probs) / len(seed_probs) AS probability FROM oof_scores"""

STACK_FOLD_OUTPUTS = """SELECT model_run, record_id,
  ([45657, 45667, 45677])[i]::INTEGER AS seed, fold, seed_probs[i] AS probability
FROM oof_scores, range(1, 4) t(i)"""

RESOLVE_WEIGHTS = """SELECT model_run, record_id, COALESCE(weight, 1.0) AS eval_weight,
  COALESCE(weight, 1.0) AS fit_weight FROM oof_scores"""

ENSEMBLE_PREDICT = f"""WITH {_LATEST}
SELECT model_run, record_id, list_sum(model_probs) / len(model_probs) AS probability,
       list_max(model_probs) - list_min(model_probs) AS spread FROM latest"""

MAKE_SUBMISSION = f"""WITH {_LATEST},
cut AS (SELECT model_run, max(cutoff) AS cutoff FROM model_manifest GROUP BY model_run)
SELECT l.model_run, l.record_id AS id,
  CAST(list_sum(model_probs) / len(model_probs) > c.cutoff AS INTEGER) AS predict
FROM latest l JOIN cut c USING (model_run)"""

APPLY_CUTOFF = """WITH cut AS (SELECT model_run, max(cutoff) AS cutoff FROM model_manifest
                 GROUP BY model_run)
SELECT o.model_run, record_id, list_sum(seed_probs) / len(seed_probs) AS probability,
  CAST(list_sum(seed_probs) / len(seed_probs) > c.cutoff AS INTEGER) AS decision
FROM oof_scores o JOIN cut c USING (model_run)"""

DECISION_METRICS = f"""WITH {_SCORED},
c AS (
  SELECT s.model_run,
    count(*) FILTER (WHERE label = 1 AND probability > cutoff) AS tp,
    count(*) FILTER (WHERE label = 0 AND probability > cutoff) AS fp,
    count(*) FILTER (WHERE label = 1 AND NOT probability > cutoff) AS fn,
    count(*) FILTER (WHERE label = 0 AND NOT probability > cutoff) AS tn
  FROM scored s JOIN cut USING (model_run) GROUP BY s.model_run
)
SELECT model_run, tp, fp, fn, tn,
  (tp + tn)::DOUBLE / (tp + fp + fn + tn) AS accuracy,
  ((CASE WHEN tp + fn = 0 THEN 0 ELSE tp::DOUBLE / (tp + fn) END)
   + (CASE WHEN tn + fp = 0 THEN 0 ELSE tn::DOUBLE / (tn + fp) END)) / 2 AS balanced_accuracy,
  ((CASE WHEN tp + fn = 0 THEN 0 ELSE tp::DOUBLE / (tp + fn) END)
   + (CASE WHEN tn + fp = 0 THEN 0 ELSE tn::DOUBLE / (tn + fp) END)) / 2 AS decision_auc,
  CASE WHEN tp + fp = 0 THEN 0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1
FROM c"""

ROC_AUC = f"""WITH {_SCORED}
SELECT model_run, CASE WHEN positives > 0 AND negatives > 0 THEN auc_raw END AS auc,
       positives, negatives
FROM {_auc('scored', 'model_run', 'probability')}"""

FOLD_SCORES = f"""WITH {_SCORED},
per_seed AS (
  SELECT model_run, ([45657, 45667, 45677])[i]::INTEGER AS seed, fold, weight, label,
         seed_probs[i] AS score
  FROM scored, range(1, 4) t(i)
)
SELECT model_run, seed, fold,
       round(CASE WHEN positives > 0 AND negatives > 0 THEN auc_raw END, 5) AS auc,
       positives + negatives AS rows, positives
FROM {_auc('per_seed', 'model_run, seed, fold', 'score')}"""

CALIBRATION_TABLE = f"""WITH {_SCORED}
SELECT model_run, LEAST(floor(probability * 10) + 1, 10)::INTEGER AS band, count(*) AS records,
       count(*) FILTER (WHERE label = 1) AS defaults, avg(probability) AS mean_probability,
       count(*) FILTER (WHERE label = 1)::DOUBLE / count(*) AS default_rate
FROM scored GROUP BY 1, 2"""

FOLD_BALANCE_REPORT = f"""WITH {_SCORED}
SELECT model_run, fold, count(*) AS records, count(*) FILTER (WHERE label = 1) AS defaults,
       count(*) FILTER (WHERE label = 1)::DOUBLE / count(*) AS default_rate,
       sum(COALESCE(weight, 1.0)) AS weight_sum
FROM scored GROUP BY 1, 2"""

MERGE_SUBMISSION_FILES = "SELECT id, predict FROM submission_files ORDER BY id"

SQL = {
    "attach_predictions": ATTACH_PREDICTIONS,
    "average_seeds": AVERAGE_SEEDS,
    "stack_fold_outputs": STACK_FOLD_OUTPUTS,
    "resolve_weights": RESOLVE_WEIGHTS,
    "ensemble_predict": ENSEMBLE_PREDICT,
    "make_submission": MAKE_SUBMISSION,
    "apply_cutoff": APPLY_CUTOFF,
    "decision_metrics": DECISION_METRICS,
    "roc_auc": ROC_AUC,
    "fold_scores": FOLD_SCORES,
    "calibration_table": CALIBRATION_TABLE,
    "fold_balance_report": FOLD_BALANCE_REPORT,
    "merge_submission_files": MERGE_SUBMISSION_FILES,
}

_REPORT_COUNTS = f"""WITH {_SCORED},
c AS (
  SELECT s.model_run,
    count(*) FILTER (WHERE label = 1 AND probability > cutoff) AS tp,
    count(*) FILTER (WHERE label = 0 AND probability > cutoff) AS fp,
    count(*) FILTER (WHERE label = 1 AND NOT probability > cutoff) AS fn,
    count(*) FILTER (WHERE label = 0 AND NOT probability > cutoff) AS tn
  FROM scored s JOIN cut USING (model_run) GROUP BY s.model_run
),
k AS (
  SELECT model_run, tp + fp + fn + tn AS n, tp + fn AS s1, tn + fp AS s0,
    CASE WHEN tp + fp = 0 THEN 0 ELSE tp::DOUBLE / (tp + fp) END AS p1,
    CASE WHEN tp + fn = 0 THEN 0 ELSE tp::DOUBLE / (tp + fn) END AS r1,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1,
    CASE WHEN tn + fn = 0 THEN 0 ELSE tn::DOUBLE / (tn + fn) END AS p0,
    CASE WHEN tn + fp = 0 THEN 0 ELSE tn::DOUBLE / (tn + fp) END AS r0,
    CASE WHEN 2 * tn + fn + fp = 0 THEN 0 ELSE 2.0 * tn / (2 * tn + fn + fp) END AS f0,
    (tp + tn)::DOUBLE / (tp + fp + fn + tn) AS acc
  FROM c
)"""

CLASSIFICATION_REPORT = f"""{_REPORT_COUNTS}
SELECT model_run, '0' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM k
UNION ALL SELECT model_run, '1', p1, r1, f1, s1 FROM k
UNION ALL SELECT model_run, 'accuracy', NULL, NULL, acc, n FROM k
UNION ALL SELECT model_run, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM k
UNION ALL SELECT model_run, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,
                 (f0 * s0 + f1 * s1) / n, n FROM k"""

CUTOFF_SWEEP = f"""WITH {_SCORED},
c AS (
  SELECT model_run, k / 100 AS cutoff,
    count(*) FILTER (WHERE label = 1 AND probability > k / 100) AS tp,
    count(*) FILTER (WHERE label = 0 AND probability > k / 100) AS fp,
    count(*) FILTER (WHERE label = 1 AND NOT probability > k / 100) AS fn,
    count(*) FILTER (WHERE label = 0 AND NOT probability > k / 100) AS tn
  FROM scored, range(1, 31) t(k) GROUP BY model_run, k
)
SELECT model_run, cutoff, tp, fp, fn, tn,
  CASE WHEN tp + fp = 0 THEN 0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1
FROM c"""

_PER_SEED = """per_seed AS (
  SELECT model_run, ([45657, 45667, 45677])[i]::INTEGER AS seed, fold, weight, label,
         seed_probs[i] AS score
  FROM scored, range(1, 4) t(i)
)"""

CV_SUMMARY = f"""WITH {_SCORED}, {_PER_SEED},
f AS (SELECT model_run, seed, fold,
             round(CASE WHEN positives > 0 AND negatives > 0 THEN auc_raw END, 5) AS auc
      FROM {_auc('per_seed', 'model_run, seed, fold', 'score')}),
p AS (SELECT model_run, seed, CASE WHEN positives > 0 AND negatives > 0 THEN auc_raw END AS auc
      FROM {_auc('per_seed', 'model_run, seed', 'score')})
SELECT f.model_run, f.seed, round(avg(f.auc), 5) AS cv_mean, round(stddev_pop(f.auc), 5) AS cv_std,
       round(any_value(p.auc), 5) AS pooled_auc
FROM f JOIN p USING (model_run, seed) GROUP BY f.model_run, f.seed"""

ENSEMBLE_CV_SUMMARY = f"""WITH {_SCORED},
f AS (SELECT model_run, fold,
             round(CASE WHEN positives > 0 AND negatives > 0 THEN auc_raw END, 5) AS auc
      FROM {_auc('scored', 'model_run, fold', 'probability')}),
p AS (SELECT model_run, CASE WHEN positives > 0 AND negatives > 0 THEN auc_raw END AS auc
      FROM {_auc('scored', 'model_run', 'probability')})
SELECT f.model_run, round(avg(f.auc), 5) AS CV_score, round(any_value(p.auc), 5) AS train_score,
       round(stddev_pop(f.auc), 5) AS train_score_std
FROM f JOIN p USING (model_run) GROUP BY f.model_run"""

SLICE_SCORES = f"""WITH {_SCORED},
band AS (SELECT DISTINCT record_id, ul_staff_range FROM company_train),
masked AS (SELECT s.* FROM scored s JOIN band b USING (record_id)
           WHERE b.ul_staff_range = '[1-100]')
SELECT model_run, fold, round(CASE WHEN positives > 0 AND negatives > 0 THEN auc_raw END, 5) AS auc,
       positives + negatives AS rows
FROM {_auc('masked', 'model_run, fold', 'probability')}
UNION ALL
SELECT model_run, NULL::INTEGER, round(CASE WHEN positives > 0 AND negatives > 0 THEN auc_raw END, 5),
       positives + negatives
FROM {_auc('masked', 'model_run', 'probability')}"""

FOLD_SPLIT_COUNTS = """WITH band AS (SELECT DISTINCT record_id, ul_staff_range FROM company_train),
m AS (SELECT o.model_run, o.record_id, o.fold,
             (b.record_id IS NOT NULL AND b.ul_staff_range IS NULL) AS excluded
      FROM oof_scores o LEFT JOIN band b USING (record_id)),
folds AS (SELECT DISTINCT model_run, fold FROM m)
SELECT f.model_run, f.fold,
  count(*) FILTER (WHERE m.fold <> f.fold AND NOT m.excluded) AS train_rows,
  count(*) FILTER (WHERE m.fold = f.fold) AS held_out_rows,
  count(*) FILTER (WHERE m.fold <> f.fold AND m.excluded) AS excluded_rows
FROM folds f JOIN m USING (model_run) GROUP BY f.model_run, f.fold"""

AUDIT_SUBMISSION = f"""WITH {_SCORED}, {_LATEST},
decided AS (SELECT l.record_id AS id, ((list_sum(model_probs) / len(model_probs)) > c.cutoff)::INT AS predict
            FROM latest l JOIN cut c USING (model_run)),
ids AS (SELECT record_id AS id FROM company_test UNION SELECT id FROM submission_files),
lines AS (SELECT id, count(DISTINCT file_name) AS files, CASE WHEN min(predict) = max(predict) THEN min(predict) END AS delivered
          FROM submission_files GROUP BY id),
wanted AS (SELECT id, CASE WHEN min(predict) = max(predict) THEN min(predict) END AS expected FROM decided GROUP BY id)
SELECT i.id, i.id IN (SELECT record_id FROM company_test) AS known, COALESCE(l.files, 0) AS files, l.delivered, w.expected,
       COALESCE(i.id IN (SELECT record_id FROM company_test) AND l.files = 1 AND l.delivered = w.expected, false) AS ok
FROM ids i LEFT JOIN lines l USING (id) LEFT JOIN wanted w USING (id)"""

# The isotonic rate at point i is the largest, over starts a <= i, of the smallest mean label of a..b, b >= i.
CALIBRATE_SCORES = f"""WITH {_SCORED}, {_LATEST},
points AS (SELECT model_run, round(probability, 9) AS score, sum(label * COALESCE(weight, 1.0)) AS y,
                  sum(COALESCE(weight, 1.0)) AS w FROM scored WHERE COALESCE(weight, 1.0) > 0 GROUP BY ALL),
sums AS (SELECT *, row_number() OVER o AS i, sum(y) OVER o AS ys, sum(w) OVER o AS ws
         FROM points WINDOW o AS (PARTITION BY model_run ORDER BY score)),
spans AS (SELECT a.model_run, a.i AS a, b.i AS b, (b.ys - a.ys + a.y) / (b.ws - a.ws + a.w) AS mean
          FROM sums a JOIN sums b ON a.model_run = b.model_run AND a.i <= b.i),
lows AS (SELECT model_run, b AS i, min(mean) OVER (PARTITION BY model_run, a ORDER BY b DESC) AS low FROM spans),
curve AS (SELECT s.model_run, s.score, max(l.low) AS rate FROM lows l JOIN sums s USING (model_run, i) GROUP BY ALL),
tests AS (SELECT model_run, record_id, round(list_sum(model_probs) / len(model_probs), 9) AS score FROM latest),
below AS (SELECT t.*, c.score AS x0, c.rate AS y0
          FROM tests t ASOF LEFT JOIN curve c ON t.model_run = c.model_run AND t.score >= c.score),
around AS (SELECT t.*, c.score AS x1, c.rate AS y1
           FROM below t ASOF LEFT JOIN curve c ON t.model_run = c.model_run AND t.score <= c.score)
SELECT model_run, record_id, score,
       CASE WHEN x0 IS NULL THEN y1 WHEN x1 IS NULL OR x1 = x0 THEN y0
            ELSE y0 + (y1 - y0) * (score - x0) / (x1 - x0) END AS default_rate
FROM around"""

SQL.update({
    "audit_submission": AUDIT_SUBMISSION,
    "calibrate_scores": CALIBRATE_SCORES,
    "classification_report": CLASSIFICATION_REPORT,
    "cutoff_sweep": CUTOFF_SWEEP,
    "cv_summary": CV_SUMMARY,
    "ensemble_cv_summary": ENSEMBLE_CV_SUMMARY,
    "slice_scores": SLICE_SCORES,
    "fold_split_counts": FOLD_SPLIT_COUNTS,
})
