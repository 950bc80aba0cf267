"""Reference SQL (DuckDB dialect) for the final state of the score monitor."""

STREAM_SCORE_MONITOR = """WITH t AS (SELECT DISTINCT model_run, record_id, model_probs, scored_at FROM test_scores),
d AS (SELECT *, CAST(timezone('UTC', scored_at) AS DATE) AS day FROM t)
SELECT model_run, day, count(DISTINCT record_id) AS records,
       avg(list_sum(model_probs) / len(model_probs)) AS mean_probability,
       count(*) FILTER (WHERE list_max(model_probs) - list_min(model_probs) > 0.1) AS high_spread
FROM d GROUP BY model_run, day"""

SQL = {"stream_score_monitor": STREAM_SCORE_MONITOR}
