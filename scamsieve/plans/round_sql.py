"""DuckDB statements restating the per-round logit queries, used as checks."""

_BASE = """
WITH j AS (
  SELECT example_id, round, label, logits[1] AS a, logits[2] AS b,
         CASE WHEN logits[2] > logits[1] THEN 1 ELSE 0 END AS predicted
  FROM round_logits
),
c AS (
  SELECT round, count(*) AS rows,
    count(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn,
    count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
    count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn,
    count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp,
    avg(CASE WHEN label = 1 THEN greatest(a - b, 0) + ln(1 + exp(-abs(a - b)))
             ELSE greatest(b - a, 0) + ln(1 + exp(-abs(b - a))) END) AS loss
  FROM j GROUP BY round
)
"""


def _ratio(num: str, den: str) -> str:
    return f"coalesce(CAST({num} AS DOUBLE) / nullif(CAST({den} AS DOUBLE), 0), 0.0)"


PREDICT_CLASS_SQL = _BASE + "SELECT example_id, round, label, predicted FROM j"

CLASS_PROBABILITIES_SQL = _BASE + """
SELECT example_id, round, 1.0 / (1.0 + exp(b - a)) AS legit_probability,
       1.0 / (1.0 + exp(a - b)) AS scam_probability FROM j"""

PREDICT_VERDICT_SQL = _BASE + """
SELECT example_id, round,
  CASE WHEN 1.0 / (1.0 + exp(a - b)) > 0.5 THEN 'scam' ELSE 'legit' END AS verdict,
  round(greatest(1.0 / (1.0 + exp(a - b)), 1.0 / (1.0 + exp(b - a))), 4) AS confidence,
  round(1.0 / (1.0 + exp(a - b)), 4) AS scam_probability,
  round(1.0 / (1.0 + exp(b - a)), 4) AS legit_probability
FROM j"""

BINARY_METRICS_BY_ROUND_SQL = _BASE + f"""
SELECT round, rows, {_ratio('tp + tn', 'rows')} AS accuracy, {_ratio('tp', 'tp + fp')} AS precision,
  {_ratio('tp', 'tp + fn')} AS recall, {_ratio('2 * tp', '2 * tp + fp + fn')} AS f1
FROM c"""

CONFUSION_MATRIX_BY_ROUND_SQL = _BASE + """
SELECT round, 0 AS actual, 0 AS predicted, tn AS rows FROM c
UNION ALL SELECT round, 0, 1, fp FROM c
UNION ALL SELECT round, 1, 0, fn FROM c
UNION ALL SELECT round, 1, 1, tp FROM c"""

HELDOUT_LOSS_BY_ROUND_SQL = _BASE + "SELECT round, loss FROM c"

CLASSIFICATION_REPORT_BY_ROUND_SQL = _BASE + f""",
m AS (
  SELECT *, tn + fp AS ls, fn + tp AS ss,
    {_ratio('tn', 'tn + fn')} AS lp, {_ratio('tn', 'tn + fp')} AS lr, {_ratio('2 * tn', '2 * tn + fn + fp')} AS lf,
    {_ratio('tp', 'tp + fp')} AS sp, {_ratio('tp', 'tp + fn')} AS sr, {_ratio('2 * tp', '2 * tp + fp + fn')} AS sf
  FROM c
)
SELECT round, 'legit' AS row_name, lp AS precision, lr AS recall, lf AS f1, ls AS support FROM m
UNION ALL SELECT round, 'scam', sp, sr, sf, ss FROM m
UNION ALL SELECT round, 'accuracy', NULL, NULL, {_ratio('tp + tn', 'rows')}, rows FROM m
UNION ALL SELECT round, 'macro avg', (lp + sp) / 2, (lr + sr) / 2, (lf + sf) / 2, rows FROM m
UNION ALL SELECT round, 'weighted avg', {_ratio('lp * ls + sp * ss', 'rows')},
  {_ratio('lr * ls + sr * ss', 'rows')}, {_ratio('lf * ls + sf * ss', 'rows')}, rows FROM m"""

SELECT_BEST_ROUND_SQL = _BASE + f""",
h AS (
  SELECT round, {_ratio('2 * tp', '2 * tp + fp + fn')} AS f1, {_ratio('tp + tn', 'rows')} AS accuracy, loss
  FROM c
),
imp AS (
  SELECT *, coalesce(f1 > max(f1) OVER (ORDER BY round ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                     true) AS improves
  FROM h
),
stops AS (
  SELECT *, coalesce(NOT improves AND NOT lag(improves) OVER (ORDER BY round), false) AS stop_here FROM imp
),
walked AS (
  SELECT * FROM (
    SELECT *, coalesce(max(CAST(stop_here AS INTEGER)) OVER (
      ORDER BY round ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stopped_before
    FROM stops) WHERE stopped_before = 0
)
SELECT round, f1, accuracy, loss,
  row_number() OVER (ORDER BY f1 DESC, round) = 1 AS is_best
FROM walked"""
