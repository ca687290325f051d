"""DuckDB statements restating the streaming queries' final results, used as checks."""

from scamsieve.plans.corpus_sql import strip_sql, z_sql

_STRIPPED = f"""
  SELECT msg_id, channel, arrived_at, {strip_sql('text')} AS text FROM inbound_messages
"""

_SCORED = f"""
  SELECT *, {z_sql('text')} AS z FROM ({_STRIPPED}) WHERE text IS NOT NULL AND length(text) > 0
"""

STREAM_SCORE_INBOUND_SQL = f"""
SELECT msg_id, channel, arrived_at, text,
  CASE WHEN z > 0 THEN 'scam' ELSE 'legit' END AS label,
  round(greatest(1.0 / (1.0 + exp(-z)), 1.0 / (1.0 + exp(z))), 4) AS confidence,
  round(1.0 / (1.0 + exp(-z)), 4) AS scam_probability,
  round(1.0 / (1.0 + exp(z)), 4) AS legit_probability
FROM ({_SCORED})"""

STREAM_VERDICT_REPORT_SQL = f"""
SELECT msg_id, arrived_at,
  substring(text, 1, 100) || CASE WHEN length(text) > 100 THEN '...' ELSE '' END AS excerpt,
  CASE WHEN z > 0 THEN 'SCAM DETECTED' ELSE 'LEGIT' END AS verdict,
  CAST(round(CAST(round(greatest(1.0 / (1.0 + exp(-z)), 1.0 / (1.0 + exp(z))), 4) AS DECIMAL(12,6)) * 100, 1)
       AS DECIMAL(10,1)) || '%' AS confidence_text
FROM ({_SCORED})"""

STREAM_CHANNEL_VERDICT_COUNTS_SQL = f"""
SELECT channel, CASE WHEN z > 0 THEN 'scam' ELSE 'legit' END AS label, count(*) AS rows
FROM ({_SCORED}) GROUP BY ALL"""

STREAM_HOURLY_VERDICT_COUNTS_SQL = f"""
SELECT CASE WHEN arrived_at <= sent_at + INTERVAL 72 HOUR THEN date_trunc('hour', sent_at) END AS hour,
  channel, CASE WHEN z > 0 THEN 'scam' ELSE 'legit' END AS label, count(*) AS rows
FROM (
  SELECT channel, sent_at, arrived_at, {z_sql('text', None)} AS z
  FROM (SELECT channel, sent_at, arrived_at, {strip_sql('text')} AS text FROM inbound_messages)
  WHERE length(text) > 0
) GROUP BY ALL"""
