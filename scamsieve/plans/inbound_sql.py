"""DuckDB statements restating the fixed-weight scoring queries, used as checks."""

from scamsieve.plans.corpus_sql import clean_sql, z_sql

_VERDICT = """
  CASE WHEN z IS NULL THEN NULL WHEN z > 0 THEN 'scam' ELSE 'legit' END AS label,
  round(greatest(1.0 / (1.0 + exp(-z)), 1.0 / (1.0 + exp(z))), 4) AS confidence,
  round(1.0 / (1.0 + exp(-z)), 4) AS scam_probability,
  round(1.0 / (1.0 + exp(z)), 4) AS legit_probability"""

SCORE_INBOUND_SQL = f"""
SELECT msg_id, channel, sender, text, sent_at, arrived_at, {_VERDICT}
FROM (SELECT *, {z_sql('text')} AS z FROM inbound_messages)"""

SCORE_INBOUND_CLEANED_SQL = f"""
SELECT msg_id, channel, text, arrived_at, {_VERDICT}
FROM (SELECT *, {z_sql(clean_sql('text'))} AS z FROM inbound_messages)"""

SCORE_SHARED_DOCUMENTS_SQL = f"""
SELECT doc_id, {_VERDICT} FROM (SELECT doc_id, {z_sql('text')} AS z FROM documents)"""

SCORE_LOGITS_SQL = f"""
SELECT row_id, CASE WHEN z IS NULL THEN NULL ELSE [0.0, z] END AS logits
FROM (SELECT row_id, {z_sql('sms')} AS z FROM sms_raw)"""

VERDICT_REPORT_SQL = f"""
SELECT msg_id, arrived_at,
  substring(text, 1, 100) || CASE WHEN length(text) > 100 THEN '...' ELSE '' END AS excerpt,
  CASE WHEN label = 'scam' THEN 'SCAM DETECTED' ELSE 'LEGIT' END AS verdict,
  CAST(round(CAST(confidence AS DECIMAL(12,6)) * 100, 1) AS DECIMAL(10,1)) || '%' AS confidence_text,
  'scam=' || printf('%.4f', scam_probability) || '  legit=' || printf('%.4f', legit_probability) AS scores
FROM ({SCORE_INBOUND_SQL}) WHERE text IS NOT NULL"""

UPSERT_INBOUND_VERDICTS_SQL = f"""
WITH latest AS (
  SELECT msg_id,
    arg_max(channel, arrived_at) AS channel, arg_max(sender, arrived_at) AS sender,
    arg_max(text, arrived_at) AS text, arg_max(sent_at, arrived_at) AS sent_at,
    min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
  FROM inbound_messages GROUP BY msg_id
)
SELECT msg_id, channel, sender, text, sent_at, first_arrived_at, last_arrived_at,
  CASE WHEN z IS NULL THEN NULL WHEN z > 0 THEN 'scam' ELSE 'legit' END AS label,
  round(1.0 / (1.0 + exp(-z)), 4) AS scam_probability
FROM (SELECT *, {z_sql('text')} AS z FROM latest)"""

SENDER_VERDICT_COUNTS_SQL = f"""
SELECT sender, count(*) AS messages, count(*) FILTER (WHERE label = 'scam') AS scam_messages,
  count(*) FILTER (WHERE text IS NULL) AS unscored
FROM ({UPSERT_INBOUND_VERDICTS_SQL}) GROUP BY sender"""
