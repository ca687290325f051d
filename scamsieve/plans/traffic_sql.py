"""DuckDB statements restating the queries about incoming traffic, used as checks."""

from scamsieve.functions.text import WHITESPACE_CHARS
from scamsieve.plans.corpus_sql import clean_sql, z_sql

SENDER_SESSIONS_SQL = f"""
WITH latest AS (
  SELECT sender, sent_at, {z_sql('text', None)} > 0 AS scam
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY arrived_at DESC) AS k FROM inbound_messages)
  WHERE k = 1 AND sender IS NOT NULL AND sent_at IS NOT NULL
), starts AS (
  SELECT *, coalesce(sent_at >= lag(sent_at) OVER w + INTERVAL 30 MINUTE, true) AS first FROM latest WINDOW w AS (PARTITION BY sender ORDER BY sent_at)
), numbered AS (
  SELECT *, sum(first::INT) OVER (PARTITION BY sender ORDER BY sent_at) AS burst FROM starts
)
SELECT sender, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS messages,
  count(*) FILTER (scam) AS scam_messages, count(*) FILTER (scam) / nullif(count(scam), 0) AS scam_share
FROM numbered GROUP BY sender, burst"""

_WORDING = f"""trim(regexp_replace(regexp_replace(regexp_replace(lower({clean_sql('text')}),
  '(https?://[^/?#{WHITESPACE_CHARS}]*)[^{WHITESPACE_CHARS}]*', '\\1', 'g'),
  '[^0-9{WHITESPACE_CHARS}]*[0-9][^{WHITESPACE_CHARS}]*', '#', 'g'), '[{WHITESPACE_CHARS}]+', ' ', 'g'))"""

SCAM_CAMPAIGNS_SQL = f"""
WITH scams AS (
  SELECT *, {_WORDING} AS wording
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY arrived_at DESC) AS k FROM inbound_messages)
  WHERE k = 1 AND {z_sql('text', None)} > 0
)
SELECT min(msg_id) AS msg_id, arg_min(text, msg_id) AS example, count(*) AS messages, count(DISTINCT sender) AS senders,
  min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM scams GROUP BY wording HAVING count(*) >= 3"""
