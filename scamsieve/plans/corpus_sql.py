"""DuckDB statements that restate the corpus queries, used as independent checks.

They run over views named after the tables (sms_raw, email_raw, url_raw,
seed_examples, token_weights) and compute the same results with plain
window functions, which is fine on test-sized data. The Spark jobs use the
scalable operators instead (hash histograms and bucketed ranks).
"""

# Whitespace code points stripped from both ends, and control characters deleted.
_WS = r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_CTRL = r"[\x{00}-\x{08}\x{0B}\x{0C}\x{0E}-\x{1F}\x{7F}]"
_TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\p{Z}\p{C}]"


def clean_sql(expr: str) -> str:
    return (
        f"regexp_replace(regexp_replace({expr}, '\\A{_WS}+|{_WS}+\\z', '', 'g'), '{_CTRL}', '', 'g')"
    )


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '\\A{_WS}+|{_WS}+\\z', '', 'g')"


def z_sql(expr: str, max_tokens: int | None = 254) -> str:
    """Fixed-weight scam logit of a text expression (null text gives null)."""
    tokens = f"regexp_extract_all(lower({expr}), '{_TOKEN}')"
    if max_tokens is not None:
        tokens = f"list_slice({tokens}, 1, {max_tokens})"
    return (
        f"CASE WHEN {expr} IS NULL THEN NULL ELSE -2.0 + coalesce((SELECT sum(w.weight) FROM "
        f"(SELECT DISTINCT unnest({tokens}) AS tok) t "
        f"JOIN token_weights w ON w.token = t.tok), 0.0) END"
    )


# Usable-label rows of the three sources, in the common shape.
LABELLED_SOURCES_SQL = """
SELECT 'sms' AS source, 0 AS source_rank, row_id, sms AS text,
       CASE label WHEN 'spam' THEN 1 WHEN '1' THEN 1 WHEN 'ham' THEN 0 WHEN '0' THEN 0 END AS label,
       'sms' AS category
FROM sms_raw
UNION ALL
SELECT 'email', 1, row_id, substring(text, 1, 512),
       CASE WHEN try_cast(label AS DECIMAL(38,9)) IN (0, 1)
            THEN CAST(try_cast(label AS DECIMAL(38,9)) AS INTEGER) END,
       'email'
FROM email_raw
UNION ALL
SELECT 'url', 2, row_id, url, CASE status WHEN 'phishing' THEN 1 WHEN 'legitimate' THEN 0 END, 'url'
FROM url_raw
"""

# Common table expressions from the raw sources to the finished corpus.
CORPUS_CTES_SQL = f"""
WITH labelled AS (
  SELECT * FROM ({LABELLED_SOURCES_SQL}) WHERE label IS NOT NULL
),
capped AS (
  SELECT source, source_rank, row_id, text, label, category FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source, label
      ORDER BY md5('42:cap:' || source || ':' || CAST(row_id AS VARCHAR)), row_id) AS rn
    FROM labelled) WHERE rn <= 2000
),
unioned AS (
  SELECT text, label, category, source, source_rank, row_id FROM capped
  UNION ALL
  SELECT text, label, category, 'seed', 3, CAST(seed_pos AS BIGINT) FROM seed_examples
),
cleaned AS (
  SELECT * FROM (
    SELECT {clean_sql('text')} AS text, label, category, source, source_rank, row_id FROM unioned)
  WHERE length(text) > 5
),
deduped AS (
  SELECT text, label, category, source, source_rank, row_id FROM (
    SELECT *, row_number() OVER (PARTITION BY text ORDER BY source_rank, label DESC, row_id) AS rn
    FROM cleaned) WHERE rn = 1
),
corpus AS (
  SELECT text, label, category, source, row_id,
         row_number() OVER (ORDER BY md5('42:shuffle:' || text), text) - 1 AS position
  FROM deduped
),
class_n AS (
  SELECT count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1,
         count(*) AS n FROM corpus
),
sizes AS (
  SELECT n0, n1, n, (n + 4) // 5 AS h, ((n + 4) // 5 + 1) // 2 AS t FROM class_n
),
train_q AS (
  SELECT *, n - h AS k,
    CASE WHEN n = 0 THEN 0 ELSE (n0 * (n - h)) // n END AS f0,
    CASE WHEN n = 0 THEN 0 ELSE (n1 * (n - h)) // n END AS f1,
    CASE WHEN n = 0 THEN 0 ELSE (n0 * (n - h)) % n END AS r0,
    CASE WHEN n = 0 THEN 0 ELSE (n1 * (n - h)) % n END AS r1
  FROM sizes
),
train_quota AS (
  SELECT *,
    f0 + CASE WHEN k - f0 - f1 > 0 AND r0 >= r1 THEN 1 ELSE 0 END AS t0,
    f1 + CASE WHEN k - f0 - f1 > 0 AND r1 > r0 THEN 1 ELSE 0 END AS t1
  FROM train_q
),
val_q AS (
  SELECT *, n0 - t0 AS p0, n1 - t1 AS p1, h AS p, h - t AS vk FROM train_quota
),
val_quota AS (
  SELECT *,
    CASE WHEN p = 0 THEN 0 ELSE (p0 * vk) // p END
      + CASE WHEN p > 0 AND vk - (p0 * vk) // p - (p1 * vk) // p > 0
              AND (p0 * vk) % p >= (p1 * vk) % p THEN 1 ELSE 0 END AS v0,
    CASE WHEN p = 0 THEN 0 ELSE (p1 * vk) // p END
      + CASE WHEN p > 0 AND vk - (p0 * vk) // p - (p1 * vk) // p > 0
              AND (p1 * vk) % p > (p0 * vk) % p THEN 1 ELSE 0 END AS v1
  FROM val_q
),
split_rows AS (
  SELECT c.text, c.label, c.category, c.source, c.row_id,
    CASE WHEN c.rk < (CASE WHEN c.label = 0 THEN q.t0 ELSE q.t1 END) THEN 'train'
         WHEN c.rk < (CASE WHEN c.label = 0 THEN q.t0 + q.v0 ELSE q.t1 + q.v1 END) THEN 'validation'
         ELSE 'test' END AS split
  FROM (SELECT *, row_number() OVER (
          PARTITION BY label ORDER BY md5('42:split:' || text), text) - 1 AS rk
        FROM corpus) c, val_quota q
)
"""

PREPARE_CORPUS_SQL = CORPUS_CTES_SQL + "SELECT text, label, category, source, row_id, position FROM corpus"

CORPUS_TOTALS_SQL = CORPUS_CTES_SQL + """
SELECT count(*) AS total, count(*) FILTER (WHERE label = 1) AS scam,
       count(*) FILTER (WHERE label = 0) AS legit FROM corpus"""

CORPUS_PROFILE_SQL = CORPUS_CTES_SQL + """
SELECT category, label, count(*) AS rows FROM corpus GROUP BY category, label"""

CAP_PER_CLASS_SQL = CORPUS_CTES_SQL + """
SELECT source, row_id, text, label, category FROM capped"""

UNION_SOURCES_SQL = CORPUS_CTES_SQL + """
SELECT text, label, category, source, source_rank, row_id FROM unioned"""

DEDUP_KEEP_FIRST_SQL = CORPUS_CTES_SQL + """
SELECT text, label, category, source, row_id FROM deduped"""

CORPUS_CSV_ROUNDTRIP_SQL = CORPUS_CTES_SQL + "SELECT text, label, category FROM corpus"

SHUFFLE_SEEDED_SQL = CORPUS_CTES_SQL + "SELECT text, position FROM corpus"

SPLIT_STRATIFIED_SQL = CORPUS_CTES_SQL + "SELECT text, label, category, split FROM split_rows"

SPLIT_TEST_ROWS_SQL = CORPUS_CTES_SQL + "SELECT text, label FROM split_rows WHERE split = 'test'"

SPLIT_CLASS_COUNTS_SQL = CORPUS_CTES_SQL + """
SELECT s.split, l.label, count(r.text) AS rows
FROM (VALUES ('train'), ('validation'), ('test')) s(split)
CROSS JOIN (VALUES (0), (1)) l(label)
LEFT JOIN split_rows r ON r.split = s.split AND r.label = l.label
GROUP BY s.split, l.label"""

SOURCE_CLASS_COUNTS_SQL = CORPUS_CTES_SQL + """
SELECT source, count(*) FILTER (WHERE label = 1) AS scam, count(*) FILTER (WHERE label = 0) AS legit
FROM unioned GROUP BY source"""

STAGE_ROW_COUNTS_SQL = CORPUS_CTES_SQL + """
SELECT 'labelled' AS stage, 1 AS stage_order,
       (SELECT count(*) FROM labelled) + (SELECT count(*) FROM seed_examples) AS rows
UNION ALL SELECT 'capped', 2, (SELECT count(*) FROM unioned)
UNION ALL SELECT 'cleaned', 3, (SELECT count(*) FROM cleaned)
UNION ALL SELECT 'deduplicated', 4, (SELECT count(*) FROM corpus)"""

LABEL_CONFLICTS_SQL = CORPUS_CTES_SQL + """
SELECT c.text, list_sort(list(DISTINCT c.source)) AS sources,
       count(*) FILTER (WHERE c.label = 1) AS scam_rows,
       count(*) FILTER (WHERE c.label = 0) AS legit_rows,
       any_value(d.label) AS kept_label
FROM cleaned c JOIN deduped d ON d.text = c.text
GROUP BY c.text
HAVING count(*) FILTER (WHERE c.label = 1) > 0 AND count(*) FILTER (WHERE c.label = 0) > 0"""

SEED_SPLIT_PLACEMENT_SQL = CORPUS_CTES_SQL + f"""
SELECT s.seed_pos,
       CASE WHEN c.text IS NULL THEN NULL ELSE c.source = 'seed' END AS kept_as_seed,
       r.split
FROM seed_examples s
LEFT JOIN corpus c ON c.text = {clean_sql('s.text')}
LEFT JOIN split_rows r ON r.text = {clean_sql('s.text')}"""

SEED_ROWS_SQL = """
SELECT text, label, category, 'seed' AS source, 3 AS source_rank, CAST(seed_pos AS BIGINT) AS row_id
FROM seed_examples"""

SOURCE_SMS_SQL = """
SELECT row_id, sms AS text,
       CASE label WHEN 'spam' THEN 1 WHEN '1' THEN 1 WHEN 'ham' THEN 0 WHEN '0' THEN 0 END AS label,
       'sms' AS category
FROM sms_raw WHERE label IN ('spam', '1', 'ham', '0')"""

SOURCE_EMAIL_SQL = """
SELECT row_id, substring(text, 1, 512) AS text,
       CAST(try_cast(label AS DECIMAL(38,9)) AS INTEGER) AS label, 'email' AS category
FROM email_raw WHERE try_cast(label AS DECIMAL(38,9)) IN (0, 1)"""

SOURCE_URL_SQL = """
SELECT row_id, url AS text, CASE status WHEN 'phishing' THEN 1 ELSE 0 END AS label, 'url' AS category
FROM url_raw WHERE status IN ('phishing', 'legitimate')"""

NORMALIZE_SCHEMA_SQL = """
SELECT 'sms' AS source, row_id, sms AS text, label AS raw_label, 'sms' AS category FROM sms_raw
UNION ALL SELECT 'email', row_id, text, label, 'email' FROM email_raw
UNION ALL SELECT 'url', row_id, url, status, 'url' FROM url_raw"""

ENCODE_LABELS_SQL = """
SELECT 'sms' AS source, row_id, label AS raw_label,
       CASE label WHEN 'spam' THEN 1 WHEN '1' THEN 1 WHEN 'ham' THEN 0 WHEN '0' THEN 0 END AS label
FROM sms_raw
UNION ALL
SELECT 'url', row_id, status, CASE status WHEN 'phishing' THEN 1 WHEN 'legitimate' THEN 0 END
FROM url_raw"""

CAST_LABELS_SQL = """
SELECT row_id, label AS raw_label, try_cast(try_cast(label AS DECIMAL(38,9)) AS INTEGER) AS label
FROM email_raw"""

TRUNCATE_TEXT_SQL = "SELECT row_id, substring(text, 1, 512) AS text FROM email_raw"

_RAW_TEXTS = """
  SELECT 'sms' AS source, row_id, sms AS text FROM sms_raw
  UNION ALL SELECT 'email', row_id, text FROM email_raw
  UNION ALL SELECT 'url', row_id, url FROM url_raw"""

CLEAN_TEXT_SQL = f"SELECT source, row_id, {clean_sql('text')} AS text FROM ({_RAW_TEXTS})"

FILTER_MIN_LENGTH_SQL = f"""
SELECT * FROM (SELECT source, row_id, {clean_sql('text')} AS text FROM ({_RAW_TEXTS}))
WHERE length(text) > 5"""

DROP_INCOMPLETE_SQL = """
SELECT * FROM (
  SELECT 'sms' AS source, row_id, sms AS text, label AS raw_label FROM sms_raw
  UNION ALL SELECT 'email', row_id, text, label FROM email_raw
  UNION ALL SELECT 'url', row_id, url, status FROM url_raw)
WHERE text IS NOT NULL AND raw_label IS NOT NULL"""

DROPPED_LABEL_COUNTS_SQL = """
SELECT 'sms' AS source, label AS raw_label, count(*) AS rows FROM sms_raw
WHERE label IS NULL OR label NOT IN ('spam', 'ham', '1', '0') GROUP BY label
UNION ALL
SELECT 'email', label, count(*) FROM email_raw
WHERE try_cast(label AS DECIMAL(38,9)) IS NULL OR try_cast(label AS DECIMAL(38,9)) NOT IN (0, 1)
GROUP BY label
UNION ALL
SELECT 'url', status, count(*) FROM url_raw
WHERE status IS NULL OR status NOT IN ('phishing', 'legitimate') GROUP BY status"""

INGEST_SOURCE_STATUS_SQL = """
SELECT 'sms' AS source, 0 AS source_rank, 'ok' AS status, CAST(NULL AS VARCHAR) AS error,
       count(*) AS rows_read, count(*) FILTER (WHERE label IN ('spam', 'ham', '1', '0')) AS rows_kept
FROM sms_raw
UNION ALL
SELECT 'email', 1, 'ok', NULL, count(*),
       count(*) FILTER (WHERE try_cast(label AS DECIMAL(38,9)) IN (0, 1)) FROM email_raw
UNION ALL
SELECT 'url', 2, 'ok', NULL, count(*),
       count(*) FILTER (WHERE status IN ('phishing', 'legitimate')) FROM url_raw
UNION ALL
SELECT 'seed', 3, 'ok', NULL, count(*), count(*) FROM seed_examples"""

EMAIL_PREFIX_COLLISIONS_SQL = """
SELECT substring(text, 1, 512) AS prefix, count(*) AS rows, count(DISTINCT text) AS distinct_texts
FROM email_raw WHERE text IS NOT NULL
GROUP BY substring(text, 1, 512) HAVING count(DISTINCT text) >= 2"""

TOKENIZE_TEXT_SQL = f"""
SELECT row_id, list_slice(regexp_extract_all(lower(sms), '{_TOKEN}'), 1, 254) AS tokens FROM sms_raw"""

PAD_AND_MASK_SQL = f"""
WITH t AS (
  SELECT row_id, list_slice(regexp_extract_all(lower(sms), '{_TOKEN}'), 1, 254) AS tokens
  FROM sms_raw WHERE sms IS NOT NULL
),
l AS (SELECT max(len(tokens)) AS n FROM t)
SELECT row_id, list_resize(tokens, l.n, '[PAD]') AS padded,
       list_resize(list_transform(tokens, lambda x: 1), l.n, 0) AS mask
FROM t, l"""

# Fixed-weight scoring of corpus rows and the held-out metrics derived from it.
_SCORED_SPLIT = CORPUS_CTES_SQL + f""",
scored AS (
  SELECT r.*, {z_sql('r.text')} AS z FROM split_rows r
),
predicted_rows AS (
  SELECT *, CASE WHEN z > 0 THEN 1 ELSE 0 END AS predicted FROM scored
)
"""

SCORE_CORPUS_CONFUSION_SQL = _SCORED_SPLIT + """
SELECT a.actual, p.predicted, count(j.text) AS rows
FROM (VALUES (0), (1)) a(actual) CROSS JOIN (VALUES (0), (1)) p(predicted)
LEFT JOIN predicted_rows j ON j.label = a.actual AND j.predicted = p.predicted
GROUP BY a.actual, p.predicted"""

EVALUATE_HELDOUT_MATRIX_SQL = _SCORED_SPLIT + """
SELECT a.actual, p.predicted, count(j.text) AS rows
FROM (VALUES (0), (1)) a(actual) CROSS JOIN (VALUES (0), (1)) p(predicted)
LEFT JOIN (SELECT * FROM predicted_rows WHERE split = 'test') j
  ON j.label = a.actual AND j.predicted = p.predicted
GROUP BY a.actual, p.predicted"""

TIES_AT_THRESHOLD_SQL = _SCORED_SPLIT + """
SELECT category, count(*) FILTER (WHERE z = 0) AS ties,
       count(*) FILTER (WHERE z = 0 AND label = 1) AS tied_scam
FROM predicted_rows GROUP BY category"""

_COUNTS = """
  count(*) AS rows,
  count(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn,
  count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
  count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn,
  count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp"""


def _ratio(num: str, den: str) -> str:
    return f"coalesce(CAST({num} AS DOUBLE) / nullif(CAST({den} AS DOUBLE), 0), 0.0)"


PER_CHANNEL_METRICS_SQL = _SCORED_SPLIT + f"""
SELECT category, rows,
  {_ratio('tp + tn', 'rows')} AS accuracy,
  {_ratio('tp', 'tp + fp')} AS precision,
  {_ratio('tp', 'tp + fn')} AS recall,
  {_ratio('2 * tp', '2 * tp + fp + fn')} AS f1
FROM (SELECT category, {_COUNTS} FROM predicted_rows WHERE split = 'test' GROUP BY category)"""

VALIDATION_BINARY_METRICS_SQL = _SCORED_SPLIT + f"""
SELECT rows, {_ratio('tp + tn', 'rows')} AS accuracy, {_ratio('2 * tp', '2 * tp + fp + fn')} AS f1
FROM (SELECT {_COUNTS} FROM predicted_rows WHERE split = 'validation')"""

EVALUATE_HELDOUT_LOSS_SQL = _SCORED_SPLIT + """
SELECT count(*) AS test_rows,
       avg(greatest(z, 0) + ln(1 + exp(-abs(z))) - label * z) AS loss
FROM predicted_rows WHERE split = 'test'"""

HELDOUT_ERRORS_SQL = _SCORED_SPLIT + """
SELECT text, category, label, predicted, round(1.0 / (1.0 + exp(-z)), 4) AS scam_probability
FROM predicted_rows WHERE split = 'test' AND predicted <> label"""

EVALUATE_HELDOUT_REPORT_SQL = _SCORED_SPLIT + f""",
c AS (SELECT {_COUNTS} FROM predicted_rows WHERE split = 'test'),
m AS (
  SELECT *, tn + fp AS ls, fn + tp AS ss,
    {_ratio('tn', 'tn + fn')} AS lp, {_ratio('tn', 'tn + fp')} AS lr, {_ratio('2 * tn', '2 * tn + fn + fp')} AS lf,
    {_ratio('tp', 'tp + fp')} AS sp, {_ratio('tp', 'tp + fn')} AS sr, {_ratio('2 * tp', '2 * tp + fp + fn')} AS sf
  FROM c
)
SELECT 'legit' AS row_name, lp AS precision, lr AS recall, lf AS f1, ls AS support FROM m
UNION ALL SELECT 'scam', sp, sr, sf, ss FROM m
UNION ALL SELECT 'accuracy', NULL, NULL, {_ratio('tp + tn', 'rows')}, rows FROM m
UNION ALL SELECT 'macro avg', (lp + sp) / 2, (lr + sr) / 2, (lf + sf) / 2, rows FROM m
UNION ALL SELECT 'weighted avg', {_ratio('lp * ls + sp * ss', 'rows')}, {_ratio('lr * ls + sr * ss', 'rows')},
  {_ratio('lf * ls + sf * ss', 'rows')}, rows FROM m"""
