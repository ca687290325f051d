"""Declared schemas of every table the jobs read.

Reads validate the required columns against these before any data is scanned,
then cast to the declared types, so a file with a differently typed label (for
example integers instead of words) is still read the same way.
"""

from __future__ import annotations

from pyspark.sql import types as T

SMS_RAW = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("sms", T.StringType()),
    T.StructField("label", T.StringType()),
])

EMAIL_RAW = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("label", T.StringType()),
])

URL_RAW = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.StringType()),
])

SEED_EXAMPLES = T.StructType([
    T.StructField("seed_pos", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("category", T.StringType()),
])

TOKEN_WEIGHTS = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

INBOUND_MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("sender", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
])

INBOUND_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("msg_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("reviewed_at", T.TimestampType()),
])

TRUSTED_HOSTS = T.StructType([
    T.StructField("host", T.StringType()),
])

NEW_HOSTS = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("seen_at", T.TimestampType()),
])

ROUND_LOGITS = T.StructType([
    T.StructField("example_id", T.LongType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("logits", T.ArrayType(T.DoubleType())),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
])

DOCUMENT_LABELS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("toxic", T.IntegerType()),
])

PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
])

# The finished corpus as written by the prepare job.
CORPUS = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("position", T.LongType()),
])

# The three columns the CSV copy of the corpus carries.
CORPUS_CSV = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("category", T.StringType()),
])

BY_TABLE = {
    "sms_raw": SMS_RAW,
    "email_raw": EMAIL_RAW,
    "url_raw": URL_RAW,
    "seed_examples": SEED_EXAMPLES,
    "token_weights": TOKEN_WEIGHTS,
    "inbound_messages": INBOUND_MESSAGES,
    "inbound_reviews": INBOUND_REVIEWS,
    "trusted_hosts": TRUSTED_HOSTS,
    "new_hosts": NEW_HOSTS,
    "round_logits": ROUND_LOGITS,
    "documents": DOCUMENTS,
    "labels": DOCUMENT_LABELS,
    "pages": PAGES,
}
