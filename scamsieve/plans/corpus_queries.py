"""Named corpus queries over a folder of tables (``sms_raw``, ``email_raw``,
``url_raw``, ``seed_examples``, ``token_weights``).

Each function takes ``(spark, folder)`` and returns a DataFrame. They expose
the stages of the prepare job one by one -- reading and normalising sources,
label mapping, cutting and cleaning text, the per-class cap, the union with
seeds, keep-first deduplication, the seeded shuffle and the stratified split --
plus reports over the finished corpus and fixed-weight checks of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scamsieve.functions import labels as L
from scamsieve.functions import scores as S
from scamsieve.functions import text as TX
from scamsieve.operators import corpus as C
from scamsieve.operators import metrics as M
from scamsieve.operators import split as SP
from scamsieve.operators.fixed_model import TokenWeightModel
from scamsieve.plans import prepare as P
from scamsieve.session import folder_key, run_dir
from scamsieve.sources import labelled as LB
from scamsieve.sources.csv import read_corpus_csv, write_corpus_csv
from scamsieve.sources.tables import read_table, table_path


# --- sources -----------------------------------------------------------------

def _normalized(spark: SparkSession, folder: str, spec: LB.SourceSpec) -> DataFrame:
    return LB.normalize(LB.read_source(spark, spec, table_path(folder, P.SOURCE_TABLES[spec.name])), spec)


def _labelled_shape(spark: SparkSession, folder: str, spec: LB.SourceSpec) -> DataFrame:
    return LB.labelled(_normalized(spark, folder, spec), spec).select("row_id", "text", "label", "category")


def source_sms(spark: SparkSession, folder: str) -> DataFrame:
    """SMS rows whose label maps exactly (spam/1 scam, ham/0 legit), text as given."""
    return _labelled_shape(spark, folder, LB.SMS)


def source_email(spark: SparkSession, folder: str) -> DataFrame:
    """Email rows whose label is the number 0 or 1, text cut to 512 code points."""
    return _labelled_shape(spark, folder, LB.EMAIL)


def source_url(spark: SparkSession, folder: str) -> DataFrame:
    """URL rows labelled exactly phishing (scam) or legitimate (legit); URLs unparsed."""
    return _labelled_shape(spark, folder, LB.URL)


def seed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Seed examples as corpus source rows (never capped; deduplicated later)."""
    seeds = read_table(spark, folder, P.SEED_TABLE)
    return LB.seed_rows(seeds).select(*C.UNION_COLUMNS)


def normalize_schema(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the three sources in one shape, nothing filtered."""
    return LB.union_all(
        [_normalized(spark, folder, s).select("source", "row_id", "text", "raw_label", "category")
         for s in LB.DEFAULT_SOURCES]
    )


def encode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Exact label-word lookup for the SMS and URL sources; unknown values null."""
    return LB.union_all(
        [
            _normalized(spark, folder, s).select(
                "source", "row_id", "raw_label", LB.label_expr(s).alias("label")
            )
            for s in (LB.SMS, LB.URL)
        ]
    )


def cast_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Email labels read as numbers and truncated to integers; bad values null."""
    return _normalized(spark, folder, LB.EMAIL).select(
        "row_id", "raw_label", L.cast_label("raw_label").alias("label")
    )


def truncate_text(spark: SparkSession, folder: str) -> DataFrame:
    """Email texts cut to their first 512 code points, before any cleaning."""
    return _normalized(spark, folder, LB.EMAIL).select("row_id", TX.truncate("text").alias("text"))


def _raw_texts(spark: SparkSession, folder: str) -> DataFrame:
    return LB.union_all(
        [_normalized(spark, folder, s).select("source", "row_id", "text") for s in LB.DEFAULT_SOURCES]
    )


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Raw texts of every source with outer whitespace and control characters removed."""
    return _raw_texts(spark, folder).withColumn("text", TX.clean_text("text"))


def filter_min_length(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned texts longer than five code points."""
    return clean_text(spark, folder).where(TX.long_enough("text"))


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows that have both a text and a raw label (blank strings are kept)."""
    return normalize_schema(spark, folder).where(
        F.col("text").isNotNull() & F.col("raw_label").isNotNull()
    ).select("source", "row_id", "text", "raw_label")


def ingest_source_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: read or skipped, the error, rows read and rows with a usable label."""
    ingested = LB.ingest(spark, P.default_sources(folder), seeds_path=table_path(folder, P.SEED_TABLE))
    return ingested.status


def dropped_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows dropped per source and raw label value because the label is unusable."""
    ingested = LB.ingest(spark, P.default_sources(folder))
    return ingested.dropped


def email_prefix_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Emails that become one corpus text because they share their first 512 code points."""
    emails = _normalized(spark, folder, LB.EMAIL).where(F.col("text").isNotNull())
    return (
        emails.groupBy(TX.truncate("text").alias("prefix"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("text").alias("distinct_texts"))
        .where(F.col("distinct_texts") >= 2)
    )


def tokenize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-case word and symbol tokens of each SMS text, at most 254."""
    return _normalized(spark, folder, LB.SMS).select("row_id", TX.tokens("text").alias("tokens"))


def pad_and_mask(spark: SparkSession, folder: str, pad_token: str = "[PAD]") -> DataFrame:
    """SMS tokens padded to the longest row with an attention mask of real positions.

    The common length is one number, found by an aggregate and used as a literal.
    """
    toks = tokenize_text(spark, folder).where(F.col("tokens").isNotNull())
    longest = toks.agg(F.max(F.size("tokens"))).first()[0] or 0
    pad = F.greatest(F.lit(longest) - F.size("tokens"), F.lit(0))
    return toks.select(
        "row_id",
        F.concat("tokens", F.array_repeat(F.lit(pad_token), pad)).alias("padded"),
        F.concat(
            F.array_repeat(F.lit(1), F.size("tokens")), F.array_repeat(F.lit(0), pad)
        ).alias("mask"),
    )


# --- corpus stages -------------------------------------------------------------

def _build(spark: SparkSession, folder: str, materialize: bool = True) -> C.CorpusBuild:
    """The corpus build; ``materialize`` checkpoints the deduplicated rows for
    queries that read them more than once (positions, split assignment)."""
    return P.build_from_folder(spark, folder, materialize=materialize)


def cap_per_class(spark: SparkSession, folder: str) -> DataFrame:
    """At most 2000 rows per source and class by the seeded hash order, before cleaning."""
    build = _build(spark, folder, materialize=False)
    return build.capped.select("source", "row_id", "text", "label", "category")


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Capped source rows and seed rows stacked, with each row's source rank."""
    return _build(spark, folder, materialize=False).union.select(*C.UNION_COLUMNS)


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """One row per exact cleaned text: earliest source, scam before legit, lowest row id."""
    build = _build(spark, folder, materialize=False)
    return build.deduped.select("text", "label", "category", "source", "row_id")


def shuffle_seeded(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus texts with their repeatable shuffled position, 0 to n-1."""
    return _build(spark, folder).corpus.select("text", "position")


def prepare_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Run the prepare job on the folder and return the corpus it wrote.

    Outputs (corpus table, CSV copy, status and counts) go to a fresh folder
    under the session's checkpoint folder.
    """
    out = run_dir(spark, "prepare", folder_key(folder))
    seeds = table_path(folder, P.SEED_TABLE)
    result = P.prepare(spark, P.default_sources(folder), seeds, out)
    return result.corpus.select(*C.CORPUS_COLUMNS)


def corpus_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as CSV with a header and read it back with a declared schema."""
    corpus = _build(spark, folder, materialize=False).deduped
    path = run_dir(spark, "csv", folder_key(folder)) + "/corpus_csv"
    write_corpus_csv(corpus, path)
    return read_corpus_csv(spark, path)


def corpus_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total, scam and legit rows of the finished corpus."""
    return P.corpus_totals(_build(spark, folder, materialize=False).deduped)


def corpus_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Scam and legit examples per channel after cleaning and deduplication."""
    return P.corpus_profile(_build(spark, folder, materialize=False).deduped)


def source_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Scam and legit rows each source contributes after the cap, before cleaning."""
    return P.source_class_counts(_build(spark, folder, materialize=False))


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows surviving each corpus stage: labelled, capped, cleaned, deduplicated."""
    return P.stage_row_counts(_build(spark, folder, materialize=False))


def label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus texts that arrive with both labels and the label the corpus keeps."""
    return C.label_conflicts(_build(spark, folder, materialize=False).cleaned)


# --- split ---------------------------------------------------------------------

def split_stratified(spark: SparkSession, folder: str) -> DataFrame:
    """Every corpus row assigned to train, validation or test, 80/10/10 by class.

    The assignment is stored (partitioned by split) for later evaluation, and the
    stored table is returned.
    """
    from scamsieve.plans.evaluate import store_split

    corpus = _build(spark, folder).deduped
    path = run_dir(spark, "split", folder_key(folder)) + "/split"
    return store_split(corpus, path).select("text", "label", "category", "split")


def split_test_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The held-out test rows, recomputed in a later job from the corpus's CSV copy."""
    corpus = _build(spark, folder, materialize=False).deduped
    path = run_dir(spark, "csv", folder_key(folder)) + "/corpus_csv"
    write_corpus_csv(corpus, path)
    stored = read_corpus_csv(spark, path).dropna(subset=["text", "label"])
    return SP.assign_splits(stored).where(F.col("split") == SP.TEST).select("text", "label")


def split_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per split and class (six rows, zeros included)."""
    return SP.split_class_counts(SP.assign_splits(_build(spark, folder).deduped))


def seed_split_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each seed example survived deduplication and which split its text is in."""
    corpus = _build(spark, folder).deduped
    splits = SP.assign_splits(corpus).select("text", "source", "split")
    seeds = read_table(spark, folder, P.SEED_TABLE).select(
        "seed_pos", TX.clean_text("text").alias("text")
    )
    joined = seeds.join(splits, "text", "left")
    return joined.select(
        F.col("seed_pos").cast("int").alias("seed_pos"),
        F.when(F.col("source").isNotNull(), F.col("source") == F.lit(LB.SEED_SOURCE)).alias("kept_as_seed"),
        "split",
    )


# --- fixed-weight checks on the corpus ------------------------------------------

def _fixed_model(spark: SparkSession, folder: str) -> TokenWeightModel:
    return TokenWeightModel.from_table(read_table(spark, folder, "token_weights"), max_tokens=TX.DEFAULT_MAX_TOKENS)


def _scored(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    return _fixed_model(spark, folder).append_logits(rows, "text", "logits").withColumns(
        {"z": S.scam_logit("logits"), "predicted": S.predicted_class("logits")}
    )


def _scored_corpus(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder, _build(spark, folder, materialize=False).deduped)


def _scored_split(spark: SparkSession, folder: str, split: str) -> DataFrame:
    rows = SP.assign_splits(_build(spark, folder).deduped)
    return _scored(spark, folder, rows.where(F.col("split") == split))


def score_corpus_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion matrix of the fixed-weight model over the whole corpus."""
    return M.confusion_matrix(M.confusion_counts(_scored_corpus(spark, folder)))


def ties_at_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel, corpus rows whose fixed-model probability is exactly one half."""
    return _scored_corpus(spark, folder).groupBy("category").agg(
        F.count_if(F.col("z") == 0).alias("ties"),
        F.count_if((F.col("z") == 0) & (F.col("label") == 1)).alias("tied_scam"),
    )


def _test_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _scored_split(spark, folder, SP.TEST)


def evaluate_heldout_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Two-by-two confusion matrix of the fixed-weight model on the test split."""
    return M.confusion_matrix(M.confusion_counts(_test_rows(spark, folder)))


def evaluate_heldout_report(spark: SparkSession, folder: str) -> DataFrame:
    """Classification report of the fixed-weight model on the test split.

    Runs the evaluate job: the split is stored, the test rows are recovered from
    it, and the confusion matrix is written beside the report.
    """
    from scamsieve.plans.evaluate import evaluate

    corpus = _build(spark, folder).deduped
    out = run_dir(spark, "evaluate", folder_key(folder))
    result = evaluate(spark, corpus, _fixed_model(spark, folder), out)
    return result.report


def per_channel_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy and scam precision, recall and F1 per channel."""
    counts = M.confusion_counts(_test_rows(spark, folder), ["category"])
    return M.binary_metrics(counts).select("category", "rows", "accuracy", "precision", "recall", "f1")


def validation_binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and scam F1 of the fixed-weight model on the validation split."""
    val = _scored_split(spark, folder, SP.VALIDATION)
    return M.binary_metrics(M.confusion_counts(val)).select("rows", "accuracy", "f1")


def evaluate_heldout_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Mean cross-entropy of the fixed-weight model's logits on the test split."""
    test = _test_rows(spark, folder)
    return test.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(S.cross_entropy("logits", "label")).alias("loss"),
    )


def heldout_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows the fixed-weight model gets wrong, for error review."""
    test = _test_rows(spark, folder)
    return test.where(F.col("predicted") != F.col("label")).select(
        "text",
        "category",
        "label",
        "predicted",
        F.round(S.scam_probability("logits"), S.DIGITS).alias("scam_probability"),
    )
