"""scamsieve: scam and phishing message triage on Apache Spark.

The package builds a labelled corpus of SMS texts, emails and URLs, splits it
reproducibly, trains and selects a two-class text classifier with Spark MLlib,
reports precision, recall, F1 and confusion matrices as DataFrames, and scores
tables or streams of incoming messages with a verdict and a confidence.

Layout:

* ``functions``  -- Column expressions (cleaning, tokens, probabilities, verdicts).
* ``sources``    -- Declared-schema readers, labelled-source specs, CSV round trips.
* ``operators``  -- DataFrame operators (exact per-group caps, exact ranks,
  keep-first deduplication, stratified split, metrics, fixed-weight scoring).
* ``model``      -- MLlib pipeline, round-based training with early stopping,
  user-supplied batch models.
* ``plans``      -- End-to-end jobs (prepare, train, evaluate, score) and the
  named queries that run them over a folder of tables.
* ``streaming``  -- Structured Streaming forms of scoring and counting.
"""

__version__ = "0.1.0"
