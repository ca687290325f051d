"""Scoring with a user-supplied model function, in fixed-size batches.

Any model that maps a batch of texts to an ``(n, 2)`` array of ``[legit, scam]``
logits can score a table through :func:`score_with_batch_model`. The function is
built once per Python worker (``make_predict_fn``), fed Arrow batches of
``batch_size`` texts by ``predict_batch_udf``, and its logits feed the same
verdict expressions as every other scorer.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BATCH_SIZE = 32

PredictFn = Callable[[np.ndarray], np.ndarray]


class BatchModel:
    """A scorer around ``make_predict_fn`` for use wherever logits are appended."""

    def __init__(self, make_predict_fn: Callable[[], PredictFn], batch_size: int = DEFAULT_BATCH_SIZE):
        self.make_predict_fn = make_predict_fn
        self.batch_size = batch_size

    def append_logits(self, df: DataFrame, text_col: str = "text", out_col: str = "logits") -> DataFrame:
        udf = predict_batch_udf(
            self.make_predict_fn,
            return_type=T.ArrayType(T.DoubleType()),
            batch_size=self.batch_size,
        )
        logits = udf(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
        return df.withColumn(out_col, F.when(F.col(text_col).isNotNull(), logits))


def score_with_batch_model(
    df: DataFrame,
    make_predict_fn: Callable[[], PredictFn],
    text_col: str = "text",
    batch_size: int = DEFAULT_BATCH_SIZE,
    out_col: str = "logits",
) -> DataFrame:
    """``df`` plus ``[legit, scam]`` logits from the user's batch model function."""
    return BatchModel(make_predict_fn, batch_size).append_logits(df, text_col, out_col)


def phrase_predict_fn(weights: Mapping[str, float], bias: float) -> Callable[[], PredictFn]:
    """A batch model function that adds up the weights of the phrases a text holds.

    Phrases are lower-case. Each whole text is searched by itself, so that a long one makes no
    other text of its batch take more memory.
    """
    phrases, values = list(weights), np.array(list(weights.values()))

    def make() -> PredictFn:
        def predict(texts: np.ndarray) -> np.ndarray:
            found = np.array([[phrase in text for phrase in phrases] for text in map(str.lower, texts)])
            return np.stack([np.zeros(len(texts)), bias + found @ values], axis=1)

        return predict

    return make
