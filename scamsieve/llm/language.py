"""Language identification by rank-order profiles of letter n-grams.

A profile lists a language's most frequent n-grams (one to three characters within words) by
rank. A text gets the language whose profile has the smallest out-of-place distance from
the text's own most frequent n-grams: the sum over those n-grams of the difference between
the two ranks, or the profile length where the language's profile lacks the n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scamsieve.llm import tables

PROFILE_SIZE = 400
LEARN_DOCS = 1000
UNDETERMINED = "und"

Profiles = dict[str, list[int]]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point 2 if it is a letter, 1 if it is a mark, which a letter may carry, else 0."""
    import unicodedata

    return np.array(["ML".find(unicodedata.category(chr(c))[0]) + 1 for c in range(0x110000)], np.int8)


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the text's n-grams of one to three characters, and how often each occurs.

    Letters count in lower case; whatever stands between words counts as one blank. A text
    without a letter has none, even if it has marks, as many emoji do.
    """
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    kind = _letters()[points]
    letter = kind > 0
    keep = letter.copy()
    keep[0] = True
    keep[1:] |= letter[:-1]  # of several separators in a row, the first
    points = np.where(letter, points, np.uint64(32))[keep]
    word = letter[keep]
    two = points[:-1] << np.uint64(21) | points[1:]
    three = two[:-1] << np.uint64(21) | points[2:]
    codes = np.concatenate([points[word], two, three[word[1:-1]]])
    if not (kind == 2).any():
        return codes[:0], codes[:0].astype(np.int64)
    codes.sort()
    starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    return codes[starts], np.diff(np.append(starts, len(codes)))


def ranked(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent codes, ties by code."""
    return codes[np.lexsort((codes, -counts))[:size]]


class Classifier:
    """Compares texts with the profiles of all languages at once."""

    def __init__(self, profiles: Profiles, size: int):
        self.languages = sorted(profiles)
        self.size = size
        self.codes = np.unique(np.array([c for p in profiles.values() for c in p], np.uint64))
        # ranks[i, k]: rank of n-gram i in the profile of language k; size where it is not there
        self.ranks = np.full((len(self.codes) + 1, len(self.languages)), -1, np.int64)
        for k, language in enumerate(self.languages):
            own = np.array(profiles[language], np.uint64)
            self.ranks[np.searchsorted(self.codes, own), k] = np.arange(len(own))

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score; the score is 1 for a profile's own order and 0 for nothing shared."""
        codes, counts = grams(text or "")
        if not len(codes) or not self.languages:
            return UNDETERMINED, 0.0
        own = ranked(codes, counts, self.size)
        at = np.minimum(np.searchsorted(self.codes, own), len(self.codes) - 1)
        ranks = self.ranks[np.where(self.codes[at] == own, at, len(self.codes))]
        apart = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(np.argmin(apart))
        return self.languages[best], 1.0 - float(apart[best]) / (self.size * len(own))


def learn_profiles(
    docs: DataFrame, lang: str = "lang", text: str = "text", key: str = "doc_id",
    docs_per_language: int = LEARN_DOCS, size: int = PROFILE_SIZE,
) -> Profiles:
    """Profiles from about ``docs_per_language`` whole texts of each language in ``docs``.

    The texts are those whose hashed key falls below a threshold set by the language's own
    count, so that no language is gathered in one task. Rows without a text or a language
    teach nothing. What comes to the driver is ``size`` numbers for each language.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.pmod(F.xxhash64(key), F.lit(1 << 30)).alias("draw")
    )
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, docs_per_language / n))])
    sample = labelled.where(F.col("draw") < share[F.col("lang")] * F.lit(1 << 30)).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
            for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
                by_lang.setdefault(lang, []).append(grams(text))
            for lang, found in by_lang.items():
                codes, where = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
                n = np.bincount(where, np.concatenate([n for _, n in found]), len(codes)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(codes), pa.string()), pa.array(codes.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"]
                )

    top = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = (
        sample.mapInArrow(count, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= size)
        .orderBy("lang", "rank").collect()
    )
    profiles: Profiles = {}
    for row in rows:
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def predict_language(text: Column, profiles: Profiles, size: int = PROFILE_SIZE) -> Column:
    """``struct(lang, score)`` of each whole text: a profile's language, score 0 to 1.

    ``und`` with score 0 where the text is null, empty or without a letter, or where there
    are no profiles. Of languages at the same distance the first by name wins.
    """

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        classifier = Classifier(profiles, size)
        found = [classifier.predict(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())], ["lang", "score"]
        )

    return predict(text)


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by profiles learnt from those not held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = tables.read(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    profiles = learn_profiles(docs.where(~F.col("held_out")))
    return docs.select("doc_id", "held_out", predict_language(F.col("text"), profiles).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
