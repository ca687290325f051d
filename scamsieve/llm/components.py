"""Connected groups of linked rows, and reading sorted rows group by group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scamsieve.llm.tables import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b): the smallest id that links reach.

    Each round gives an id the smallest label among its own, its neighbours' and its own
    label's, so that the rounds grow with the logarithm of a group's width. Labels are
    written between rounds; the driver sees one sum a round. An id without links has no row.
    """
    links = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels, total = stored(links.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "id"), "labels"), None
    while True:
        now = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels
        total = now
        far = labels.select(F.col("id").alias("via"), F.col("component").alias("label"))
        labels = stored(
            labels.union(links.join(far, links["b"] == far["via"]).select("a", "label"))
            .union(labels.join(far, labels["component"] == far["via"]).select("id", "label"))
            .groupBy("id").agg(F.min("component").alias("component")),
            "labels",
        )


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Columns of sorted batches, cut so that no group of the first ``keys`` columns is torn.

    Yields the columns and the bounds of the groups in them. Memory holds one batch and the
    group that its end belongs to.
    """
    rest: list[np.ndarray] | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        if rest:
            columns = [np.concatenate(pair) for pair in zip(rest, columns)]
        new = np.logical_or.reduce([column[1:] != column[:-1] for column in columns[:keys]])
        bounds = np.append(0, np.flatnonzero(new) + 1)
        if len(bounds) > 1:
            yield [column[: bounds[-1]] for column in columns], bounds
        rest = [column[bounds[-1] :] for column in columns]
    if rest:
        yield rest, np.array([0, len(rest[0])])
