"""Scores for the parties of messages, spread from a few known messages to all others.

A party's score is the mean value of its messages. A known message has the value that people gave
it; any other stands halfway between the mean of all known values and the mean score of its
parties. This is a system of linear equations whose solution is unique, and whose errors are at
most twice what the equations are off by. Chebyshev's iteration solves it: the equations' eigenvalues
lie between 1/2 and 1, so that each step leaves about a sixth of the error.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOLERANCE = 1e-6
MIDDLE, HALF_WIDTH = 0.75, 0.25  # of the range that holds the eigenvalues


def party_scores(messages: DataFrame, keep: Callable[[DataFrame], DataFrame], tolerance: float = TOLERANCE) -> DataFrame:
    """(party, messages, reviewed, score) of every party in ``messages`` (parties, value).

    ``parties`` are distinct strings; a message without any is left out. ``value`` is null for
    messages that nobody has judged. Each score is at most ``tolerance`` times the mean known value
    off. ``keep`` writes a table to shared storage and reads it back; steps start from what it wrote.

    Messages with the same parties are put together first. A party may have any share of all
    messages: its sums are formed where its messages are.
    """
    groups = messages.where(F.size("parties") > 0).groupBy(F.array_sort("parties").alias("parties")).agg(
        F.count("*").alias("messages"), F.count("value").alias("reviewed"), F.coalesce(F.sum("value"), F.lit(0.0)).alias("value")
    )
    groups = keep(groups.withColumn("group", F.monotonically_increasing_id()))
    known = groups.agg(F.sum("reviewed").alias("n"), F.sum("value").alias("value")).first()
    base = known["value"] / known["n"] if known["n"] else 0.5

    members = groups.select("group", F.explode("parties").alias("party"), "messages", "reviewed", "value")
    parties = members.groupBy("party").agg(F.sum("messages").alias("messages"), F.sum("reviewed").alias("reviewed"), F.sum("value").alias("value"))
    fixed = (F.col("value") + (F.col("messages") - F.col("reviewed")) * F.lit(base / 2)) / F.col("messages")
    score = F.when(F.col("reviewed") == F.col("messages"), fixed).otherwise(base).alias("score")
    start = parties.select("party", "messages", "reviewed", score, F.lit(0.0).alias("step"), fixed.alias("fixed"))
    open_links = keep(
        members.where("reviewed < messages").join(parties.select("party", F.col("messages").alias("all")), "party")
        .select("group", "party", ((F.col("messages") - F.col("reviewed")) / F.col("all") / 2).alias("share"))
    )

    state, alpha = keep(start), 1.0
    for k in count():
        means = open_links.join(state.select("party", "score"), "party").groupBy("group").agg(F.avg("score").alias("mean"))
        spread = open_links.join(means, "group").groupBy("party").agg(F.sum(F.col("share") * F.col("mean")).alias("spread"))
        off = F.col("fixed") + F.coalesce("spread", F.lit(0.0)) - F.col("score")
        beta = (HALF_WIDTH * alpha) ** 2 / (2 if k == 1 else 4) if k else 0.0
        alpha = 1 / (MIDDLE - beta / alpha)
        step = off + F.lit(beta) * F.col("step")
        state = keep(
            state.join(spread, "party", "left").select(
                "party", "messages", "reviewed", "fixed", step.alias("step"), (F.col("score") + F.lit(alpha) * step).alias("score"),
                F.col("score").alias("before"), F.abs(off).alias("off"),
            )
        )
        if 2 * (state.agg(F.max("off")).first()[0] or 0.0) <= tolerance * base:
            return state.select("party", "messages", "reviewed", F.least(F.greatest("before", F.lit(0.0)), F.lit(1.0)).alias("score"))
