"""Named queries about how messages come in: bursts of a sender, how many different texts there are,
and scams that many messages word alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scamsieve.functions.text import wording
from scamsieve.plans import score as SC
from scamsieve.plans.evaluate import Scorer
from scamsieve.session import folder_key, run_dir
from scamsieve.sources.tables import read_table, table_path, write_table

GAP = "30 minutes"
CAMPAIGN_SIZE = 3


def sender_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of messages from one sender: start, end, messages, scams among them and their share.

    A burst ends where the sender sends nothing for half an hour. A message counts once, as last
    delivered; those without a sender or a sending time are left out, and those without a text
    count as messages only. A short burst that is mostly scams is typical of a rented number.
    """
    model = SC.load_fixed_model(spark, table_path(folder, "token_weights"))
    scored = model.append_logits(read_table(spark, folder, "inbound_messages"), "text", "logits")
    delivery = F.struct("arrived_at", "sender", "sent_at", (F.get("logits", 1) > 0).alias("scam"))
    latest = scored.groupBy("msg_id").agg(F.max(delivery).alias("last")).select("last.*")
    bursts = latest.where("sender is not null and sent_at is not null").groupBy("sender", F.session_window("sent_at", GAP))
    return bursts.agg(
        F.min("sent_at").alias("started_at"), F.max("sent_at").alias("ended_at"),
        F.count("*").alias("messages"), F.count_if("scam").alias("scam_messages"), F.count("scam").alias("_scored"),
    ).select("sender", "started_at", "ended_at", "messages", "scam_messages", F.try_divide("scam_messages", "_scored").alias("scam_share"))


def sketch_texts(messages: DataFrame) -> DataFrame:
    """(channel, day, texts): a sketch of the distinct texts of each channel and UTC day of arrival.

    Sketches of any days and channels can be merged, so that the messages need not be read again
    to count over another range.
    """
    day = F.to_date(F.to_utc_timestamp("arrived_at", F.current_timezone())).alias("day")
    return messages.where("text is not null").groupBy("channel", day).agg(F.hll_sketch_agg("text", 14).alias("texts"))


def distinct_texts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct texts of each channel and day, and of all its days up to that one, from merged sketches.

    Counts are estimates, mostly within two percent. Where many messages share few texts, a campaign is on.
    """
    sketches = sketch_texts(read_table(spark, folder, "inbound_messages"))
    sketches = write_table(sketches, run_dir(spark, "text_sketches", folder_key(folder)))
    so_far = F.hll_union_agg("texts").over(Window.partitionBy("channel").orderBy("day"))
    return sketches.select(
        "channel", "day", F.hll_sketch_estimate("texts").alias("distinct_texts"), F.hll_sketch_estimate(so_far).alias("distinct_texts_so_far")
    )


def find_campaigns(messages: DataFrame, size: int = CAMPAIGN_SIZE) -> DataFrame:
    """Wordings (a digest each) that at least ``size`` rows of ``messages`` share: how many messages and
    senders, when first and last sent, and the smallest msg_id as an example.

    ``messages`` (msg_id, sender, sent_at, wording) hold a message once. They are counted by sender
    first, so that a campaign of a third of all messages is not gathered in one task.
    """
    by_sender = messages.groupBy("wording", "sender").agg(
        F.count("*").alias("messages"), F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"), F.min("msg_id").alias("msg_id"),
    )
    return by_sender.groupBy("wording").agg(
        F.sum("messages").alias("messages"), F.count("sender").alias("senders"), F.min("first_sent_at").alias("first_sent_at"),
        F.max("last_sent_at").alias("last_sent_at"), F.min("msg_id").alias("msg_id"),
    ).where(F.col("messages") >= size)


def latest_wordings(model: Scorer, inbound: DataFrame) -> DataFrame:
    """(msg_id, arrived_at, sender, sent_at, scam, wording) of each message, as last delivered.

    Only scams have their wording taken, which costs more than to score them.
    """
    scored = model.append_logits(inbound, "text", "logits").withColumn("scam", F.get("logits", 1) > 0)
    delivery = F.struct("arrived_at", "sender", "sent_at", "scam", F.when(F.col("scam"), F.md5(wording("text"))).alias("wording"))
    return scored.groupBy("msg_id").agg(F.max(delivery).alias("last")).select("msg_id", "last.*")


def scam_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Scams that at least three messages word alike but for numbers and links, with an example of each.

    Blocking a number does not stop a campaign that goes on from others; its wording gives it away.
    A message counts once, as last delivered. Messages without a sender count, but not as a sender.
    """
    model = SC.load_fixed_model(spark, table_path(folder, "token_weights"))
    inbound = read_table(spark, folder, "inbound_messages")
    campaigns = find_campaigns(latest_wordings(model, inbound).where("scam"))
    campaigns = write_table(campaigns, run_dir(spark, "campaigns", folder_key(folder)))
    examples = inbound.join(campaigns.select("msg_id"), "msg_id").groupBy("msg_id").agg(F.max_by("text", "arrived_at").alias("example"))
    return campaigns.join(examples, "msg_id").select("msg_id", "example", "messages", "senders", "first_sent_at", "last_sent_at")
