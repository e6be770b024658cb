"""The chat bot as one stream over start commands and topic records.

A micro-batch first takes in the start commands that have arrived and answers them,
then sends its records to everyone subscribed, wave by wave, and takes out those lost
for good.  So who joins while a batch is being sent gets the next one's messages, also
after a restart: stream positions and handled commands are in the checkpoint, the
subscriber set is a log of changes (``sources.members``).

A micro-batch that was broken off and runs again goes on from its open wave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.operators import delivery
from feedlake.operators import subscribers as subs
from feedlake.sources import members
from feedlake.streaming.common import read_batches, start, write_batch
from feedlake.streaming.waves import WAVE, deliver_in_waves

# Stands where a delivery names its topic; the offset is then the answered update.
REPLIES = "start-replies"


def reply_outbox(starts: DataFrame) -> DataFrame:
    """The reply to each start command as an outbox row to the chat that sent it."""
    return subs.start_replies(starts).select(
        F.lit(REPLIES).alias("topic"),
        F.lit(0).alias("partition"),
        F.col("update_id").alias("offset"),
        F.col("chat_id").alias("subscriber_id"),
        F.lit("inline").alias("mode"),
        "body",
        F.lit(None).cast("string").alias("filename"),
    )


def bot_stream(
    records: DataFrame,
    updates: DataFrame,
    sender: delivery.Sender,
    root: str,
    checkpoint: str,
    wave: int = WAVE,
    content_cols: tuple[str, ...] = delivery.CONTENT,
    available_now: bool = True,
):
    """Run the bot on the streams of topic ``records`` and chat ``updates``.

    ``root`` keeps what ``streaming.waves`` keeps, ``starts`` with every start command
    and ``replies`` with what became of its answer.  A command is answered once, however
    often it was logged; the state for that grows with start commands alone.  A failed
    answer takes nobody out of the set: the next message to that chat decides.
    """
    starts = subs.start_commands(updates).dropDuplicates(["update_id"])
    command = F.struct(*starts.columns)
    both = records.select(F.struct(*schemas.TOPIC_RECORD.fieldNames()).alias("record")).unionByName(
        starts.select(command.alias("start")), allowMissingColumns=True
    )

    def join(batch: DataFrame, batch_id: int) -> None:
        spark, this = batch.sparkSession, F.col("batch") == batch_id
        commands = batch.where("start is not null").select("start.*").withColumn("handled_at", F.lit(members.now()))
        if commands.isEmpty():
            return
        # A batch that runs again keeps its first time, so that it brings nobody back who was lost since.
        if read_batches(spark, f"{root}/starts", commands.schema).where(this).isEmpty():
            write_batch(commands, f"{root}/starts", batch_id)
        handled = read_batches(spark, f"{root}/starts", commands.schema).where(this)
        members.change(handled, True, f"{root}/members", F.col("handled_at"))
        if read_batches(spark, f"{root}/replies", schemas.DELIVERY_RESULT).where(this).isEmpty():
            answered = delivery.deliver_outbox(reply_outbox(handled), sender, content_cols=content_cols)
            write_batch(answered, f"{root}/replies", batch_id)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            join(batch, batch_id)
            sent = batch.where("record is not null").select("record.*")
            deliver_in_waves(sent, sender, root, wave, content_cols, f"{root}/positions/batch={batch_id}", as_runs=True)
        finally:
            batch.unpersist()

    return start(both, handle, checkpoint, available_now)
