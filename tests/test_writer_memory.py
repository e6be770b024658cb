"""What a Parquet writer holds in memory when long messages follow short ones; the texts are made up."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq

from feedlake.operators.delivery import fanout
from feedlake.session import configure


def test_long_messages_after_short_ones_do_not_fill_a_row_group(spark, scratch):
    configure(spark)
    long = random.Random(1).randbytes(15_000).hex()
    messages = spark.createDataFrame([(i, "short") for i in range(10)] + [(10, long)], "offset long, body string")
    subscribers = spark.range(1000).withColumnRenamed("id", "subscriber_id")
    rows = fanout(messages, subscribers, buckets=1).coalesce(1).sortWithinPartitions("offset")
    rows.write.option("parquet.block.size", 1 << 20).option("parquet.enable.dictionary", "false").option(
        "compression", "none"
    ).parquet(f"{scratch}/outbox")
    [file] = Path(scratch, "outbox").glob("*.parquet")
    written = pq.ParquetFile(file).metadata
    assert written.num_rows == 11_000
    assert max(written.row_group(i).total_byte_size for i in range(written.num_row_groups)) < 6 << 20
