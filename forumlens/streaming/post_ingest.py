"""Ingest post dump lines as they arrive into the typed post table.

Parsing is per line and stateless, so dump files may arrive in any order.
The Parquet file sink records committed files in its own log and the
checkpoint records the source offsets, which together give exactly-once
appends across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from forumlens.sources.dumps import parse_posts


def start_post_dump_ingest(lines: DataFrame, sink: str, checkpoint: str,
                           available_now: bool = True, signed: bool = False) -> StreamingQuery:
    """Start the stream that appends parsed dump lines to the typed post table."""
    writer = (
        parse_posts(lines, signed=signed)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
