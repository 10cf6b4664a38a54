"""Trigger choice shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter


def with_trigger(writer: DataStreamWriter, available_now: bool, processing_time: str | None) -> DataStreamWriter:
    """A fixed interval if given; else process what is there and stop (``available_now``);
    else Spark's default of starting the next micro-batch as soon as one ends."""
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer
