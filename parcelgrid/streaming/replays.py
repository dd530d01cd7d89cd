"""Suppress inbound events seen again within a delay (overlapping sender runs, replays).

Time is cut into slots as long as the delay. Of the events of one identity in one
slot only the first can stay, and it stays unless the identity's last event of the
slot before came at most the delay earlier. So each micro-batch is reduced to the
first event and the last time per identity and slot. These summaries merge by
minimum and maximum: late input, repeated rows and repeated micro-batches lead to
the same result, and a hot identity is reduced inside every task. Events without a
complete identity are always kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from parcelgrid.sources.schemas import INBOUND_EVENTS
from parcelgrid.streaming.common import append_epoch, read_epochs, read_stream, run

IDENTITY = ["company_id", "marketplace_order_id", "event_status", "event_timestamp"]
_COLUMNS = [f.name for f in INBOUND_EVENTS.fields]
_ORDERED = ["received_at", "batch_id", "position", *[c for c in _COLUMNS if c not in ("received_at", "batch_id", "position")]]


def _micros(delay_minutes: int) -> int:
    return max(int(delay_minutes * 60_000_000), 1)


def _has_identity():
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in IDENTITY])


def slot_summaries(events: DataFrame, delay_minutes: int = 20) -> DataFrame:
    """First event and last ``received_at`` per identity and slot."""
    slot = F.floor(F.unix_micros("received_at") / F.lit(_micros(delay_minutes))).alias("slot")
    return (events.where(_has_identity()).groupBy(*IDENTITY, slot)
            .agg(F.min(F.struct(*_ORDERED)).alias("first"), F.max("received_at").alias("last_at")))


def kept_events(summaries: DataFrame, delay_minutes: int = 20) -> DataFrame:
    """Events without an earlier one of their identity at most ``delay_minutes`` before."""
    own = summaries.select(*IDENTITY, "slot", "first", F.lit(None).cast("timestamp").alias("before"))
    following = summaries.select(*IDENTITY, (F.col("slot") + 1).alias("slot"),
                                 F.lit(None).cast(summaries.schema["first"].dataType).alias("first"),
                                 F.col("last_at").alias("before"))
    slots = own.unionByName(following).groupBy(*IDENTITY, "slot").agg(F.min("first").alias("first"),
                                                                     F.max("before").alias("before"))
    gap = F.unix_micros("first.received_at") - F.unix_micros("before")
    return (slots.where(F.col("first").isNotNull() & (F.col("before").isNull() | (gap > int(delay_minutes * 60_000_000))))
            .select(*[F.col(f"first.{c}").alias(c) for c in _COLUMNS]))


def start_drop_replayed_events(spark: SparkSession, inbound_location: str, out_dir: str, checkpoint: str,
                               delay_minutes: int = 20, trigger: str = "availableNow",
                               max_files_per_trigger: int | None = None):
    stream = read_stream(spark, inbound_location, "inbound_events", max_files_per_trigger)

    def sink(batch: DataFrame, epoch: int) -> None:
        append_epoch(slot_summaries(batch, delay_minutes), f"{out_dir}/slots", epoch)
        append_epoch(batch.where(~_has_identity()), f"{out_dir}/without_identity", epoch)

    return run(stream.writeStream.foreachBatch(sink), checkpoint, trigger)


def read_kept_events(spark: SparkSession, out_dir: str, delay_minutes: int = 20) -> DataFrame:
    """All events kept so far; ``delay_minutes`` must be that of the stream."""
    slots = read_epochs(spark, f"{out_dir}/slots")
    if slots is None:
        return spark.createDataFrame([], INBOUND_EVENTS)
    others = read_epochs(spark, f"{out_dir}/without_identity")
    return kept_events(slots, delay_minutes).unionByName(
        others.select(*_COLUMNS).dropDuplicates(["batch_id", "position"]))
