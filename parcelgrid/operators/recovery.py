"""Finding what deliveries have missed, and an order log that later jobs read by date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from parcelgrid.functions.text import digest_uuid, is_blank
from parcelgrid.operators.tracking_rows import TRACKING_COLUMNS

EVENT_KEY = ["marketplace_order_id", "company_id", "event_status", "event_timestamp"]
#: Tasks that share the rows of one processing date.
FILES_PER_DATE = 8


def distinct_events(backfill: DataFrame) -> DataFrame:
    """The events of all past runs, equal ones once, as the latest run made them."""
    rest = F.struct(*[c for c in TRACKING_COLUMNS if c not in EVENT_KEY])
    return backfill.groupBy(*EVENT_KEY).agg(F.max_by(rest, "run_at").alias("_rest")).select(*EVENT_KEY, "_rest.*").select(*TRACKING_COLUMNS)


def stored_event_keys(register: DataFrame, tracking: DataFrame) -> DataFrame:
    """Stored events under the marketplace order id and tenant that their order is registered with: order, tenant, status, instant."""
    orders = register.select(F.col("id").alias("_id"), F.col("order_id").alias("_order"), F.col("company_id").alias("_tenant"))
    events = tracking.select(F.col("order_id").alias("_id"), F.col("event_status").alias("_status"), F.col("event_timestamp").alias("_instant"))
    return orders.join(events, "_id").select("_order", "_tenant", "_status", "_instant")


def missed_events(events: DataFrame, register: DataFrame, tracking: DataFrame) -> DataFrame:
    """Events of registered orders that are not stored. Both joins only filter, so no row of ``events`` is repeated."""
    same_order = (F.col("marketplace_order_id") == F.col("_order")) & (F.col("company_id") == F.col("_tenant"))
    same_event = same_order & (F.col("event_status") == F.col("_status")) & (F.col("event_timestamp").cast("timestamp") == F.col("_instant"))
    registered = register.select(F.col("order_id").alias("_order"), F.col("company_id").alias("_tenant"))
    return events.join(registered, same_order, "left_semi").join(stored_event_keys(register, tracking), same_event, "left_anti")


def event_sendings(sent: DataFrame, requests: DataFrame) -> DataFrame:
    """Per tracking event that was sent: its number of different requests and the stage that its best sending got to.

    ``requests`` has one row per request with ``succeeded``. Keys: _order, _tenant, _status, _instant.
    """
    of_events = requests.where(F.col("run_kind") == "events").select("run_id", "request_key", "succeeded")
    done, result = F.col("succeeded"), F.col("result")

    def reached(rank: int, stage: str):
        return F.struct(F.lit(rank).alias("rank"), F.lit(stage).alias("stage"))

    # The greatest (rank, stage) of an event is found in one sorted pass, which the count of requests shares; separate
    # flags would keep all events of a task in several hash tables at once.
    best = F.max(F.when(done & result.isin("created", "updated"), reached(3, "lost")).when(done & result.isin("skipped", "error"), reached(2, "refused"))
                 .when(done, reached(1, "unconfirmed")).otherwise(reached(0, "not_delivered")))
    return (sent.join(of_events, ["run_id", "request_key"])
            .groupBy(F.col("marketplace_order_id").alias("_order"), F.col("company_id").alias("_tenant"),
                     F.col("event_status").alias("_status"), F.col("event_timestamp").alias("_instant"))
            .agg(F.count_distinct("run_id", "request_key").alias("requests"), best.alias("_best")))


def event_loss_trace(events: DataFrame, sendings: DataFrame, register: DataFrame, tracking: DataFrame) -> DataFrame:
    """Each expected event with the number of requests that carried it and the stage it got to.

    stored; not_sent (no request carried it); not_delivered (no such request succeeded); lost (the receiver said that it
    stored it, but it is not there); refused (the receiver skipped it or failed on it); unconfirmed (no result is known).
    """
    def same(keys: DataFrame):
        return ((F.col("marketplace_order_id") == keys["_order"]) & (F.col("company_id") == keys["_tenant"])
                & (F.col("event_status") == keys["_status"]) & (F.col("event_timestamp").cast("timestamp") == keys["_instant"]))

    kept = stored_event_keys(register, tracking).distinct().withColumn("_stored", F.lit(True))
    rows = events.select(*EVENT_KEY).join(kept, same(kept), "left").select(*EVENT_KEY, "_stored")
    rows = rows.join(sendings, same(sendings), "left")
    stage = F.when(F.col("_stored"), "stored").otherwise(F.coalesce("_best.stage", F.lit("not_sent")))
    return rows.select(*EVENT_KEY, F.coalesce("requests", F.lit(0)).cast("long").alias("requests"), stage.alias("stage"))


def missed_documents(documents: DataFrame, sources: DataFrame, requests: DataFrame) -> DataFrame:
    """Documents that were never delivered, or not since one of their sources landed, with the ``reason``.

    ``requests`` has one row per request; a request belongs to a document when its key is the document's order id or that
    of a source. Requests are reduced to the last delivery of each key before they meet the documents.
    """
    delivered = (requests.where((F.col("run_kind") == "orders") & F.col("succeeded"))
                 .groupBy("request_key").agg(F.max("run_started_at").alias("_delivered")))
    own = sources.select("order_id", F.col("order_id").alias("_key"), F.lit(None).cast("timestamp").alias("landed_at"))
    keys = sources.select("order_id", F.col("source_id").alias("_key"), "landed_at").unionByName(own).groupBy("order_id", "_key").agg(
        F.max("landed_at").alias("_landed"))
    state = (keys.join(delivered, F.col("_key") == F.col("request_key"), "left")
             .groupBy("order_id").agg(F.max("_landed").alias("_landed"), F.max("_delivered").alias("_delivered")))
    reason = F.when(F.col("_delivered").isNull(), "never_delivered").when(F.col("_landed") > F.col("_delivered"), "outdated")
    return (documents.join(state, F.col("order") == F.col("order_id"), "left").withColumn("reason", reason)
            .where(F.col("reason").isNotNull()).select(*documents.columns, "reason"))


def registration_outcomes(latest: DataFrame, tenants: DataFrame, register: DataFrame) -> DataFrame:
    """Each order of the log with its tenant's UUID and what registering it comes to.

    added; registered (its tenant has it already); conflict (only other tenants have it, and none may take over another's order);
    no_tenant (its tenant name has no UUID). Orders with a blank id are left out.
    """
    names = tenants.select(F.col("company_name").alias("_name"), F.col("company_uuid").alias("company_id"))
    orders = (latest.where(~is_blank(F.col("marketplace_order_id"))).select(F.col("marketplace_order_id").alias("order_id"), F.col("company_id").alias("_company"))
              .join(names, F.col("_company") == F.col("_name"), "left").select("order_id", "company_id"))
    # Marks of the register, one row per order and tenant: a repeated pair must not repeat the order.
    held = register.groupBy(F.col("order_id").alias("_order"), F.col("company_id").alias("_tenant")).agg(F.lit(True).alias("_held"))
    rows = (orders.join(held, F.col("order_id") == F.col("_order"), "left")
            .groupBy("order_id", "company_id").agg(F.bool_or("_held").alias("_any"), F.bool_or(F.col("_tenant") == F.col("company_id")).alias("_own")))
    outcome = (F.when(F.col("company_id").isNull(), "no_tenant").when(F.col("_own"), "registered").when(F.col("_any"), "conflict").otherwise("added"))
    return rows.select("order_id", "company_id", outcome.alias("outcome"))


def order_registration(outcomes: DataFrame, register: DataFrame, run_at: Column) -> DataFrame:
    """The whole new register: every row of the old one, and a row for each order to add.

    A new id is a digest of order and tenant in the form of a UUID, so a repeated run gives the same register.
    """
    new = outcomes.where(F.col("outcome") == "added").select(
        digest_uuid(F.lit("order"), F.col("order_id"), F.col("company_id")).alias("id"), "order_id", "company_id", run_at.alias("created_at"))
    return register.select(*new.columns).unionByName(new)


def order_log_compaction(log: DataFrame) -> DataFrame:
    """Each different row of the log once, with ``processed_date``, laid out for a table in folders by that date.

    Equal rows share their date and digest, so the one shuffle that gathers the rows of a date for writing also brings
    them together. Each task sorts its rows by marketplace and tenant: a reader of one tenant skips most of a file.
    """
    share = F.pmod(F.xxhash64(*log.columns), F.lit(FILES_PER_DATE))
    dated = log.withColumn("processed_date", F.to_date("processed_at")).withColumn("_share", share)
    placed = dated.repartition("processed_date", "_share")
    return placed.dropDuplicates().drop("_share").sortWithinPartitions("processed_date", "marketplace", "company_id")
