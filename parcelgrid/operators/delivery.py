"""Sender receipts: request outcomes, run summaries and the daily error rate.

A receipt is one row per HTTP attempt (``delivery_attempts``). The retry rule:
a status of 500 or more, or a timeout, is retried, at most 4 attempts in all;
connection errors and other statuses are final. Orders succeed on 200 or 201,
event requests on 200 only. Every summary is an aggregate; the "first ten
errors" of a run use a row-number limit, which Spark applies per partition
before the shuffle. Requests that were recorded but never handed to a receiver
are neither delivered nor failed: summaries leave them out, and a run's own
report counts them apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from parcelgrid.sources.schemas import NOT_SENT, SENT_ITEMS

MAX_ATTEMPTS = 4
ORDER_BODY_CHARS = 100
EVENT_BODY_CHARS = 200
FIRST_ERRORS = 10
REQUEST_TIMEOUT_S = 30


def _success(kind: Column, status: Column) -> Column:
    return F.coalesce(F.when(kind == "orders", status.isin(200, 201)).otherwise(status == 200), F.lit(False))


def _retryable(status: Column, error: Column) -> Column:
    return F.coalesce(status >= 500, F.lit(False)) | F.coalesce(error == "timeout", F.lit(False))


def request_outcomes(attempts: DataFrame) -> DataFrame:
    """Per (run, request): attempt count, final attempt, success and retry-rule check."""
    a = (attempts.withColumn("_ok", _success(F.col("run_kind"), F.col("http_status")))
         .withColumn("_retry", _retryable(F.col("http_status"), F.col("error_kind"))))
    final = F.struct("attempt", "sent_at", "attempt_id", "http_status", "error_kind", "body", "_ok", "_retry",
                     "marketplace", "event_count")
    per = a.groupBy("run_id", "request_key").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("run_kind").alias("run_kind"),
        F.min("run_started_at").alias("run_started_at"),
        F.min("sent_at").alias("_first_sent"),
        F.max(final).alias("_final"),
        F.min("attempt").alias("_min_attempt"),
        F.count_distinct("attempt").alias("_distinct"),
        F.count_if(F.col("_retry") & ~F.col("_ok")).alias("_retry_fail"))
    fin, n = F.col("_final"), F.col("attempts")
    final_retry_fail = F.when(fin["_retry"] & ~fin["_ok"], 1).otherwise(0)
    earlier_ok = (F.col("_retry_fail") - final_retry_fail) == (n - 1)
    policy = ((F.col("_min_attempt") == 1) & (fin["attempt"] == n) & (F.col("_distinct") == n)
              & (n <= MAX_ATTEMPTS) & earlier_ok & ((n == MAX_ATTEMPTS) | fin["_ok"] | ~fin["_retry"]))
    return per.withColumn("succeeded", fin["_ok"]).withColumn("policy_ok", policy)


def delivery_request_outcomes(attempts: DataFrame) -> DataFrame:
    out = request_outcomes(attempts)
    return out.select("run_id", "request_key", "run_kind", "attempts", F.col("_final.http_status").alias("final_status"),
                      F.col("_final.error_kind").alias("final_error"), "succeeded", "policy_ok")


def _first_errors(messages: DataFrame, order: list[Column]) -> DataFrame:
    """Per run: the first ``FIRST_ERRORS`` messages in ``order``."""
    w = Window.partitionBy("run_id").orderBy(*order)
    top = messages.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= FIRST_ERRORS)
    return top.groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct("_n", "message"))).alias("_m")) \
              .select("run_id", F.transform("_m", lambda x: x["message"]).alias("errors"))


def _handed_over(attempts: DataFrame, run_kind: str) -> DataFrame:
    return attempts.where((F.col("run_kind") == run_kind) & ~F.col("error_kind").eqNullSafe(NOT_SENT))


def order_delivery_summary(attempts: DataFrame) -> DataFrame:
    """Per order run: orders sent, delivered and failed, and the first ten error messages."""
    req = request_outcomes(_handed_over(attempts, "orders"))
    fin = F.col("_final")
    detail = (F.when(fin["http_status"].isNotNull(),
                     F.concat(F.lit("Failed: "), fin["http_status"].cast("string"), F.lit(" - "),
                              F.substring(F.coalesce(fin["body"], F.lit("")), 1, ORDER_BODY_CHARS)))
              .when(fin["error_kind"] == "timeout", F.lit(f"Timeout after {REQUEST_TIMEOUT_S}s"))
              .otherwise(F.lit("Exception: connection error")))
    msgs = (req.where(~F.col("succeeded"))
            .select("run_id", "_first_sent", "request_key",
                    F.concat(F.lit("Order "), F.col("request_key"), F.lit(" ("),
                             F.coalesce(fin["marketplace"], F.lit("None")), F.lit("): "), detail).alias("message")))
    runs = req.groupBy("run_id").agg(F.min("run_started_at").alias("run_started_at"),
                                     F.count(F.lit(1)).alias("total_orders"),
                                     F.count_if("succeeded").alias("successful"))
    errors = _first_errors(msgs, [F.col("_first_sent").asc(), F.col("request_key").asc()])
    return (runs.join(errors, "run_id", "left")
            .select("run_id", "run_started_at", "total_orders", "successful",
                    (F.col("total_orders") - F.col("successful")).alias("failed"),
                    F.coalesce("errors", F.array().cast("array<string>")).alias("errors")))


_REPLY = T.StructType([
    T.StructField("created", T.LongType()), T.StructField("updated", T.LongType()),
    T.StructField("errors", T.LongType()),
    T.StructField("details", T.StructType([T.StructField("error_messages", T.ArrayType(T.StringType()))])),
])


def event_delivery_summary(attempts: DataFrame) -> DataFrame:
    """Per event run: events sent, accepted and failed by the receiver's replies, first ten errors."""
    req = request_outcomes(_handed_over(attempts, "events"))
    fin = F.col("_final")
    n = F.coalesce(fin["event_count"].cast("bigint"), F.lit(0).cast("bigint"))
    keys = F.json_object_keys(fin["body"])
    counted = (fin["http_status"] == 200) & F.coalesce(F.size(keys) > 0, F.lit(False))
    reply = F.from_json(fin["body"], _REPLY)
    zero = F.lit(0).cast("bigint")
    ok_all = fin["_ok"] & ~counted
    successful = (F.when(counted, F.coalesce(reply["created"], zero) + F.coalesce(reply["updated"], zero))
                  .when(ok_all, n).otherwise(zero))
    failed = F.when(counted, F.coalesce(reply["errors"], zero)).when(ok_all, zero).otherwise(n)
    failure = (F.when(fin["http_status"].isNotNull(),
                      F.concat(F.lit("Failed: "), fin["http_status"].cast("string"), F.lit(" - "),
                               F.substring(F.coalesce(fin["body"], F.lit("")), 1, EVENT_BODY_CHARS)))
               .when(fin["error_kind"] == "timeout", F.lit(f"Timeout after {REQUEST_TIMEOUT_S}s"))
               .otherwise(F.lit("Connection error")))
    batch_messages = F.when(counted, F.coalesce(reply["details"]["error_messages"], F.array().cast("array<string>"))) \
                      .when(ok_all, F.array().cast("array<string>")) \
                      .otherwise(F.array(F.concat(F.lit("Batch "), F.col("request_key"), F.lit(": "), failure)))
    rows = req.select("run_id", "run_started_at", "request_key", successful.alias("_s"), failed.alias("_f"), n.alias("_n"),
                      batch_messages.alias("_msgs"))
    msgs = (rows.select("run_id", F.col("request_key").try_cast("bigint").alias("_batch"), "request_key",
                        F.posexplode("_msgs").alias("_pos", "message")))
    runs = rows.groupBy("run_id").agg(F.min("run_started_at").alias("run_started_at"),
                                      F.sum("_n").alias("total_events"), F.sum("_s").alias("successful"),
                                      F.sum("_f").alias("failed"))
    errors = _first_errors(msgs, [F.col("_batch").asc_nulls_last(), F.col("request_key").asc(), F.col("_pos").asc()])
    return (runs.join(errors, "run_id", "left")
            .select("run_id", "run_started_at", "total_events", "successful", "failed",
                    F.coalesce("errors", F.array().cast("array<string>")).alias("errors")))


def _run_report(attempts: DataFrame, summary: DataFrame, size: Column, total: str) -> DataFrame:
    requests = attempts.groupBy("run_id", "request_key").agg(
        F.max(size).cast("bigint").alias("_n"), F.every(F.col("error_kind").eqNullSafe(NOT_SENT)).alias("_unsent"))
    zero = F.lit(0).cast("bigint")
    totals = requests.agg(F.coalesce(F.sum("_n"), zero).alias(total),
                          F.coalesce(F.sum(F.when(F.col("_unsent"), F.col("_n"))), zero).alias("not_sent"))
    counts = summary.agg(F.coalesce(F.sum("successful"), zero).alias("successful"), F.coalesce(F.sum("failed"), zero).alias("failed"),
                         F.coalesce(F.first("errors"), F.array().cast("array<string>")).alias("errors"))
    return totals.crossJoin(counts).select(total, "successful", "failed", "not_sent", "errors")  # one row each


def order_run_report(attempts: DataFrame) -> DataFrame:
    """One row for the receipts of one order run, zeros if it had no documents: total_orders, successful, failed, not_sent, errors."""
    return _run_report(attempts, order_delivery_summary(attempts), F.lit(1), "total_orders")


def event_run_report(attempts: DataFrame) -> DataFrame:
    """The same for an event run, in events. Events that the receiver skipped are in the total only."""
    return _run_report(attempts, event_delivery_summary(attempts), F.coalesce("event_count", F.lit(0)), "total_events")


def _ledger(items: DataFrame, run_id: int) -> DataFrame:
    number = F.shiftrightunsigned(F.xxhash64("run_id", "request_key", "position"), 1)
    named = items.withColumn("run_id", F.lit(run_id)).withColumn("item_id", number)
    return named.select([F.col(f.name).cast(f.dataType) for f in SENT_ITEMS.fields])


def sent_documents(documents: DataFrame, run_id: int) -> DataFrame:
    """What each request of an order run carried: its document, with the tenant's name."""
    return _ledger(documents.select(
        F.col("order").alias("request_key"), F.lit(0).alias("position"), F.col("order").alias("marketplace_order_id"),
        F.col("client_id").alias("company_id"), F.lit(None).alias("event_status"), F.lit(None).alias("event_timestamp"), F.lit(None).alias("result")), run_id)


_RESULTS = {"created": "created", "updated": "updated", "skipped": "skipped", "errors": "error"}


def sent_events(batches: DataFrame, attempts: DataFrame, run_id: int) -> DataFrame:
    """What each request of an event run carried: its events, with the receiver's result for them.

    Replies count results and do not name events, so the result is known only when all events of a request share it.
    """
    requests = request_outcomes(attempts)
    reply = F.from_json("_final.body", "struct<" + ", ".join(f"{c}: bigint" for c in _RESULTS) + ">")
    shared = F.coalesce(*[F.when(reply[c] == F.col("_final.event_count"), F.lit(r)) for c, r in _RESULTS.items()])
    results = requests.select("request_key", F.when(F.col("succeeded"), shared).alias("result"))
    items = batches.select(F.col("batch_no").cast("string").alias("request_key"), F.posexplode("events").alias("position", "_event"))
    return _ledger(items.join(results, "request_key", "left").select("request_key", "position", "_event.*", "result"), run_id)


def order_resend_queue(attempts: DataFrame) -> DataFrame:
    """Orders whose latest delivery failed: send again if ``retryable``, else correct them first.

    ``failed_runs`` counts the deliveries since the last successful one.
    """
    fin, at = F.col("_final"), F.struct("run_started_at", "run_id")
    deliveries = request_outcomes(_handed_over(attempts, "orders")).select(
        F.col("request_key").alias("order_id"), at.alias("at"), "succeeded", fin["marketplace"].alias("marketplace"),
        fin["http_status"].alias("last_status"), fin["error_kind"].alias("last_error"), fin["_retry"].alias("retryable"))
    last = F.struct("at", "succeeded", "marketplace", "last_status", "last_error", "retryable")
    orders = deliveries.groupBy("order_id").agg(F.max(last).alias("last"), F.max(F.when(F.col("succeeded"), F.col("at"))).alias("delivered_at"))
    since = (deliveries.join(orders.where(~F.col("last.succeeded")).select("order_id", "delivered_at"), "order_id")
             .where(F.col("delivered_at").isNull() | (F.col("at") > F.col("delivered_at"))).groupBy("order_id").agg(F.count("at").alias("failed_runs")))
    return orders.join(since, "order_id").select("order_id", "last.marketplace", F.col("last.at.run_id").alias("last_run_id"), "last.last_status",
                                                 "last.last_error", "failed_runs", "last.retryable")


def delivery_error_rate(order_runs: DataFrame, event_runs: DataFrame) -> DataFrame:
    """Per UTC day and run kind: totals, failures, error rate and the one-percent target."""
    o = order_runs.select(F.to_date("run_started_at").alias("day"), F.lit("orders").alias("run_kind"),
                          F.col("total_orders").alias("t"), F.col("failed").alias("f"))
    e = event_runs.select(F.to_date("run_started_at").alias("day"), F.lit("events").alias("run_kind"),
                          F.col("total_events").alias("t"), F.col("failed").alias("f"))
    per = o.unionByName(e).groupBy("day", "run_kind").agg(F.sum("t").alias("total"), F.sum("f").alias("failed"))
    rate = F.when(F.col("total") > 0, F.col("failed") / F.col("total")).cast("double")
    return per.select("day", "run_kind", "total", "failed", rate.alias("error_rate"),
                      (rate < 0.01).alias("meets_target"))


def tenant_daily_report(items: DataFrame, attempts: DataFrame, tenants: DataFrame) -> DataFrame:
    """Per UTC day and tenant: documents and events sent, failures of both, and the one-percent target.

    Items of one request share its outcome; an event also fails when the receiver answered it with an
    error. Events carry the tenant's UUID, which is turned into the tenant's name where one is known.
    """
    requests = request_outcomes(attempts).select("run_id", "request_key", "succeeded", F.to_date("run_started_at").alias("day"),
                                                 (F.col("run_kind") == "orders").alias("_document"))
    names = tenants.groupBy(F.col("company_uuid").alias("_uuid")).agg(F.min("company_name").alias("_name"))
    rows = items.join(requests, ["run_id", "request_key"]).join(names, ~F.col("_document") & (F.col("company_id") == F.col("_uuid")), "left")
    document, refused = F.col("_document"), F.coalesce(F.col("result") == "error", F.lit(False))
    per = rows.groupBy("day", F.coalesce("_name", "company_id").alias("tenant")).agg(
        F.count_if(document).alias("documents_sent"), F.count_if(~document).alias("events_sent"),
        F.count_if(document & ~F.col("succeeded")).alias("documents_failed"),
        F.count_if(~document & (~F.col("succeeded") | refused)).alias("events_failed"))
    rate = (F.col("documents_failed") + F.col("events_failed")) / (F.col("documents_sent") + F.col("events_sent"))
    return per.withColumn("failure_rate", rate.cast("double")).withColumn("meets_target", F.col("failure_rate") < 0.01)
