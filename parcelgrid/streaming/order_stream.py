"""The order job as a stream: each order's document kept current across micro-batches.

Both logs are read as file streams and unioned into one envelope stream, so a
single state store keeps the newest version per (source, key). Each
micro-batch appends the changed versions (with the document order id they
belong to), then rebuilds only the documents those changes affect — including
the document an order left when its pack changed — and appends them, or a
tombstone when the order is now rejected or has no lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from parcelgrid.functions.json import parse_object, text_struct
from parcelgrid.operators import documents as docs
from parcelgrid.operators import order_lines as ol
from parcelgrid.operators.versions import latest_version
from parcelgrid.sources.schemas import NESTED_ORDERS, ORDER_LOG
from parcelgrid.streaming.common import append_epoch, read_epochs, read_stream, run, with_epoch

_LOG_RANK = ["processed_at", "loaded_at"] + [f.name for f in ORDER_LOG.fields
                                              if f.name not in ("processed_at", "loaded_at")]
_NESTED_RANK = ["created_at", "customerOrderId", "orderDate"] + [f.name for f in NESTED_ORDERS.fields
                                                                  if f.name not in ("created_at", "customerOrderId", "orderDate")]
_LOG_COLS = [f.name for f in ORDER_LOG.fields]
_NESTED_COLS = [f.name for f in NESTED_ORDERS.fields]
# Schemas of the stream's own version tables (declared, so reading them needs no inference).
_LOG_VERSIONS = with_epoch(T.StructType(list(ORDER_LOG.fields) + [T.StructField("_doc_id", T.StringType())]))
_NESTED_VERSIONS = with_epoch(T.StructType(list(NESTED_ORDERS.fields) + [T.StructField("_doc_id", T.StringType())]))


def _envelope(log: DataFrame, nested: DataFrame) -> DataFrame:
    log_struct = F.struct(*_LOG_RANK)
    nested_struct = F.struct(*_NESTED_RANK)
    a = log.select(F.lit("log").alias("_src"), F.col("marketplace_order_id").alias("_key"),
                   log_struct.alias("log"), F.lit(None).cast(nested.select(nested_struct).schema[0].dataType).alias("nested"))
    b = nested.select(F.lit("nested").alias("_src"), F.col("purchaseOrderId").alias("_key"),
                      F.lit(None).cast(log.select(log_struct).schema[0].dataType).alias("log"), nested_struct.alias("nested"))
    return a.unionByName(b)


def log_document_id(rows: DataFrame) -> DataFrame:
    """Add ``_doc_id``: the order id a log row's lines are documented under."""
    cf = parse_object(F.col("custom_fields"), text_struct("pack_id", "order_number"))
    m = F.col("marketplace")
    doc = (F.when(m == "MELI", F.coalesce(cf["pack_id"], F.col("marketplace_order_id")))
           .when(m == "FALA", cf["order_number"]).when(m == "CENC", F.col("marketplace_order_id")))
    return rows.withColumn("_doc_id", doc)


def start_order_sync_stream(spark: SparkSession, log_location: str, nested_location: str, out_dir: str,
                            checkpoint: str, walm_tenant: str | None = None, trigger: str = "availableNow",
                            max_files_per_trigger: int | None = None):
    log = read_stream(spark, log_location, "orders_enriched", max_files_per_trigger)
    nested = read_stream(spark, nested_location, "raw_orders", max_files_per_trigger)
    env = _envelope(log, nested)
    newest = env.groupBy("_src", "_key").agg(F.max(F.struct("log", "nested")).alias("_v")).select("_src", "_key", "_v.*")
    log_dir, nested_dir, doc_dir = f"{out_dir}/log_versions", f"{out_dir}/nested_versions", f"{out_dir}/documents"

    def sink(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        changed_log = log_document_id(batch.where(F.col("_src") == "log").select("log.*").select(*_LOG_COLS))
        changed_nested = (batch.where(F.col("_src") == "nested").select("nested.*").select(*_NESTED_COLS)
                          .withColumn("_doc_id", F.col("customerOrderId")))
        before_log = read_epochs(spark, log_dir, _LOG_VERSIONS, before=epoch)
        before_nested = read_epochs(spark, nested_dir, _NESTED_VERSIONS, before=epoch)
        affected = changed_log.select("_doc_id").unionByName(changed_nested.select("_doc_id"))
        if before_log is not None:
            ch = changed_log.select(F.col("marketplace_order_id").alias("_k"))
            affected = affected.unionByName(before_log.join(ch, before_log["marketplace_order_id"].eqNullSafe(ch["_k"]),
                                                            "left_semi").select("_doc_id"))
        if before_nested is not None:
            ch = changed_nested.select(F.col("purchaseOrderId").alias("_k"))
            affected = affected.unionByName(before_nested.join(ch, before_nested["purchaseOrderId"].eqNullSafe(ch["_k"]),
                                                               "left_semi").select("_doc_id"))
        affected = affected.where(F.col("_doc_id").isNotNull()).distinct().cache()
        append_epoch(changed_log, log_dir, epoch)
        append_epoch(changed_nested, nested_dir, epoch)
        cur_log = _current(read_epochs(spark, log_dir, _LOG_VERSIONS, before=epoch + 1), affected, "marketplace_order_id",
                           "processed_at", ["loaded_at"])
        cur_nested = _current(read_epochs(spark, nested_dir, _NESTED_VERSIONS, before=epoch + 1), affected, "purchaseOrderId",
                              "created_at", ["customerOrderId", "orderDate"])
        lines = ol.all_order_lines(cur_log, cur_nested, None, None, walm_tenant, marks=True)
        outcome = docs.order_outcomes(lines).join(affected, F.col("order_id") == F.col("_doc_id"), "left_semi")
        documents = docs.order_documents(outcome).withColumn("_deleted", F.lit(False))
        gone = affected.join(documents, F.col("_doc_id") == F.col("order"), "left_anti")
        tombs = gone.select(F.col("_doc_id").alias("order"), *[
            F.lit(None).cast(documents.schema[c].dataType).alias(c) for c in docs.DOCUMENT_COLUMNS[1:]],
            F.lit(True).alias("_deleted"))
        append_epoch(documents.unionByName(tombs), doc_dir, epoch)
        affected.unpersist()
        batch.unpersist()

    writer = newest.writeStream.outputMode("update").foreachBatch(sink)
    return run(writer, checkpoint, trigger)


def _current(rows: DataFrame, affected: DataFrame, key: str, order_by: str, tie_break: list[str]) -> DataFrame:
    """Newest version of every key that belongs, or belonged, to an affected document."""
    ids = affected.select(F.col("_doc_id").alias("_d"))
    keys = rows.join(ids, F.col("_doc_id") == F.col("_d"), "left_semi").select(key).distinct()
    rows = rows.drop("_epoch", "_doc_id")
    members = rows.join(keys, rows[key].eqNullSafe(keys[key]), "left_semi")
    return latest_version(members, key, order_by, tie_break=tie_break)


def read_documents(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_epochs(spark, f"{out_dir}/documents")
    if rows is None:
        return spark.createDataFrame([], "order string")
    cols = docs.DOCUMENT_COLUMNS[1:] + ["_deleted"]
    pick = F.max_by(F.struct(*cols), "_epoch").alias("_s")
    return (rows.groupBy("order").agg(pick).select("order", "_s.*")
            .where(~F.col("_deleted")).select(*docs.DOCUMENT_COLUMNS))
