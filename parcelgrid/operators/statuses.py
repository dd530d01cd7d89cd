"""Status normalization against the rule table, and checks of the rule table itself.

Rules are a small dimension: the winning rule per (marketplace, raw status) is
the smallest ``rule_id``; marketplace rules are tried first, then general rules
(``marketplace`` NULL), then the default ``pending``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from parcelgrid.functions.recode import CANONICAL_STATUSES
from parcelgrid.functions.text import trim_ws

DEFAULT_STATUS = "pending"


def winning_rules(rules: DataFrame) -> DataFrame:
    """One rule per (marketplace, raw_status): the one with the smallest rule_id."""
    return (rules.groupBy("marketplace", "raw_status")
            .agg(F.min_by("status", "rule_id").alias("status")))


def normalize_status(df: DataFrame, rules: DataFrame, raw: str = "event_status",
                     marketplace: str = "marketplace") -> DataFrame:
    """Add ``status`` and ``match_level`` ('marketplace', 'general' or 'default')."""
    win = winning_rules(rules)
    by_market = win.where(F.col("marketplace").isNotNull()).select(
        F.col("marketplace").alias("_rm"), F.col("raw_status").alias("_rr"), F.col("status").alias("_ms"))
    general = win.where(F.col("marketplace").isNull()).select(
        F.col("raw_status").alias("_gr"), F.col("status").alias("_gs"))
    keyed = df.withColumn("_lookup", F.lower(trim_ws(F.col(raw))))
    joined = (keyed.join(by_market, (F.col(marketplace) == F.col("_rm")) & (F.col("_lookup") == F.col("_rr")), "left")
              .join(general, F.col("_lookup") == F.col("_gr"), "left"))
    return (joined
            .withColumn("match_level", F.when(F.col("_ms").isNotNull(), F.lit("marketplace"))
                        .when(F.col("_gs").isNotNull(), F.lit("general")).otherwise(F.lit("default")))
            .withColumn("status", F.coalesce("_ms", "_gs", F.lit(DEFAULT_STATUS)))
            .drop("_lookup", "_rm", "_rr", "_ms", "_gr", "_gs"))


def normalized_statuses(tracking_rows: DataFrame, rules: DataFrame) -> DataFrame:
    out = normalize_status(tracking_rows, rules)
    return out.select("marketplace_order_id", "marketplace", F.col("event_status").alias("raw_status"),
                      "status", "match_level")


def unmapped_statuses(normalized: DataFrame) -> DataFrame:
    """Raw statuses that matched no rule, per marketplace, with their row count."""
    return (normalized.where(F.col("match_level") == "default")
            .groupBy("marketplace", "raw_status").agg(F.count(F.lit(1)).alias("rows")))


def status_vocabulary(rules: DataFrame) -> DataFrame:
    """Per marketplace ('general' for NULL): sorted raw statuses and the statuses they reach."""
    win = winning_rules(rules)
    return (win.groupBy(F.coalesce("marketplace", F.lit("general")).alias("marketplace"))
            .agg(F.array_sort(F.collect_set("raw_status")).alias("raw_statuses"),
                 F.array_sort(F.collect_set("status")).alias("statuses")))


def status_rule_check(rules: DataFrame) -> DataFrame:
    """Rules whose status is not one of the nine canonical statuses."""
    return rules.where(~F.col("status").isin(CANONICAL_STATUSES)).select("rule_id", "marketplace", "raw_status", "status")
