"""Shared DuckDB SQL fragments for the check queries that test the plans.

Each plan module keeps, beside its code, a SQL statement stating what the plan
returns over whole tables registered as views under their names. These
fragments spell out the shared rules once: the newest version per order, JSON
leaves by exact path, the ISO instant grammar and the text helpers.
"""

from __future__ import annotations


def js(column: str, path: str) -> str:
    """Text leaf of a JSON column by exact path; NULL for invalid JSON or a missing path."""
    return f"(CASE WHEN json_valid({column}) THEN json_extract_string({column}, '{path}') END)"


def el(element: str, path: str) -> str:
    """Text leaf of one JSON array element."""
    return f"json_extract_string({element}, '{path}')"


def items_of(column: str) -> str:
    """The elements of a JSON array column as a list of JSON values (NULL unless an array)."""
    return (f"(CASE WHEN json_valid({column}) AND json_type({column}) = 'ARRAY' "
            f"THEN from_json({column}, '[\"json\"]') END)")


def ws_trim(expr: str) -> str:
    """Strip Unicode white space at both ends."""
    ws = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
    return f"regexp_replace({expr}, '^{ws}+|{ws}+$', '', 'g')"


def blank(expr: str) -> str:
    """NULL or nothing left after trimming."""
    return f"({expr} IS NULL OR {ws_trim(expr)} = '')"


def integer_or_null(expr: str) -> str:
    """The whole number a text holds, else NULL."""
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END)"


def bad_integer(expr: str) -> str:
    """Present but not a whole number."""
    return f"({expr} IS NOT NULL AND {integer_or_null(expr)} IS NULL)"


ISO_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?"


def parse_instant(expr: str) -> str:
    """ISO text → instant (no offset means UTC), else NULL."""
    return (f"(CASE WHEN regexp_full_match({expr}, '{ISO_RE}') THEN TRY_CAST("
            f"CASE WHEN regexp_matches({expr}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {expr} ELSE {expr} || 'Z' END"
            f" AS TIMESTAMPTZ) END)")


def bad_instant(expr: str) -> str:
    """Present but not an ISO instant."""
    return f"({expr} IS NOT NULL AND {parse_instant(expr)} IS NULL)"


def location(city: str, region: str) -> str:
    """'city, region'; the city alone; NULL without a city."""
    return f"(CASE WHEN {city} IS NOT NULL THEN CASE WHEN {region} IS NOT NULL THEN {city} || ', ' || {region} ELSE {city} END END)"


def iso_utc(ts: str) -> str:
    """UTC ISO text with six fraction digits only when they are not all zero."""
    return (f"(strftime(timezone('UTC', {ts}), '%Y-%m-%dT%H:%M:%S') || "
            f"CASE WHEN epoch_us({ts}) % 1000000 = 0 THEN '' ELSE strftime(timezone('UTC', {ts}), '.%f') END || '+00:00')")


def iso_local(ts: str, zone: str = "America/Santiago") -> str:
    """Local ISO text with the zone's offset, fraction dropped."""
    off = f"date_diff('second', timezone('UTC', {ts}), timezone('{zone}', {ts}))"
    return (f"(strftime(timezone('{zone}', {ts}), '%Y-%m-%dT%H:%M:%S') || "
            f"CASE WHEN {off} < 0 THEN '-' ELSE '+' END || "
            f"lpad(CAST(abs({off}) // 3600 AS VARCHAR), 2, '0') || ':' || "
            f"lpad(CAST((abs({off}) % 3600) // 60 AS VARCHAR), 2, '0'))")


LOG_COLUMNS_DESC = ("processed_at DESC NULLS LAST, loaded_at DESC NULLS LAST, order_id DESC NULLS LAST, "
                    "marketplace DESC NULLS LAST, company_id DESC NULLS LAST, order_status DESC NULLS LAST, "
                    "order_created_at DESC NULLS LAST, enrichment_status DESC NULLS LAST, items DESC NULLS LAST, "
                    "shipping_info DESC NULLS LAST, buyer_info DESC NULLS LAST, custom_fields DESC NULLS LAST")

# Newest version per marketplace_order_id (NULL ids form one group), whole history.
LATEST_CTE = f"""latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY marketplace_order_id ORDER BY {LOG_COLUMNS_DESC}) AS rn
    FROM orders_enriched) WHERE rn = 1)"""

# Newest version per purchaseOrderId of the nested log.
LATEST_NESTED_CTE = """latest_nested AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY purchaseOrderId ORDER BY created_at DESC NULLS LAST,
           customerOrderId DESC NULLS LAST, orderDate DESC NULLS LAST) AS rn
    FROM raw_orders) WHERE rn = 1)"""
