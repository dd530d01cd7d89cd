"""parcelgrid: multi-marketplace order and shipment data on Spark.

The library turns a versioned, semi-structured order log into canonical order
lines, nested order documents and normalized shipment-tracking events; it then
validates, upserts, delivers and reports on them. Every operator takes and
returns DataFrames, so each step composes with the others and runs unchanged in
batch jobs and inside Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
