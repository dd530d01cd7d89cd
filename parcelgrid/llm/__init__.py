"""Training-data operators: language identification, quality rules, near-duplicate joins,
source mixing, packing, licence scans, page extraction, WARC archives and token files.

Nothing outside this subpackage imports it.
"""
