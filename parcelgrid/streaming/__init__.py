"""Structured Streaming jobs.

Every job keeps its per-key state in the checkpointed state store, and writes
each micro-batch's changes with ``foreachBatch`` to an append-only output table,
tagged with the micro-batch id (``_epoch``). Readers reconstruct the current
state as "latest row per key". A replayed micro-batch recomputes from state
committed before it and appends identical rows, so restarts neither lose nor
double-count input, and no output file is ever rewritten or removed.
"""
