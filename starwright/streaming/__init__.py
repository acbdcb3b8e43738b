"""Structured Streaming variants of the extract, the fact load, the report and the dimensions.

Every query keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off.  Sinks that are not plain appends are written per
micro-batch with ``foreachBatch`` into locations named by the batch id, which
makes a replayed batch replace its own output instead of adding to it.
"""
