"""Structured Streaming jobs: the landing feed and the live customer summary.

Both streams use ``foreachBatch`` to append each micro-batch to a change log
partitioned by batch id.  A batch re-run after a failure overwrites its own
partition, so with the query's checkpoint a restart resumes where it stopped
and never doubles a row.  The current state is read by merging the log: a
``max`` over loads for the feed, a sum over partial order totals for the
summary.  Both merges are order-independent, so late rows are simply taken,
and neither keeps an unbounded state store.
"""
