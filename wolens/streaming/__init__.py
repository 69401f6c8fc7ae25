"""Structured Streaming jobs over arriving work-order rows and landed export lines.

Sources are file streams with checkpointed offsets. Order-free aggregates use Spark's state
store (``groupBy`` on a stream, optionally under a watermark); jobs whose answer depends on
which row arrived first run per micro-batch through ``foreachBatch`` and record their output
in a :class:`~wolens.streaming.ledger.BatchLedger`, which makes a replayed batch a no-op, so a
restart from the checkpoint neither loses nor repeats rows.
"""
