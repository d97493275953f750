"""The catalogue jobs run incrementally with Structured Streaming.

Every query keeps its progress in a checkpoint folder, so a stopped query
restarted with the same checkpoint neither loses nor repeats input.  Sinks
are either Spark's file sink (exactly-once through its commit log) or
``foreachBatch`` writers whose output is keyed by batch id and overwritten on
replay.
"""
