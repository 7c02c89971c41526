"""The pipelines as Structured Streaming queries.

Every query keeps its progress in a checkpoint folder, so a stop and restart
continues where it left off; sinks are either Spark's exactly-once file sink
or ``foreachBatch`` writers of partitions keyed by the micro-batch id,
so a replayed micro-batch replaces its own output instead of adding to it.
"""
