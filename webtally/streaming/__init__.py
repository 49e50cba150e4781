"""Structured Streaming jobs: landed files and topic records as streams.

The jobs reuse the batch operators inside ``foreachBatch`` or as streaming
aggregations, checkpoint their progress under ``spark.checkpoint.dir`` and
write their output so that a retried micro-batch replaces its own rows.
"""
