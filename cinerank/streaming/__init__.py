"""Structured Streaming jobs that keep the batch results current as input arrives.

Each job reads a folder of arriving files, keeps its running state in Spark's
state store or in batch-numbered tables, and writes every micro-batch with a
partition overwrite keyed by the batch id, so a batch replayed after a restart
replaces its own output instead of adding to it.  Together with the query
checkpoint this gives exactly-once results across stops and restarts.
"""
