"""Structured Streaming forms of the warehouse jobs.

Streams read the topics (``sources.tables.read_topic``) or a folder of files
with the same columns, keep their offsets and state in a checkpoint folder,
and write through ``foreachBatch`` into stores that are idempotent per batch
id, so a restarted query neither loses nor repeats output.
"""
