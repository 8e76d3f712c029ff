"""Structured Streaming versions of the clan jobs.

Aggregates are kept by Spark's state store and written per micro-batch with
``foreachBatch`` into a folder partitioned by batch id, each attempt in its own folder
with a commit marker. A micro-batch replayed after a failure adds a second identical
attempt that readers skip, and the checkpoint records which input files were consumed,
so after any number of stops and restarts every input row counts exactly once. The
current result is the newest version of each key.
"""
