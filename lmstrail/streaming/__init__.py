"""Structured Streaming jobs: dedup, submission matching, geo and counts.

Each job reads Parquet files as a stream, processes micro-batches with
``foreachBatch`` and commits results to append-only batch stores keyed by the
micro-batch id, so a restarted query (same checkpoint folder) replays a batch
without duplicating or losing rows.
"""
