"""Structured Streaming jobs that keep result tables current as deliveries arrive.

Every job reads delivered reading files incrementally, merges each micro-batch
into a persistent Parquet table with an idempotent merge, and keeps its
progress (and any aggregation state) in a checkpoint folder. A stop at any
point followed by a restart with the same checkpoint resumes from the last
committed batch; a batch that is replayed is merged again with the same result,
so every row counts exactly once. Late rows are never dropped: no watermark
evicts state.
"""
