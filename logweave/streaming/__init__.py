"""Structured Streaming jobs over line streams: running, per-batch, windowed and top-n counts.

Every query is written as ``readStream`` -> DataFrame transformations -> ``writeStream`` with a
checkpoint location, so a restart resumes from the recorded offsets and state and counts
nothing twice.  Results are stored by ``foreachBatch`` into one folder per batch id (rewriting
a folder on replay), which keeps the sink idempotent.
"""
