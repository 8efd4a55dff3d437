"""Incremental versions of the jobs as Structured Streaming queries.

Every query keeps its progress in a checkpoint folder, so a stop and a
restart neither lose nor repeat input. Sinks are written per micro-batch
into ``batch_id=<n>`` folders with overwrite, so a batch replayed after a
failure replaces its own output instead of adding it twice.
"""
