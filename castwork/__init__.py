"""castwork: Spark jobs that turn landed listing-API snapshots into analytics tables.

The package flattens paged JSON listing responses into timestamped snapshot
rows, reads and writes quoted tab-separated text without losing data, loads
run files into a staging table exactly once, reconciles snapshot broadcasters
against an insert-only user dimension, fills the dimension from landed lookup
responses, and applies per-key token-bucket rate limits to request logs, in
batch and as Structured Streaming jobs.

Sub-packages:

- ``functions``: column expressions (JSON decoding, TSV tokenising, formatting).
- ``sources``: table, TSV and landing-directory readers and writers.
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``plans``: end-to-end jobs over a folder of tables.
- ``streaming``: incremental versions of the jobs.
"""

__version__ = "0.1.0"
