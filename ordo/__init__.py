"""ordo: ordered-event and retail-sales analytics on Spark DataFrames.

The package is a set of plain functions that take and return DataFrames or
Columns. Everything stays lazy and runs inside Spark's optimizer:

* ``ordo.functions``  - column expressions (delimited model codes, day keys).
* ``ordo.operators``  - reusable operators: ordered numbering and fill that
  scale past one task, frame sums, top-N, period totals, validity joins,
  bundle splitting and ML feature preparation.
* ``ordo.sources``    - CSV, Parquet and catalog input, versioned snapshots,
  search-document export.
* ``ordo.streaming``  - message-stream ingestion, decoding, de-duplication,
  upserts and running roll-ups on Structured Streaming.
* ``ordo.plans``      - the end-to-end jobs, each a function of
  ``(spark, base_dir)`` over the Parquet tables found in ``base_dir``.
"""

__version__ = "0.1.0"
