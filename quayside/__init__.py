"""quayside: load, publish and verify tables with Spark.

A load run takes named resources (DataFrames, JSON records or user-written
Python generators), writes each as Parquet under a run folder, registers the
chosen tables in a database of their own (``agent_<run_id>``) and proves the
published copies equal their sources. Around that core sit the checks and
reports a data team runs on such loads: key checks, duplicate and conflict
finders, schema inference and drift reports, change-feed history, run-log
summaries and streaming ingestion.

Package layout:

* ``functions`` - column expressions (dates, seeded draws, text normal forms,
  row rendering, row digests, JSON checks).
* ``sources``   - table readers, generators, JSON record ingestion and the
  Python generator data source.
* ``operators`` - DataFrame-to-DataFrame jobs (checks, reports, merges).
* ``plans``     - the run lifecycle (namespace, write, register, publish) and
  the end-to-end jobs that read a folder of tables.
* ``streaming`` - Structured Streaming versions of ingestion and upserts.
"""

__version__ = "0.1.0"
