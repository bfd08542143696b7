"""hirelake: batch loading and workforce reporting on Apache Spark.

The package loads hire records from source extracts (database tables, Parquet
or landed CSV files) into a warehouse fact table in numbered load batches,
upserts the department and job dimensions by key, and publishes hiring
reports: hires per department, job and calendar quarter, and departments that
hired more than the (half-to-even rounded) mean.

Layout:

* ``hirelake.functions``  - column expressions: key parsing, hire-time parsing,
  sentinels, schema helpers.
* ``hirelake.sources``    - reading Parquet extracts, landed CSV lines, JDBC
  tables and the catalog-backed warehouse.
* ``hirelake.operators``  - DataFrame -> DataFrame building blocks: cleaning,
  dimension joins, batch numbering, upsert planning.
* ``hirelake.plans``      - the reports, audits and load jobs built from them.
* ``hirelake.streaming``  - Structured Streaming ingest of landed hire files.
"""

__version__ = "0.1.0"
