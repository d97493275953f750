"""folio: Spark-native ETL for a book catalogue.

Raw inputs (database snapshots, crawled shop pages, CSV catalogue exports)
land as dated bronze datasets and are typed, validated, deduplicated,
enriched and published as silver Parquet.  Every step is a DataFrame
transformation, so Catalyst plans and Spark executes the work; nothing is
gathered on the Spark driver.

Subpackages:

* ``functions``  – Column expressions (parsing, trimming, mapping, stamping).
* ``operators``  – table operators (casting, renaming, deduplication,
  quality rules, lookups, snapshot history, sketches).
* ``sources``    – readers for CSV, JSON, Parquet, JDBC, file listings and
  fetched HTML listing pages.
* ``sinks``      – dated bronze snapshots and silver publishing policies.
* ``plans``      – the catalogue jobs built from the pieces above.
* ``streaming``  – the same jobs run incrementally with Structured Streaming.
"""

__version__ = "0.1.0"
