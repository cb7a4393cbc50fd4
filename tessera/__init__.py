"""tessera: analytics jobs for case filings, post streams and a music catalog, written on Spark.

The package is a set of ``DataFrame -> DataFrame`` and ``Column -> Column`` functions that compose with
``DataFrame.transform``. The caller owns the ``SparkSession``; inputs, parameters and output locations are
arguments, and nothing reads the clock.

Layout:

* ``tessera.sources``   - declared schemas, readers and writers (Parquet, CSV, JSON, partitioned stores)
* ``tessera.functions`` - column expressions (text cleaning, date parts, rounding, labels)
* ``tessera.operators`` - generic relational building blocks (keep-first, positions, ranks, quantiles, bins)
* ``tessera.plans``     - the domain jobs: visa reports, employee ETL, snapshots, catalog, features, models
* ``tessera.streaming`` - Structured Streaming versions of the post jobs
"""

__version__ = "0.1.0"
