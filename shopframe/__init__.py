"""shopframe: retail analytics on Apache Spark.

The library covers three kinds of retail data work, each as plain DataFrame
jobs that Catalyst can optimise and that scale out with the data:

* product listings scraped from web shops: profiling, price cleaning,
  de-duplication, derived features, distributions (``plans.listings``);
* a flat sales export: typed import, filters, grouped totals, top-k
  rankings, monthly totals and data-quality counts (``plans.sales``);
* a four-table order database: lookups, aggregates, joins, constraint
  audits and all-or-nothing batches of inserts and stock changes
  (``plans.orders``, ``plans.constraints``, ``plans.changes``).

Layout:

``sources``    table schemas, readers and writers (Parquet, CSV, catalog).
``functions``  column expressions: text-to-number, text-to-date, missing tests.
``operators``  DataFrame-to-DataFrame building blocks (cleaning, profiling,
               exact quantiles, top-k, outer joins, constraint checks, batch gates).
``plans``      jobs of ``(spark, data_dir)`` that read the store tables and
               return one result DataFrame each.
``streaming``  Structured Streaming jobs over the sales export.
``jobs``       every job by name; ``python -m shopframe JOB DATA_DIR`` runs one.
"""

__version__ = "0.1.0"
