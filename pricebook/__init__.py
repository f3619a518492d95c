"""pricebook: consolidate dated retail price snapshots with Spark.

Stores publish dated price lists as files dropped into folders.  The library
turns raw price rows into cleaned, dated observations, keeps the last known
price of every store and product, merges later batches into that table, and
answers price queries over it.  Every job is a Spark DataFrame plan.

Where to start:

* :func:`pricebook.operators.ingest.ingest` - raw rows and a file listing of
  one drop folder to cleaned, dated observations;
* :func:`pricebook.operators.consolidate.latest_price` and
  :func:`~pricebook.operators.consolidate.incremental_upsert` - current
  prices, and merging a batch into them;
* :func:`pricebook.plans.loads.full_load` and
  :func:`~pricebook.plans.loads.incremental_load` - the loads, writing
  versioned tables and exports;
* :func:`pricebook.streaming.incremental.start_incremental_stream` - the
  incremental load as a restartable stream;
* :mod:`pricebook.plans` - every job of ``(spark, data_dir)``;
  ``python -m pricebook`` runs them from the command line.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
