"""uptake: product-adoption analytics as Spark DataFrame jobs.

Attribution of tool use to migrations, activity and fact tables, daily
market-penetration snapshots and their trends, monthly run-time rollups, and
the catalogs and registries that support them.

Layers:

* ``uptake.sources``   -- table loading with explicit schemas, windowed scans, sinks.
* ``uptake.functions`` -- Column expressions (calendar buckets, key normalisation).
* ``uptake.operators`` -- reusable DataFrame operators (membership, flags, windows).
* ``uptake.plans``     -- the reports and jobs built from them.
* ``uptake.streaming`` -- Structured Streaming versions of the log jobs.
* ``uptake.entrypoints`` -- one ``(spark, source_dir)`` function per report.
"""

__version__ = "0.1.0"
