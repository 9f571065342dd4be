"""fraglens: Spark jobs over round-based esports match data.

The library reads lookups, a scraped series catalogue, nested series and match
documents and the lines of per-series CSV files, and turns them into typed
tables, kill facts, rosters, duel statistics and ratings.  Every job is a plain
function from DataFrames to a DataFrame built from native Spark expressions, so
Catalyst plans, prunes and pushes down the whole pipeline.

Modules:

* ``fraglens.schemas``       declared input schemas
* ``fraglens.sources``       table loading, CSV landing area, feed parsing, sinks
* ``fraglens.functions``     column helpers: names, lenient casts, path parts
* ``fraglens.operators``     reusable table operators: null-safe joins, first and
                             latest per key, win shares, ranking, graph iterations
* ``fraglens.plans``         the analyses, one function per result table
* ``fraglens.streaming``     incremental versions of the landing and feed jobs
* ``fraglens.jobs``          each analysis as ``job(spark, tables_dir)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
