"""Spark jobs that ingest, validate, profile and reconcile campus-dining sales feeds.

The package is organised by what each layer does:

* ``functions``  column expressions: money, dates, file names, venue keys, shares.
* ``sources``    readers for landed feed tables and for raw CSV, JSON and report files.
* ``sinks``      table writes: append, overwrite, day-level replace and key upserts.
* ``operators``  generic DataFrame operators (profiles, master checks, ranking,
                 deduplication, connected components, quantiles).
* ``plans``      the named jobs, one function per job taking ``(spark, data_dir)``.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
