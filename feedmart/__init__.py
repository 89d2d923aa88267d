"""feedmart: Spark jobs that turn market-data and football feeds into clean tables.

The package is organised by role:

* ``functions``  column expressions (timestamp normalisation, number coercion)
* ``operators``  DataFrame -> DataFrame building blocks (flatten, rename, lookup join, dense numbering)
* ``sources``    readers for landed feed pages, lookups, stored tables and live feeds
* ``sinks``      table writers (append, overwrite, keyed upsert, create-table-as)
* ``plans``      composite dataflows (trade cleaning, summaries, loads, replication)
* ``streaming``  the same loads driven by Structured Streaming
* ``jobs``       ready-to-run entry points that read a folder of Parquet tables
* ``cli``        a command-line runner for those jobs
"""

__version__ = "0.1.0"
