"""changemart: change-data-capture events to an analytics-ready star schema, on Spark.

The package decodes raw change records, keeps a staged change log, rebuilds the
current state of each source table, maintains versioned dimensions and facts
incrementally, checks data quality and answers the sales dashboard's queries.

Layout:

* ``functions``  -- column expressions (JSON images, keys, calendar, money).
* ``sources``    -- table readers, the versioned table store and sinks.
* ``operators``  -- DataFrame-in, DataFrame-out building blocks.
* ``plans``      -- runnable jobs and reports over a folder of tables.
* ``streaming``  -- Structured Streaming ingest and monitors.
"""

__version__ = "0.1.0"
