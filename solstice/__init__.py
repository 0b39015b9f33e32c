"""solstice: Spark jobs over hourly solar-radiation readings from weather stations.

Subpackages:

* ``sources``   -- reading and writing tables: stations, the line store, archives, index pages
* ``functions`` -- JVM-side column expressions for Java-compatible parsing and text output
* ``operators`` -- DataFrame-to-DataFrame steps (readings, station joins, aggregates)
* ``plans``     -- the jobs and reports composed from those steps
* ``streaming`` -- Structured Streaming forms of ingest, export and the winter maximum
* ``jobs``      -- one entry point per job taking (spark, tables_folder)
"""
