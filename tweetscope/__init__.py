"""tweetscope: Spark jobs for tables of geotagged short messages.

The package profiles a message table, ranks countries, cities and words,
finds centroids and busy local hours, ingests raw delivered TSV lines, and
estimates where a text was written with an unsmoothed naive Bayes place
model. Everything is built from Spark DataFrame expressions so it runs the
same on a laptop and on a large cluster.

Layout:

* ``functions``  column expressions (tokens, UTF-16 length, local hour, ...)
* ``sources``    table readers, the TSV line parser and writers, stored tables
* ``operators``  DataFrame -> DataFrame analyses
* ``plans``      jobs that read a folder of tables, run analyses and write reports
* ``streaming``  Structured Streaming versions of the counting and ingest jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
