"""Jobs: read a folder of tables, run an analysis, write its outputs.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame. Jobs whose
purpose is a file (a report, a stored table, a model) write it into a fresh
run folder under the output root (see ``tweetscope.sources.store``) and
return the result read back from what was written.
"""
