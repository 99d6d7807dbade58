"""Structured Streaming jobs over the message tables.

Every job reads a table as a file stream, keeps its progress and operator
state in a checkpoint folder, and writes through a sink that is safe to
replay: Spark's file sink (which logs committed files) or a ``foreachBatch``
writer that commits one numbered version per micro-batch and skips a batch
already committed. Rerunning a job with the same checkpoint after a stop
resumes where it left off, with no row lost or counted twice.
"""
