"""Incremental jobs on Structured Streaming.

Sources are folders that receive new Parquet files; each job keeps its
progress in a checkpoint folder, so a stopped job resumes where it stopped.
Sinks are exactly-once: appends go through Spark's file sink (which commits
files per micro-batch), and tables with one row per key hold one Parquet
partition per micro-batch, replaced when the micro-batch is re-run and reduced
to the wanted rows on read.
"""
