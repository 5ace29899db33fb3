"""Structured Streaming jobs that monitor a directory for new Parquet files.

Each job checkpoints to its output directory and returns the started ``StreamingQuery``. By default it stops after
processing the available files, and the next run picks up only new ones; with a ``trigger_interval`` it keeps
running. No job uses a watermark, because late-arriving trips must never be dropped.
"""
