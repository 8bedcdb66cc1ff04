"""Structured Streaming jobs.

Each ``*_job`` function connects a stream to its sinks and returns a writer for
:mod:`reelpulse.streaming.runner` to start. Functions that take ``(spark, data_dir)`` run a job
against the recorded topics in that folder and return its stored output.
"""
