"""Structured Streaming jobs.

``start_*`` functions take the job's paths and return the running query. Functions that take
``(spark, sf_dir)`` run the job to completion on a table in ``sf_dir`` and return its output.
"""
