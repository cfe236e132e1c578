"""End-to-end jobs. Each takes a Spark session and the input directory, and returns its result.

A job that also writes tables takes an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory has plain SQL equivalents of jobs with exact results.
"""
