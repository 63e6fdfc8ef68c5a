"""Predefined queries. Each takes a SparkSession and an input directory, and returns a DataFrame.

The directory contains ``subscriber_events``, ``topic_messages``, ``real_time_metrics``, ``daily_stats``,
``anomalies`` and ``region_weights``, each as ``<name>.parquet``, and is never modified. A query that runs a
job writes to ``out_dir``, by default a new directory under ``spark.checkpoint.dir``, and uses a copy there
if the job modifies an input table. Rerunning with the same ``out_dir`` resumes from the previous state.
"""
