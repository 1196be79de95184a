"""Runnable jobs over a folder of feeds: job(spark, data_dir, **params) -> DataFrame."""
