"""Batch pipelines from the raw export to the data mart.

Each module contains functions that operate on DataFrames or marts, and *jobs* that run them on a data
directory. A job takes ``(spark, data_dir)``. Jobs that write output also take a ``location``; if it is
omitted, they do a dry run in scratch space.
"""
