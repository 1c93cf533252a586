"""Reports on the stored mart.

Each report has a function that accepts any mart reader and a job that runs it on a data directory.
"""
