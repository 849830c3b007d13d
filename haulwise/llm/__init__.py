"""Preparation of training text: deduplication, filtering, scoring, packing and archives.

Each module holds one operator: a function from DataFrames and parameters to DataFrames, and
the job that applies it to a data folder. ``words`` and ``store`` hold what they share.
"""
