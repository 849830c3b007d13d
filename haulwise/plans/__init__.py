"""Runnable jobs: each binds operators to the tables in a data folder."""
