"""Batch queries, each a pure function from input DataFrames to a lazy result.

Reference SQL (DuckDB dialect, over views named after the tables) sits beside each query as a
``*_SQL`` constant; the tests compare the Spark result with it. Parameters in the SQL use the
defaults the ``recoflow.jobs`` entry points use: the run day is the latest LAST_UPDATE present.
"""
