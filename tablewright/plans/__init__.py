"""Data pipelines, one package per domain.

Every package has the same layout: modules of DataFrame transformations, ``jobs`` (entry points
that take input and output paths), ``queries`` (named queries over a directory of Parquet tables)
and ``sql`` (equivalent DuckDB queries, for cross-checking).
"""
