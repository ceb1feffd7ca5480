"""Catalog of each domain's named queries and the reference SQL used to validate them."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

DOMAINS = ("destinations", "dating", "stores", "posts", "rentals", "pricing", "music")

Query = Callable[[SparkSession, str], DataFrame]


def get_queries(*domains: str) -> dict[str, Query]:
    """Return the queries for the given domains (default: all). Each takes a session and a Parquet table directory."""
    queries = {}
    for domain in domains or DOMAINS:
        module = importlib.import_module(f"tablewright.plans.{domain}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def get_reference_sql(*domains: str) -> dict[str, str]:
    """Return the equivalent DuckDB SQL for each query that can be expressed in SQL."""
    sql_by_query = {}
    for domain in domains or DOMAINS:
        module = importlib.import_module(f"tablewright.plans.{domain}.sql")
        sql_by_query |= {
            name: getattr(module, name.upper())
            for name in get_queries(domain)
            if hasattr(module, name.upper())
        }
    return sql_by_query
