"""Registry of built-in queries, keyed by name.

A query is a public function ``(spark, data_dir) -> DataFrame`` in a package's ``queries`` module.
Queries that wrap a job write its tables to a temporary warehouse and return the stored result.
"""

from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "transfers",
    "plans",
    "chain",
    "oracles",
    "pools",
    "compliance",
    "network",
    "risk",
    "quality",
    "streaming",
)

Query = Callable[[SparkSession, str], DataFrame]


def get_package_queries(package: str) -> dict[str, Query]:
    """Return a package's queries in definition order."""
    module = import_module(f"ledgerflow.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if not name.startswith("_")
        and getattr(member, "__module__", None) == module.__name__
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all packages, keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
