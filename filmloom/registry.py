"""Query registry that discovers public DataFrame-returning functions in the ``queries`` modules."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction, signature

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "loads",
    "models",
    "quality",
    "history",
    "plans",
    "streaming",
    "matching",
    "reports",
    "learning",
)


def get_all_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a SparkSession and an archive directory."""
    modules = [import_module(f"filmloom.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and signature(function).return_annotation is DataFrame
    }
