"""Catalogue of built-in queries: the DataFrame-returning functions in the ``queries`` modules."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

TOPICS = (
    "plans",
    "sources",
    "cleaning",
    "quality",
    "warehouse",
    "analytics",
    "streaming",
    "network",
    "matching",
    "models",
    "synthetic",
)


def get_topic_queries(topic: str) -> dict[str, Callable[..., DataFrame]]:
    """Return a topic's queries by name. Each takes a Spark session and the input data directory."""
    module = import_module(f"fundlens.{topic}.queries")
    module_functions = (
        (name, member)
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
    )
    return {
        name: function for name, function in module_functions if _is_query(function)
    }


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries from all topics, keyed by name."""
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
