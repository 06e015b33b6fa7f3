"""Discovery of the predefined queries."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

TOPICS = (
    "loads",
    "energy",
    "emissions",
    "targets",
    "anomalies",
    "quality",
    "questions",
    "reports",
    "streams",
    "models",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    modules = (importlib.import_module(f"{__package__}.{topic}") for topic in TOPICS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
