"""Entry points for every job and analysis, callable as ``query(spark, data_dir)``.

``data_dir`` is a directory of Parquet tables or a warehouse root, and is never modified. A query
that loads or stores data writes to a new warehouse under ``spark.checkpoint.dir``, and returns the
result read back from it.

Most queries have a companion constant with a reference implementation in DuckDB SQL, written for
clarity rather than speed. The tests compare each query's output against it.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries in this package by name, for the CLI and the tests."""
    module_infos = pkgutil.iter_modules(__path__, f"{__name__}.")
    return {
        name: function
        for module in (importlib.import_module(info.name) for info in module_infos)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
