"""Make the library importable in the executors' Python workers, whether or not it is installed there."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from importlib import resources
from threading import Lock
from typing import Any

from pyspark.sql import SparkSession

from wardlake.sources.files import Folder
from wardlake.sources.scratch import scratch_path

_ARCHIVE = "wardlake-modules.zip"
_SHIPPED_APPLICATIONS: set[str] = set()
_LOCK = Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library's modules to the executors through shared storage, once per application."""
    spark_context = spark.sparkContext
    with _LOCK:
        if spark_context.applicationId in _SHIPPED_APPLICATIONS:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, source in _iter_module_sources(
                resources.files("wardlake"), "wardlake"
            ):
                archive.writestr(name, source)
        folder = Folder(spark, scratch_path(spark, "code"))
        folder.publish(_ARCHIVE, buffer.getvalue())
        spark_context.addPyFile(f"{folder.uri}/{_ARCHIVE}")
        _SHIPPED_APPLICATIONS.add(spark_context.applicationId)


def _iter_module_sources(package: Any, prefix: str) -> Iterator[tuple[str, bytes]]:
    """Recursively yield the path and source of every module in a package, which may itself be inside an archive."""
    for child in package.iterdir():
        if child.is_dir():
            yield from _iter_module_sources(child, f"{prefix}/{child.name}")
        elif child.name.endswith(".py"):
            yield f"{prefix}/{child.name}", child.read_bytes()
