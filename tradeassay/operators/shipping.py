"""Distribute this library to the executors' Python workers."""

from __future__ import annotations

import io
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from tradeassay import storage
from tradeassay.operators.staging import application_folder

_PACKAGE = Path(__file__).resolve().parents[1]
_shipped_to: WeakSet = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, unless it was submitted as an archive."""
    if spark.sparkContext in _shipped_to or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    path = f"{application_folder(spark)}/{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
    storage.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(storage.qualify_path(spark, path))
    _shipped_to.add(spark.sparkContext)
