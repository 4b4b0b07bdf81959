"""Readies a session for functions of this package in Python workers."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

import filmlens

#: Bytes of rows sent to a Python worker at once.  Texts can be long, and both
#: sides hold a batch several times over.
BATCH_BYTES = 8 << 20

_shipped: set[str] = set()


def prepare_session(spark: SparkSession) -> None:
    """Bound the batches sent to Python workers by their bytes, and send the
    package to the executors as a zip, once per application, so that its
    functions run there wherever the driver imported it from."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    top = Path(filmlens.__file__).parent
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='filmlens-ship-')}/{top.name}", "zip", top.parent, top.name)
    context.addPyFile(archive)
    _shipped.add(context.applicationId)
