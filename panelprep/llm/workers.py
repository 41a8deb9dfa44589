"""Python workers that can import this package."""

from __future__ import annotations

import ctypes
import os
import shutil
import tempfile

import pyarrow as pa
from pyspark.sql import SparkSession

_sent: set[str] = set()


def share_package() -> None:
    """Send this package to the active session's executors, once for each application.

    Functions that run in Python workers import their module there, so what it
    remembers (a loaded tokenizer, words met before) lasts from task to task.
    """
    context = SparkSession.active().sparkContext
    if context.applicationId in _sent:
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = shutil.make_archive(
        os.path.join(os.path.realpath(tempfile.mkdtemp()), os.path.basename(package)), "zip",
        os.path.dirname(package), os.path.basename(package))
    context.addPyFile(archive)
    _sent.add(context.applicationId)


def release_memory() -> None:
    """Give memory that a finished batch has left free back to the system, as idle workers live on beside the next stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
