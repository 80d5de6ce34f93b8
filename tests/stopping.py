"""Fault injection helpers that simulate an application crash at a chosen write."""

import threading
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from railtally.sources.tables import Table


class SimulatedCrash(Exception):
    pass


@contextmanager
def stop_after(path_part, nth=1):
    """Crash after the ``nth`` write to a path containing ``path_part`` and fail all later writes."""
    original_option = DataFrameWriter.option
    original_save = DataFrameWriter.save
    lock, matched_paths = threading.Lock(), []

    def capture_path(writer, key, value):
        if key == "path":
            writer.target = value
        return original_option(writer, key, value)

    def save_or_crash(writer, *args, **kwargs):
        with lock:
            if len(matched_paths) < nth:
                original_save(writer, *args, **kwargs)
                if path_part in writer.target:
                    matched_paths.append(writer.target)
            if len(matched_paths) >= nth:
                raise SimulatedCrash(f"stopped after writing {matched_paths[-1]}")

    with patch.multiple(DataFrameWriter, option=capture_path, save=save_or_crash):
        yield


@contextmanager
def fail_midway(path_part):
    """Inject a mid-write task failure for tables whose path contains ``path_part``."""
    original_writer = Table._writer

    def failing_writer(table, df, snapshot, arranged=False):
        if path_part not in snapshot.path:
            return original_writer(table, df, snapshot, arranged)
        error = F.when(F.col("id") == 0, F.raise_error("failed midway"))
        failing_df = df.sparkSession.range(1).select(
            *(error.cast(f.dataType) for f in df.schema)
        )
        return original_writer(table, df.union(failing_df), snapshot, True)

    with patch.object(Table, "_writer", failing_writer):
        yield
