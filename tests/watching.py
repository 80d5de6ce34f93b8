"""Test helpers for capturing the physical plans and file scans of DataFrame writes."""

from collections import namedtuple
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

Scan = namedtuple("Scan", "path columns")


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans():
    """Yield a list that collects the physical plan of each DataFrame written in this context."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", capture_plan):
        yield plans


@contextmanager
def written_scans():
    """Yield a list that collects each written DataFrame's file scans, excluding those of cached inputs."""
    scans = []
    original_init = DataFrameWriter.__init__

    def capture_scans(writer, df):
        leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.getClass().getSimpleName() == "FileSourceScanExec":
                path = leaf.relation().location().rootPaths().head().toString()
                scans.append(Scan(path, list(leaf.requiredSchema().fieldNames())))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", capture_scans):
        yield scans
