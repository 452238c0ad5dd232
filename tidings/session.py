"""Where jobs keep their intermediate and output data.

Jobs that write layers or cut lineage use the shared folder named by the
session's checkpoint directory (``spark.checkpoint.dir``), which on a
cluster must be storage every executor can reach. Each run writes under a
new sub-folder of its own, so runs never overwrite each other.

Only a local-mode session (one machine, whose disk every executor shares)
without that setting gets a fresh temporary folder; a cluster session
without it is refused.
"""

from __future__ import annotations

import sys
import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    In local mode an unset directory is replaced by a new temporary folder;
    on a cluster an unset directory raises.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("configure spark.checkpoint.dir (a folder shared by all executors)")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidings-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def ship_by_value(*objects) -> None:
    """Send the code behind ``objects`` (and this package) to Python workers by value.

    Functions run in Python workers (transports, model factories) are then
    serialized with their code instead of by module name, so executors do
    not need this package or the caller's module installed.
    """
    names = {__name__.split(".")[0]}
    for obj in objects:
        module = getattr(obj, "__module__", None) or type(obj).__module__
        if module and module not in ("__main__", "builtins"):
            names.add(module)
    for name in names:
        module = sys.modules.get(name)
        if module is not None:
            try:
                cloudpickle.register_pickle_by_value(module)
            except ValueError:
                pass
