"""Where jobs keep checkpoints and intermediate tables.

Lineage is cut with reliable checkpoints or written tables in the shared
folder named by ``spark.checkpoint.dir``.  The folder is read from the
session; a private one is only created when the session names none, which
is the case for local runs and tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


class MissingCheckpointDir(RuntimeError):
    """Raised on a cluster whose session names no shared checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    A private folder is only created for local sessions (tests, notebooks);
    on a cluster a machine-local folder would not survive executor loss, so
    the session must name a shared one in ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        if not sc.master.startswith("local"):
            raise MissingCheckpointDir("set spark.checkpoint.dir to a shared folder for this job")
        named = tempfile.mkdtemp(prefix="tasteprint-ckpt-")
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir() or named


def large_run_conf() -> dict[str, str]:
    """Session settings suited to full-scale runs of the daily jobs.

    Adaptive execution re-plans joins from measured sizes (broadcasting the
    catalog-sized bridge when it fits, splitting hot item keys otherwise) and
    coalesces small shuffle partitions.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(256 * 1024 * 1024),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.shuffle.partitions": "4000",
    }


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    root = checkpoint_root(spark)
    return _join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")


def _join(root: str, name: str) -> str:
    if "://" in root:
        return root.rstrip("/") + "/" + name
    return os.path.join(root, name)
