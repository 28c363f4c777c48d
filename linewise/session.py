"""Session helpers: the shared working folder and fresh output folders.

Jobs that write intermediate or final files put them below the folder named
by ``spark.checkpoint.dir``; on a cluster that setting must point at shared
storage that every executor can reach.  Only a local session (tests, a
laptop) may fall back to a temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job files, read from the session.

    ``spark.checkpoint.dir`` (or a directory set with ``setCheckpointDir``)
    wins.  A local-mode session without one gets a temporary folder, set as
    its checkpoint directory so that ``DataFrame.checkpoint`` works too.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "reachable by every executor"
        )
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        path = tempfile.mkdtemp(prefix="linewise-")
        sc.setCheckpointDir(path)
        _LOCAL_FALLBACK[key] = sc.getCheckpointDir().rstrip("/")
    return _LOCAL_FALLBACK[key]


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder below the shared root, one per call."""
    return f"{shared_root(spark)}/linewise/{label}-{uuid.uuid4().hex[:12]}"
