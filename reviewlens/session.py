"""Where jobs put the tables they write.

Jobs that write side tables or cut lineage need a folder every executor can
reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``; the
library reads it from the session and never invents a machine-local folder
there.  Only a local-mode session without that setting falls back to a fresh
temporary folder, which is what tests and single-machine runs want.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder this session may write working tables to."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="reviewlens-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
    )


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/reviewlens/{name}-{uuid.uuid4().hex[:12]}"
