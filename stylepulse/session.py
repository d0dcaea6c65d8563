"""Session helpers: a configured local session and the job's shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_LOCAL_WORK: dict[int, str] = {}

# Layout version of stored tables, changelogs and stream checkpoints under the work folder.
# A change to their schemas bumps it, so a new layout never resumes from old state.
STATE_VERSION = 4


def build_session(master: str = "local[*]", app_name: str = "stylepulse", shuffle_partitions: int = 8) -> SparkSession:
    """A session with adaptive execution on and the web UI off, for local runs and tests.

    On a cluster, use the cluster's session; the operators need no special settings.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stored tables, stream checkpoints and lineage cuts go there, so they
    survive a lost executor.  A local session without the setting gets a
    private folder; a cluster session without it is an error, because a
    machine-local folder would not be visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = id(sc)
    if key not in _LOCAL_WORK:
        _LOCAL_WORK[key] = tempfile.mkdtemp(prefix="stylepulse-")
        sc.setCheckpointDir(_LOCAL_WORK[key])
    return _LOCAL_WORK[key]


def job_root(spark: SparkSession, inputs_dir: str, job: str = "stylepulse") -> str:
    """Work folder of the jobs run over one input folder: ``<shared>/<job>/v<N>/<folder name>-<hash>``.

    Runs over different input folders never share tables or stream checkpoints,
    and neither do different layout versions.
    """
    norm = os.path.normpath(inputs_dir.rstrip("/"))
    digest = hashlib.sha1(norm.encode()).hexdigest()[:10]
    return f"{shared_work_dir(spark)}/{job}/v{STATE_VERSION}/{os.path.basename(norm)}-{digest}"
