"""Session settings and shared-folder helpers used by every job."""

from __future__ import annotations

import functools
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every entry point applies.  Day boundaries are UTC everywhere; another session
# zone would move events across days.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
    # Texts can be long: Python workers get them in batches of bounded size.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on (UTC days, adaptive execution)."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)
    return spark


def entry_point(fn):
    """Mark a ``(spark, tables_dir)`` job: the session settings are applied first.

    Day boundaries depend on the session zone, so a job never relies on the caller
    having set it.
    """
    @functools.wraps(fn)
    def run(spark: SparkSession, *args, **kwargs):
        configure(spark)
        return fn(spark, *args, **kwargs)
    return run


def build_session(master: str | None = None, app_name: str = "eventmart",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs need."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


# Folders of local sessions without a setting of their own, by application.
_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local-mode session without that setting gets a fresh folder of its own; a
    cluster session without it is an error, because a machine-local folder is not visible
    to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    application = spark.sparkContext.applicationId
    if application not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[application] = tempfile.mkdtemp(prefix="eventmart-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[application])
    return _LOCAL_ROOTS[application]


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/eventmart/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Jobs that run Python on executors (file landing and copying) call this once per
    application: the package's modules are zipped on the driver and handed to
    ``SparkContext.addPyFile``, which distributes them.  A deployment that already ships
    the package with ``--py-files`` loses nothing by it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="eventmart-py-")
    archive = os.path.join(folder, "eventmart.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
