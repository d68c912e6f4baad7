"""Session settings and the shared scratch location.

Jobs that write intermediate tables put them below the folder the cluster
names in ``spark.checkpoint.dir``: it is shared by all executors, so a lost
executor never takes written data with it.
"""

from __future__ import annotations

import pathlib
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

MARKET_TZ = "Australia/Brisbane"

# Settings the operators rely on.  Time zone conversions are written so that
# results do not depend on the session zone, but UTC keeps displayed values
# equal to the stored instants.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``.
    Only a local-mode session without either gets a fresh folder of its own
    (every thread of a local session shares the machine); on a cluster the
    setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by "
                "the driver and all executors"
            )
        root = tempfile.mkdtemp(prefix="spotgrid-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/spotgrid/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below the checkpoint root."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``spotgrid`` importable in the Python workers of this application.

    Stages that run Python on executors (report decoding, the forest, the
    forecast fit) need the package there.  It is zipped once per application
    on the driver and added with ``addPyFile``, which serves it to every
    executor, as ``spark-submit --py-files`` would.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = pathlib.Path(__file__).resolve().parent
    target = pathlib.Path(tempfile.mkdtemp(prefix="spotgrid-pyfiles-")) / "spotgrid.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in sorted(package.rglob("*.py")):
            zf.write(path, path.relative_to(package.parent).as_posix())
    sc.addPyFile(str(target))
    _SHIPPED.add(sc.applicationId)
