"""Where jobs keep checkpoints, stream state and written tables.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a fresh temporary
folder, so tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and the session runs in local mode, a new temporary
    folder is created and set; on a cluster a missing setting is an error,
    because a machine-local folder would not survive a lost executor.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    context = spark.sparkContext
    current = context.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if context.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="ridewise-")
        context.setCheckpointDir(folder)
        return folder
    raise ValueError(
        f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach"
    )


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder path under the shared folder for one run."""
    return "/".join([shared_dir(spark), "ridewise", *parts, uuid.uuid4().hex])


def hadoop_files(spark: SparkSession, path: str):
    """The file system of ``path``, and the path as it takes it."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop


class OwnFolders:
    """Folders that this session wrote, of which only the latest few are kept.

    Folders of earlier sessions are never touched.
    """

    def __init__(self, keep: int):
        self.keep = keep
        self.written: dict[tuple[str, str], list[str]] = {}

    def add(self, spark: SparkSession, name: str, path: str) -> None:
        """Remember a new folder of ``name`` and remove those that it makes superfluous."""
        own = self.written.setdefault((spark.sparkContext.applicationId, name), [])
        own.append(path)
        while len(own) > self.keep:
            files, oldest = hadoop_files(spark, own.pop(0))
            files.delete(oldest, True)
