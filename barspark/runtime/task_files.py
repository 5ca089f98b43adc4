"""File system access from Python tasks, for file formats that Spark has no writer for."""

from dataclasses import dataclass, field

from pyarrow import fs
from pyspark.sql import SparkSession

from barspark.runtime import files

# Matches the Hadoop config keys for storage endpoints and credentials.
_STORAGE_SETTINGS = r"^(fs|dfs|hadoop\.security)\."


@dataclass(frozen=True)
class TaskFolder:
    """A serializable folder reference, resolved on the driver for use in tasks."""

    storage: str
    path: str
    settings: dict[str, str] = field(repr=False)

    def open(self) -> fs.FileSystem:
        """Return a file system rooted at the folder, using the Hadoop client for remote storage."""
        if self.storage.startswith("file:"):
            return fs.SubTreeFileSystem(self.path, fs.LocalFileSystem())
        settings = {**self.settings, "fs.defaultFS": self.storage}
        client = fs.HadoopFileSystem("default", 0, extra_conf=settings)
        return fs.SubTreeFileSystem(self.path, client)


def resolve_task_folder(spark: SparkSession, folder: str) -> TaskFolder:
    """Build a ``TaskFolder`` with the same endpoints and credentials that Spark's writers use."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return TaskFolder(
        storage=file_system.getUri().toString(),
        path=file_system.makeQualified(hadoop_path).toUri().getPath(),
        settings=dict(hadoop_conf.getValByRegex(_STORAGE_SETTINGS)),
    )
