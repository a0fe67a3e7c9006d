"""Folder operations for any Hadoop-compatible file system, and scratch space on the cluster's shared storage."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """Wrapper around a path and its Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._fs.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _child(self, name: str):
        return self._location.suffix(f"/{name}")

    def create(self) -> "Folder":
        """Create the folder if its path does not exist."""
        if not self._fs.exists(self._location):
            self._fs.mkdirs(self._location)
        return self

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder."""
        return self._fs.isFile(self._location)

    def has(self, name: str) -> bool:
        """Return whether ``name`` exists in the folder."""
        return self._fs.exists(self._child(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to the folder."""
        statuses = self._fs.globStatus(
            self.spark._jvm.org.apache.hadoop.fs.Path(
                f"{escape_glob(self.path)}/{pattern}"
            )
        )
        return sorted(
            status.getPath().toString().removeprefix(f"{self.path}/")
            for status in statuses or ()
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file if it does not exist."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file if it does not exist."""
        if self.has(name):
            return
        staging_name = f"_draft-{uuid.uuid4().hex}"
        self._create(staging_name, content, overwrite=False)
        self.move(staging_name, name)

    def replace_text(self, name: str, text: str) -> None:
        """Overwrite a small text file. The write is not atomic, so a crash may leave the file empty."""
        self._create(name, text.encode(), overwrite=True)

    def _create(self, name: str, content: bytes, overwrite: bool) -> None:
        stream = self._fs.create(self._child(name), overwrite)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, name: str, target: str) -> None:
        """Rename an entry in the folder. Raise ``OSError`` if the target exists or the rename fails."""
        if self.has(target) or not self._fs.rename(
            self._child(name), self._child(target)
        ):
            raise OSError(f"cannot move {self / name} to {self / target}")

    def publish(self, name: str, write_fn: Callable[[str], None]) -> "OwnFolder | None":
        """Atomically publish a subfolder, or do nothing if it already exists.

        ``write_fn`` writes to a hidden staging folder, which is then committed with a single rename. Readers never
        see a partial write, and retries with the same name are idempotent.
        """
        if self.has(name):
            return None
        staging_name = f"_drafts/{uuid.uuid4().hex}"
        write_fn(self / staging_name)
        self.move(staging_name, name)
        return OwnFolder(self.spark, self / name)


class OwnFolder(Folder):
    """A folder created by the current run. The library never deletes any other folders."""

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._fs.deleteOnExit(self._location)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {_SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="moodtide-")
        OwnFolder(spark, root).remove_on_exit()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession) -> OwnFolder:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = OwnFolder(spark, f"{shared_root(spark)}/moodtide-{uuid.uuid4().hex}")
    folder.create()
    folder.remove_on_exit()
    return folder


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a scratch folder for large intermediate data and delete it when the block exits."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        folder.remove()
