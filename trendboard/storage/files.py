"""Small-file operations via the Hadoop FileSystem API, so that paths resolve as they do in Spark."""

import json
import math
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession

_FILE_SAMPLE_SIZE = 256


class Location:
    """A file or directory on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(self.path)
        self._shared_files = fs = self._path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        # Bypass Hadoop's local checksums, which would make a file unreadable after an external edit.
        has_checksums = is_instance_of(
            spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"
        )
        self._files = fs.getRawFileSystem() if has_checksums else fs

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def split(self) -> tuple["Location", str]:
        """Return the parent directory and base name."""
        path = self._files.makeQualified(self._path)
        return Location(self._spark, f"{path.getParent().toString()}/."), path.getName()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the total size of this file or directory tree in bytes."""
        return self._files.getContentSummary(self._path).getLength()

    def count(self, pattern: str) -> int:
        """Count the directory entries that match the glob pattern."""
        return len(self._matching(pattern))

    def last(self, pattern: str) -> "Location | None":
        """Return the last directory entry in sort order that matches the glob pattern, or ``None``."""
        entries = self._matching(pattern)
        return self / entries[len(entries) - 1].getPath().getName() if entries else None

    def new_temporary_folder(self, prefix: str) -> "Location":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(temp_dir._path)
        self._shared_files.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def working_folder(self, prefix: str) -> Iterator["OwnFolder"]:
        """Yield a uniquely named subdirectory that is deleted when the ``with`` block exits."""
        temp_dir = OwnFolder(self, prefix)
        try:
            yield temp_dir
        finally:
            temp_dir.remove()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the directory entries that match the glob pattern."""
        return [entry.getPath().getName() for entry in self._matching(pattern)]

    def rename_entry(self, name: str, new_name: str) -> None:
        """Rename an entry to a name or relative path under this directory. The target must not exist."""
        source, target = (
            self._hadoop.Path(self._path, entry) for entry in (name, new_name)
        )
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._shared_files.rename(source, target):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def read_json(self) -> dict:
        with closing(self._files.open(self._path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_json(self, content: dict, replace: bool = False) -> None:
        """Write JSON to a temporary file and rename it into place, so that readers never see a partial write.

        Unless ``replace`` is set, the rename fails if the file exists.
        """
        scheme = self._files.getUri().getScheme()
        if not self._files.getConf().get(f"fs.AbstractFileSystem.{scheme}.impl"):
            # Some object stores lack FileContext renames, but only make a file visible once it is fully written.
            self._write(self._path, content, replace)
            return
        temp_path = self._hadoop.Path(
            self._path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        self._write(temp_path, content, False)
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        file_context = self._hadoop.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        file_context.rename(
            self._files.makeQualified(temp_path),
            self._files.makeQualified(self._path),
            options,
        )

    def _write(self, path, content: dict, replace: bool) -> None:
        payload = json.dumps(content, indent=2).encode()
        with closing(self._files.create(path, replace)) as stream:
            stream.write(payload)

    def _matching(self, pattern: str):
        return self._files.globStatus(self._hadoop.Path(self._path, pattern)) or []


class OwnFolder(Location):
    """A uniquely named directory. It holds only this run's output, so it is the only location that supports removal."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent._spark, f"{parent.path}/{self.name}")

    def remove(self) -> None:
        self._files.delete(self._path, True)


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files in bytes, extrapolating from an evenly spaced sample if there are many."""
    spark = df.sparkSession
    files = sorted(df.inputFiles())
    if not files:
        return 0
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    uri_cls = spark._jvm.java.net.URI
    paths = [
        path_cls(uri_cls(file))
        for file in files[:: math.ceil(len(files) / _FILE_SAMPLE_SIZE)]
    ]
    conf = spark._jsc.hadoopConfiguration()
    return (
        sum(path.getFileSystem(conf).getFileStatus(path).getLen() for path in paths)
        * len(files)
        // len(paths)
    )
