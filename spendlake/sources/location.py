"""Path operations for any file system that Spark supports."""

from dataclasses import dataclass
from typing import Self

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class HadoopPath:
    """A path backed by the Hadoop FileSystem API, for uniform access to local disks, HDFS and object stores."""

    _file_system: JavaObject
    _path_class: JavaClass
    _path: JavaObject

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> Self:
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        java_path = path_class(str(path))
        file_system = java_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        return cls(file_system, path_class, file_system.makeQualified(java_path))

    def _at(self, java_path: JavaObject) -> Self:
        return type(self)(self._file_system, self._path_class, java_path)

    def __truediv__(self, name: str) -> Self:
        return self._at(self._path_class(self._path, name))

    def __str__(self) -> str:
        return self._path.toString()

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> Self:
        return self._at(self._path.getParent())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def matches_anything(self) -> bool:
        """Like ``exists``, but treat the path as a glob pattern."""
        return bool(self._file_system.globStatus(self._path))

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def is_folder(self) -> bool:
        return self._file_system.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def entries(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if this is not a directory."""
        if not self.is_folder():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def make_folder(self) -> None:
        if not self._file_system.mkdirs(self._path):
            raise OSError(f"Could not create {self}")

    def move_to(self, target: Self) -> None:
        """Rename to ``target``, failing if it exists. Hadoop would otherwise nest one directory inside the other."""
        target.parent.make_folder()
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Return the contents of a small text file."""
        stream = self._file_system.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def delete(self) -> None:
        self._file_system.delete(self._path, True)
