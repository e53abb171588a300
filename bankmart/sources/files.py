"""Small files and folder listings on any file system that Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


class SharedFiles:
    """Lists folders, and reads and writes small files, through Spark's file system layer."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def list_dirs(self, p: str) -> list[str]:
        """Names of the folders in ``p``; none if it does not exist."""
        if not self.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs(p).listStatus(self._path(p))
                      if s.isDirectory())

    def data_files(self, p: str) -> list[str]:
        """The file ``p``, or the files in the folder ``p`` that Spark would read, in order."""
        if not self.exists(p):
            return []
        found = [(s.getPath().getName(), s.getPath().toString(), s.isFile())
                 for s in self._fs(p).listStatus(self._path(p))]
        return [path for name, path, is_file in sorted(found) if is_file and name[0] not in "._"]

    def touch(self, p: str) -> None:
        self._fs(p).create(self._path(p), True).close()

    def write(self, p: str, data: bytes) -> None:
        """Writes a file whole, with its folders."""
        fs = self._fs(p)
        # Local disks would get a checksum file beside it, and refuse the file once it is edited.
        fs.setWriteChecksum(False)
        try:
            out = fs.create(self._path(p), True)
            out.write(bytearray(data))
            out.close()
        finally:
            fs.setWriteChecksum(True)

    def join(self, p: str, head: bytes, parts: str) -> None:
        """Writes a file of ``head`` and then the data files of the folder ``parts``, in order."""
        fs = self._fs(p)
        fs.setWriteChecksum(False)
        try:
            out = fs.create(self._path(p), True)
            out.write(bytearray(head))
            for part in self.data_files(parts):
                source = self._fs(part).open(self._path(part))
                self._jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, self._conf, False)
                source.close()
            out.close()
        finally:
            fs.setWriteChecksum(True)

    def read(self, p: str, most: int = 2**31 - 1) -> bytes:
        """The first ``most`` bytes of a file."""
        source = self._fs(p).open(self._path(p))
        try:
            return bytes(source.readNBytes(most))
        finally:
            source.close()
