"""File operations that Spark does not expose, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def absolute(self) -> str:
        """Return the qualified path, independent of working directory and default file system."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def head(self, num_bytes: int) -> bytes:
        """Read the first ``num_bytes`` bytes of a file, decompressing it based on its extension."""
        codec_factory = self._hadoop.io.compress.CompressionCodecFactory(
            self._system.getConf()
        )
        codec = codec_factory.getCodec(self._path)
        stream = self._system.open(self._path)
        try:
            return bytes(
                (codec.createInputStream(stream) if codec else stream).readNBytes(
                    num_bytes
                )
            )
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` as UTF-8 using ``write_bytes``."""
        self.write_bytes(text.encode("utf-8"))

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite a small file, creating parent directories as needed."""
        stream = self._system.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename_to(self, target: "Location") -> None:
        """Rename the file or directory to ``target``, which must not already exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(
                f"{target._path} was written by someone else in the meantime"
            )

    def create_temporary_folder(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(f"{self._path} exists already")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove_own_folder(self) -> None:
        """Recursively delete a randomly named directory that this application created."""
        self._system.delete(self._path, True)
