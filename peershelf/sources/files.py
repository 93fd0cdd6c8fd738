"""Small-file I/O through the Hadoop FileSystem API, which supports every file system Spark can write to."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._jvm = spark._jvm
        self._fs = self._resolve().getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._resolve(name))

    def qualified(self) -> str:
        """Return the fully qualified path of this folder, including the file system scheme."""
        return self._fs.makeQualified(self._resolve()).toString()

    def names(self, name: str = "") -> list[str]:
        """List the entries in this folder or its subfolder `name`, excluding hidden ones that Spark ignores."""
        statuses = self._fs.listStatus(self._resolve(name)) if self.exists(name) else []
        return [
            entry
            for status in statuses
            if not (entry := status.getPath().getName()).startswith(("_", "."))
        ]

    def data_files(self, prefix: str = "") -> list[str]:
        """List the data files in this folder, recursing into partition folders."""
        entries = [prefix + entry for entry in self.names(prefix)]
        return [file for entry in entries for file in self._files_at(entry)]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write `text` to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._resolve(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Fails if `target` already exists."""
        parent = self._resolve(target).getParent()
        if not self._fs.exists(parent):
            self._fs.mkdirs(parent)
        if self.exists(target) or not self._fs.rename(
            self._resolve(source), self._resolve(target)
        ):
            raise OSError(f"could not move {source} to {target} in {self.path}")

    def _files_at(self, entry: str) -> list[str]:
        return (
            self.data_files(f"{entry}/") if "=" in entry.rpartition("/")[2] else [entry]
        )

    def _resolve(self, name: str = ""):
        return getattr(self._jvm, "org.apache.hadoop.fs.Path")(f"{self.path}/{name}")


class TempFolder(Folder):
    """A uniquely named subfolder of `parent` that Hadoop deletes when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid4().hex}")
        self._made = self._resolve()
        self._fs.mkdirs(self._made)
        self._fs.deleteOnExit(self._made)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._fs.delete(self._made, True)
        self._fs.cancelDeleteOnExit(self._made)
