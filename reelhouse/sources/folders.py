"""The source tables read from a folder of extracts, one sub-folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.schema import TABLES
from reelhouse.sources.tables import RentalSource
from reelhouse.sources.writers import read_extract


def entries(spark: SparkSession, folder: str) -> list[str]:
    """The names of the files and folders that a folder holds."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in files.listStatus(path))


class ExtractFolder(RentalSource):
    """A source whose every table comes from extracts, whatever tables the folder holds."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.root)
        files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found = {s.getPath().getName() for s in files.listStatus(folder) if s.isDirectory()}
        self.tables = sorted(found & TABLES.keys())

    def stored(self, name: str) -> DataFrame:
        return read_extract(self.spark, name, f"{self.root}/{name}")

    lookup = lenient = stored

    def bounded(self, name: str) -> bool:
        """Sizes are left to the optimizer, which knows those of the folders."""
        return False
