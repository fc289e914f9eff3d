"""Tables that a job writes once to shared storage and reads again."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.workspace import new_folder

_recording: list[list[str]] = []  # where ``stored`` notes its folders


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, written as Parquet under the shared folder and read back.

    Unlike a cache, the files outlive the executors that wrote them, and a
    row keeps the partition-dependent values it was given (row ids, sketches).
    """
    path = new_folder(df.sparkSession, purpose)
    for folders in _recording[-1:]:
        folders.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def recording(folders: list[str]) -> Iterator[None]:
    """Add the folders that ``stored`` makes inside the block to ``folders``."""
    _recording.append(folders)
    try:
        yield
    finally:
        _recording.pop()


def discard(spark: SparkSession, folders: list[str], reader: DataFrame) -> None:
    """Delete those of the recorded ``folders`` that ``reader`` does not read, and take them off the list."""
    files = reader.inputFiles()
    for folder in [f for f in folders if not any(f"/{f.rsplit('/', 1)[1]}/" in file for file in files)]:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        folders.remove(folder)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` under ``whole``, beside a number that stays with each row however often the table is read.

    Rows that come straight from Parquet files are numbered by file and place,
    which needs no copy of them; others are stored first.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("whole")
    file, place = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    if not from_files(df):
        return stored(df.select(whole).withColumn(name, F.monotonically_increasing_id()), "numbered-rows")
    files = sorted(r[0] for r in df.select(file).distinct().collect())
    numbers = df.sparkSession.createDataFrame(list(enumerate(files)), "number long, file string")
    rows = df.select(whole, file.alias("file"), place.alias("place")).join(F.broadcast(numbers), "file")
    return rows.select("whole", F.expr("shiftleft(number, 40) + place").alias(name))


def from_files(df: DataFrame) -> bool:
    """Whether Spark knows the file and place of each row."""
    try:
        return "row_index" in df.select("_metadata.row_index").columns and "_metadata" not in df.columns
    except AnalysisException:
        return False
