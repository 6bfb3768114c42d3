"""Read input tables from a directory containing one Parquet file or folder per table."""

from collections.abc import Collection, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from headroom.sources.files import Folder
from headroom.sources.schemas import TABLES, ColumnTypes, to_ddl

# Input tables by name: an `InputFolder` or a plain dict of DataFrames from any source.
Inputs = Mapping[str, DataFrame]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def create_empty_df(spark: SparkSession, columns: ColumnTypes) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid schema inference."""
    return spark.read.schema(to_ddl(TABLES[name].columns)).parquet(
        table_path(data_dir, name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream: existing files first, then new files as they arrive."""
    reader = spark.readStream.schema(to_ddl(TABLES[name].columns))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Folder(spark, data_dir).is_file(f"{name}.parquet"):
        # The file stream source accepts a single file only if its path is a glob pattern.
        name = f"{{{name}}}"
    return reader.parquet(table_path(data_dir, name))


class InputFolder(Mapping[str, DataFrame]):
    """A mapping of the input tables in a folder, each loaded lazily on first access.

    A missing table raises an error unless it is listed in `optional`, in which case it is empty.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, optional: Collection[str] = ()
    ):
        self._spark = spark
        self._data_dir = str(data_dir)
        self._optional = optional
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)

    def _open(self, name: str) -> DataFrame:
        filename = f"{name}.parquet"
        if name in self._optional and not Folder(self._spark, self._data_dir).exists(
            filename
        ):
            return create_empty_df(self._spark, TABLES[name].columns)
        return read_table(self._spark, self._data_dir, name)
