"""Read a stored season's tables as batch or streaming DataFrames.

Tables are read from the Parquet file or folder `<folder>/<name>.parquet`. If that path does not exist, reads fall
back to the table of the same name that an import committed to the store in that folder.
"""

from pyspark.sql import DataFrame, SparkSession

from pitchside.files import exists, is_file
from pitchside.sources.schemas import TABLE_SCHEMAS
from pitchside.sources.store import Store, Table


def get_table_path(folder: str, name: str) -> str:
    """Return the path of a season table, which may be a single file or a folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def build_import_table(name: str) -> Table:
    """Build the definition of a table that an import overwrites in the season folder's store."""
    return Table(name, TABLE_SCHEMAS[name])


def _resolve_table_location(spark: SparkSession, folder: str, name: str) -> str:
    path = get_table_path(folder, name)
    if not exists(spark, path) and (store := Store(spark, folder)).tables().get(
        name
    ) == build_import_table(name):
        (path,) = store.part_folders(build_import_table(name))
    return path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        _resolve_table_location(spark, folder, name)
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's files, oldest first. By default each micro-batch reads all new files."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    path = _resolve_table_location(spark, folder, name)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        # The file stream source accepts a folder or a glob pattern, but not a literal file path.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)
