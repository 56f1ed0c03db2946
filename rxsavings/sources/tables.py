"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rxsavings import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str | list[str],
                 schema: T.StructType | None = None) -> DataFrame:
    """One Parquet table, a glob such as `claims/carrier*.parquet`, or a list of paths.

    With a schema the files are read as declared, so a retyped column fails, instead of the
    schema being inferred from whichever file is first.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    paths = [path] if isinstance(path, str) else list(path)
    return reader.parquet(*paths)


def read_table(spark: SparkSession, root: str, name: str, files: str | None = None) -> DataFrame:
    """Table `name` from folder `root`, with its declared schema.

    `files` names other files in the folder that hold the table, such as `carrier*.parquet`.

    Fails if the file lacks a declared column, or if claims have a second column that could
    be their affiliation.
    """
    path = f"{root.rstrip('/')}/{files}" if files else table_path(root, name)
    schema = schemas.TABLES[name]
    found = spark.read.parquet(path)
    missing = [column for column in schema.fieldNames() if column not in found.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}; it has {found.columns}")
    if name == "rx_claims":
        schemas.column_matching(found, "aff")
    return read_parquet(spark, path, schema)


class Tables:
    """The input tables of one folder, read lazily with declared schemas.

    A table in files of another name is given as `table="pattern"`.
    """

    def __init__(self, spark: SparkSession, root: str, **files: str | None):
        self.spark, self.root, self.files = spark, root, files

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.root, name, self.files.get(name))
        raise AttributeError(name)
