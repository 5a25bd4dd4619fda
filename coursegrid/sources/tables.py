"""Strict readers for the platform tables.

Each table is a Parquet file or folder named ``<table>.parquet`` under one
folder.  Reading checks the file schema against the fixed schema first: a
column with another name or type is an error, never a silent cast.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import pandas as pd
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from coursegrid.sources import schemas


class SchemaMismatch(ValueError):
    """A stored table does not have the platform's fixed schema."""


def table_path(path: str, name: str) -> str:
    return os.path.join(path, f"{name}.parquet")


def _describe(schema) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _footer(file: str) -> str | None:
    """The columns of one Parquet file, or None where only Spark can open it."""
    try:
        system, name = pa.fs.FileSystem.from_uri(file)
    except (OSError, ValueError, ImportError):
        return None
    with system.open_input_file(name) as opened:
        return str(_describe(from_arrow_schema(pq.read_schema(opened), prefer_timestamp_ntz=True)))


def _footers(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        with ThreadPoolExecutor(8) as pool:
            yield frame.assign(found=list(pool.map(_footer, frame["file"])))


def check_files(spark: SparkSession, location: str, name: str) -> None:
    """Compare the schema of every file of a table with the fixed one.

    One job reads all footers, about a hundred files a task.  Where Python can't open
    the table's file system, Spark reads them one by one."""
    expected = _describe(schemas.ALL[name])
    files = spark.read.schema(schemas.ALL[name]).parquet(location).inputFiles()
    listed = spark.createDataFrame([(file,) for file in files], "file string").repartition(1 + len(files) // 100)
    wrong = listed.mapInPandas(_footers, "file string, found string").filter(~F.col("found").eqNullSafe(str(expected))).toLocalIterator()
    for row in wrong:
        found = row.found or str(_describe(spark.read.parquet(unquote(row.file)).schema))
        if found != str(expected):
            raise SchemaMismatch(f"{name}: expected {expected}, found {found} in {row.file}")


def read_table(spark: SparkSession, path: str, name: str, check: bool = True) -> DataFrame:
    """Read one table with its fixed schema, failing on any schema difference."""
    expected = schemas.ALL[name]
    location = table_path(path, name)
    if check:
        check_files(spark, location, name)
    return spark.read.schema(expected).parquet(location)


class Tables:
    """Lazy access to the tables of one folder, each read once per instance."""

    def __init__(self, spark: SparkSession, path: str, check: bool = True):
        self.spark = spark
        self.path = path
        self.check = check
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.ALL:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.path, name, self.check)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)


def load_tables(spark: SparkSession, path: str, names=None) -> dict[str, DataFrame]:
    """Read the exported tables (or the given names) with their fixed schemas."""
    names = list(names or schemas.EXPORTED)
    return {n: read_table(spark, path, n) for n in names}


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a stream of Parquet files with its fixed schema.

    A table stored as a folder is streamed as it is: every new file dropped
    into it is a new batch.  A table stored as a single file is streamed from
    its folder with a filter on its file name."""
    location = table_path(path, name)
    reader = spark.readStream.schema(schemas.ALL[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if os.path.isfile(location):
        return reader.option("pathGlobFilter", os.path.basename(location)).parquet(os.path.dirname(location))
    return reader.parquet(location)
