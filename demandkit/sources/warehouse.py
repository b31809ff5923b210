"""Access a directory of tables by name."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from demandkit.execution import run_concurrently
from demandkit.functions.text_dates import cast_date_columns
from demandkit.model import DIMENSIONS, Dimension
from demandkit.sources import csv_files
from demandkit.sources.files import Folder
from demandkit.sources.schemas import DATED_TABLES
from demandkit.sources.versions import (
    COMMIT_FILE,
    MissingTableError,
    VersionedTable,
    is_stored,
    read_stored,
)

# Matches a data file or partition directory written by Spark.
_DATA_ENTRY_PATTERN = re.compile(r"[^._].*(\.parquet|\.csv|=)")


class Warehouse(Mapping[str, DataFrame]):
    """A mapping from the table names in a directory to DataFrames with lowercase column names.

    The table ``sales`` resolves to ``sales.parquet`` or ``sales.csv`` (a file or a directory), falling back to the
    directory ``sales``, written either directly by Spark or by this library. Each table is loaded once, so all checks
    in a run see the same files. Date strings in the standard fact tables are parsed, so jobs are independent of the
    storage format. ``csv_escapes`` lists the candidate CSV quote escape characters in order of preference.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        csv_escapes: Sequence[str] = csv_files.ESCAPES,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._csv_escapes = csv_escapes
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            df = self.as_stored(name)
            if name.removeprefix("in_") in DATED_TABLES:
                df = cast_date_columns(
                    df,
                    [column for column in df.columns if column.endswith("_dt")],
                    ["modified_dttm"],
                )
            self._opened[name] = df
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return bool(
            self._plain_files(str(name))
            or is_stored(self.spark, self.folder.child(str(name)))
        )

    def __iter__(self) -> Iterator[str]:
        names = {
            re.sub(r"\.(parquet|csv)$", "", entry) for entry in self.folder.names()
        }
        return (name for name in sorted(names) if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def as_stored(self, name: str) -> DataFrame:
        """Read a table without parsing date strings. CSV column types are inferred from all rows."""
        raw_df = self.csv_fields(name)
        if raw_df is not None:
            return csv_files.with_inferred_types(raw_df, path=self.csv_path(name))
        if unversioned_source := self._plain_files(name):
            df = self.spark.read.parquet(unversioned_source[1])
        elif name in self:
            df = read_stored(self.spark, self.folder.child(name))
        else:
            raise MissingTableError(f"Table {name} not found in {self.folder.path}")
        lowercase_columns = [column.lower() for column in df.columns]
        return df if lowercase_columns == df.columns else df.toDF(*lowercase_columns)

    def csv_fields(self, name: str) -> DataFrame | None:
        """Read a CSV table with all columns as strings, or return None if the table is not CSV."""
        path = self.csv_path(name)
        return (
            csv_files.read_raw_csv(self.spark, path, self._csv_escapes)
            if path
            else None
        )

    def csv_path(self, name: str) -> str | None:
        """Return the file or directory path of a CSV table, or None if the table is not CSV."""
        file_format, path = self._plain_files(name) or (None, "")
        return path if file_format == "csv" else None

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Load tables concurrently and return them by name."""
        run_concurrently(self.spark, self.__getitem__, set(names) - set(self._opened))
        return {name: self[name] for name in names}

    def hierarchies(
        self, dimensions: Iterable[Dimension] = DIMENSIONS
    ) -> dict[Dimension, DataFrame]:
        """Return the hierarchy table for each dimension."""
        dimensions = list(dimensions)
        tables = self.tables(*[dimension.table for dimension in dimensions])
        return {dimension: tables[dimension.table] for dimension in dimensions}

    def target(self, name: str) -> VersionedTable:
        """Return the output table for ``name``, refusing to overwrite unversioned files such as job inputs."""
        if self._plain_files(name):
            raise FileExistsError(
                f"Table {name} in {self.folder.path} consists of plain files and cannot be replaced"
            )
        return VersionedTable(self.spark, self.folder.child(name))

    def publish(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite tables concurrently and return the published DataFrames."""
        published_dfs = run_concurrently(
            self.spark, lambda name: self.target(name).publish(tables[name]), tables
        )
        for name in tables:
            self._opened.pop(name, None)
        return dict(zip(tables, published_dfs))

    def stream(
        self, name: str, schema: str, max_files_per_trigger: int | None = None
    ) -> DataFrame:
        """Stream existing and new files from the Parquet table ``name`` using an explicit schema."""
        entry = f"{name}.parquet"
        if not self.folder.has(entry):
            raise MissingTableError(
                f"Table {name} not found as Parquet in {self.folder.path}"
            )
        reader = self.spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # Spark can stream a single file only if its path is a glob pattern.
        return reader.parquet(
            self.folder.child(f"{{{entry}}}" if self.folder.has_file(entry) else entry)
        )

    def _plain_files(self, name: str) -> tuple[str, str] | None:
        """Return the format and path of an unversioned table, or None if there is none."""
        path = self.folder.child(name)
        for file_format in ("parquet", "csv"):
            if self.folder.has(f"{name}.{file_format}"):
                return file_format, f"{path}.{file_format}"
        for entry in (
            []
            if self.folder.has(f"{name}/{COMMIT_FILE}")
            else Folder(self.spark, path).names()
        ):
            if _DATA_ENTRY_PATTERN.match(entry):
                return "csv" if ".csv" in entry else "parquet", path
        return None
