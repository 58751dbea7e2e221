"""Path-based Parquet tables with append, month replacement and a load mark.

A table is a folder the jobs write to, optionally preceded by read-only seed
files holding its earlier contents. Parquet writes are not transactional:
one writer per table at a time.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope import schemas
from hirescope.rules import DEFAULT_MARK
from hirescope.workspace import new_run_dir, table_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists, through the Hadoop file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def path_has_data(spark: SparkSession, path: str) -> bool:
    """Whether a table folder holds a data file. An empty folder, as an aborted or an
    empty first write leaves it, has none and reads as an empty table."""
    if not path_exists(spark, path):
        return False
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hpath, True)
    while files.hasNext():
        found = files.next().getPath()
        if not found.getName().startswith(("_", ".")) and "/_temporary/" not in found.toString():
            return True
    return False


@dataclass
class ParquetTable:
    """An append-only Parquet table at ``path``.

    ``seed_paths`` are read-only files that form the table's earlier contents.
    With ``merge_columns`` the table accepts batches that carry new columns;
    older rows read them as NULL. The files' columns are looked up once; later batches
    must come through this object to add to them.
    """

    spark: SparkSession
    path: str
    schema: T.StructType | None = None
    seed_paths: tuple[str, ...] = field(default_factory=tuple)
    merge_columns: bool = False
    _merged: T.StructType | None = field(default=None, init=False, repr=False)

    def _own_exists(self) -> bool:
        return path_has_data(self.spark, self.path)

    def paths(self) -> list[str]:
        own = [self.path] if self._own_exists() else []
        return list(self.seed_paths) + own

    def exists(self) -> bool:
        return bool(self.paths())

    def read(self) -> DataFrame:
        paths = self.paths()
        if not paths:
            if self.schema is None:
                raise FileNotFoundError(self.path)
            return self.spark.createDataFrame([], self.schema)
        if self.merge_columns:
            if self._merged is None:
                self._merged = self.spark.read.option("mergeSchema", "true").parquet(*paths).schema
            return _declared_first(self.spark.read.schema(self._merged).parquet(*paths), self.schema)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(*paths)

    def append(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path)
        if self._merged is not None:
            known = {name.lower() for name in self._merged.names}
            self._merged = T.StructType(self._merged.fields + [
                f for f in df.schema.fields if f.name.lower() not in known])

    def replace(self, df: DataFrame) -> None:
        """Put ``df`` in place of all rows. ``df`` may be built from this table: it is
        stored whole in a folder of its own before the old rows go, and stays there."""
        if self.seed_paths:
            raise ValueError(f"{self.path} builds on read-only files, which cannot be replaced")
        _overwrite(self.path, _staged(df))
        self._merged = None


def _staged(df: DataFrame) -> DataFrame:
    folder = table_path(new_run_dir(df.sparkSession, "staged"), "rows")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _overwrite(path: str, df: DataFrame, *partitions: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*partitions).parquet(path))


def _declared_first(df: DataFrame, schema: T.StructType | None) -> DataFrame:
    """Declared columns first, cast to their types, then any added columns."""
    if schema is None:
        return df
    present = set(df.columns)
    cols = [(F.col(f.name).cast(f.dataType) if f.name in present
             else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields]
    declared = {f.name for f in schema.fields}
    cols += [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols)


@dataclass
class GoldTable:
    """The Gold table, a Parquet folder partitioned by ``year_month``.

    Publishing replaces whole months: the months present in the new rows are
    rewritten (the NULL month included) and every other month is untouched.
    ``seed_paths`` are read-only files holding the table's earlier contents;
    a month written to the folder replaces that month of the seed.
    """

    spark: SparkSession
    path: str
    seed_paths: tuple[str, ...] = field(default_factory=tuple)

    def exists(self) -> bool:
        return path_has_data(self.spark, self.path)

    def read(self) -> DataFrame:
        own = None
        if self.exists():
            own = self.spark.read.schema(schemas.GOLD).parquet(self.path).select(
                *schemas.GOLD_COLUMNS)
        if not self.seed_paths:
            return own if own is not None else self.spark.createDataFrame([], schemas.GOLD)
        seed = self.spark.read.schema(schemas.GOLD).parquet(*self.seed_paths).select(
            *schemas.GOLD_COLUMNS)
        if own is None:
            return seed
        written = own.select(F.col("year_month").alias("_month")).distinct()
        kept = seed.join(written, seed["year_month"].eqNullSafe(written["_month"]), "left_anti")
        return own.unionByName(kept)

    def replace_months(self, rows: DataFrame, months: DataFrame | None = None) -> None:
        """Dynamic partition overwrite: only the months in ``rows`` are rewritten.

        An empty ``rows`` rewrites nothing. Rows of one month are brought
        together first so that each month is written as one file set. With
        ``months(year_month)``, those months end up with their ``rows`` or, without any,
        empty; the latter rewrites the whole table.
        """
        if months is not None:
            written = rows.select(F.col("year_month").alias("_month")).distinct()
            emptied = months.join(written, months["year_month"].eqNullSafe(written["_month"]), "left_anti")
            if not emptied.isEmpty():
                self._rewrite(rows, months.select(F.col("year_month").alias("_month")).distinct())
                return
        ordered = rows.select(*schemas.GOLD_COLUMNS)
        (ordered.repartition("year_month")
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("year_month")
         .parquet(self.path))


    def _rewrite(self, rows: DataFrame, months: DataFrame) -> None:
        if self.seed_paths:
            raise ValueError(f"{self.path} builds on read-only files, whose months cannot be emptied")
        old = self.read()
        kept = old.join(months, old["year_month"].eqNullSafe(months["_month"]), "left_anti")
        _overwrite(self.path, _staged(kept.unionByName(rows.select(*schemas.GOLD_COLUMNS)))
                   .repartition("year_month"), "year_month")


def high_water_mark(silver: ParquetTable | None) -> dt.datetime:
    """Latest ``extracted_at`` in Silver, or the default mark when Silver is
    missing or empty. Only this one value reaches the driver."""
    default = dt.datetime.fromisoformat(DEFAULT_MARK)
    if silver is None or not silver.exists():
        return default
    value = silver.read().agg(F.max("extracted_at")).first()[0]
    return value if value is not None else default


def rows_after(bronze: DataFrame, mark: dt.datetime) -> DataFrame:
    """Bronze rows loaded strictly after ``mark``; the filter reaches the Parquet scan."""
    return bronze.where(F.col("extracted_at") > ntz_literal(mark))


def ntz_literal(value: dt.datetime):
    """A wall-clock datetime as a ``timestamp_ntz`` literal, independent of any zone."""
    return F.lit(value.isoformat(sep=" ")).cast(T.TimestampNTZType())


def create_tables(spark: SparkSession, root: str, reset: bool = False) -> dict:
    """Typed, empty Bronze, Silver and Gold tables under ``root``. Tables that exist are
    left as they are, or with ``reset`` lose all their rows. Returns the table objects by
    layer name.
    """
    tables = {
        "bronze": ParquetTable(spark, _child(root, "bronze"), schemas.BRONZE,
                               merge_columns=True),
        "silver": ParquetTable(spark, _child(root, "silver"), schemas.SILVER,
                               merge_columns=True),
        "gold": GoldTable(spark, _child(root, "gold")),
    }
    layouts = {"bronze": schemas.BRONZE, "silver": schemas.SILVER, "gold": schemas.GOLD}
    for name, table in tables.items():
        if reset or not path_exists(spark, table.path):
            _overwrite(table.path, spark.createDataFrame([], layouts[name]),
                       *(["year_month"] if name == "gold" else []))
    return tables


def table_layouts(tables: dict) -> list[dict]:
    """Every column of the tables as a reader finds it: ``layer``, ``position`` from 1,
    ``column_name``, ``data_type`` and the table's ``row_count``."""
    found = []
    for layer, table in tables.items():
        rows = table.read()
        count = rows.count()
        found += [{"layer": layer, "position": k, "column_name": f.name.lower(),
                   "data_type": f.dataType.simpleString(), "row_count": count}
                  for k, f in enumerate(rows.schema.fields, 1)]
    return found


def _child(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name
