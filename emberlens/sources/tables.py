"""Scans and sinks.

All scans take an explicit schema.  Parquet scans let Catalyst push filters and
column pruning into the reader; CSV is read and written with a dialect that round
trips commas, quotes, leading blanks and non-ASCII text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberlens.schemas import TABLES

# CSV dialect shared by the reader and the writer: RFC 4180 quoting, no trimming.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# About 100 MB of the widest exports.
ROWS_PER_FILE = 400_000

DAMAGED_ROW = "damaged_row"
# What the CSV reader takes for a missing value.  Missing values are written as nothing at all, and an
# unquoted nothing is always missing, so this only has to be something that no text is.
NO_TEXT = "\x00missing\x00"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet files (a file, a folder or a glob), with a schema when given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known input tables from `data_dir` with its declared schema."""
    return read_parquet(spark, table_path(data_dir, name), TABLES[name])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, multiline: bool = True) -> DataFrame:
    """Read CSV with a header; with `schema=None` the types are inferred.

    Texts may hold line breaks, so each file is read by one task.  For large files whose texts hold none,
    `multiline=False` lets Spark split them.  A quoted empty text stays empty; nothing between two commas is
    NULL.  If the schema has a text column `damaged_row`, it takes the source of each row that has the wrong
    number of values or a value of another type; it is NULL in sound rows.
    """
    reader = spark.read.options(**CSV_OPTIONS, multiLine=multiline, nullValue=NO_TEXT, columnNameOfCorruptRecord=DAMAGED_ROW)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema: T.StructType, id_column: str, multiline: bool = True) -> DataFrame:
    """Read a CSV whose header names the schema's columns in its own way and order.

    Upper case and blanks in names don't count (`CO AQI` is `co_aqi`), and a first column without a name is the
    `id_column`.  Columns that the file lacks are NULL; others are left out.  `damaged_row` is added, as in `read_csv`.
    """
    types = {f.name: f.dataType for f in schema.fields}
    header = spark.read.options(**CSV_OPTIONS, multiLine=multiline).csv(path).columns
    names = [id_column if name == "_c0" else name.strip().lower().replace(" ", "_") for name in header]
    fields = [T.StructField(name, types.get(name, T.StringType())) for name in [*names, DAMAGED_ROW]]
    rows = read_csv(spark, path, T.StructType(fields), multiline)
    return rows.select(*[F.col(c) if c in names else F.lit(None).cast(t).alias(c) for c, t in types.items()], DAMAGED_ROW)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write Parquet, replacing earlier output unless another mode is asked for."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite", rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write CSV with a header, in files of at most `rows_per_file` rows.

    A file whose texts may hold line breaks is read by one task, so none may grow with the data.
    `single_file` coalesces to one part file and is meant for results whose size is
    bounded (a report, a one-row summary); large results keep their parallelism.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**CSV_OPTIONS, maxRecordsPerFile=0 if single_file else rows_per_file).csv(path)


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write a partitioned Parquet table, replacing only the partitions present in `df`.

    Rows are gathered by partition first, or every task would write a small file into each; Spark
    splits a large partition over several tasks.
    """
    (
        df.hint("rebalance", *partition_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


# Casts that can never fail: the target type holds every value of the source type.
_SAFE_WIDENING = {
    (T.IntegerType, T.LongType), (T.IntegerType, T.DoubleType), (T.LongType, T.DoubleType),
    (T.FloatType, T.DoubleType), (T.ShortType, T.IntegerType), (T.ShortType, T.LongType),
    (T.ByteType, T.IntegerType), (T.ByteType, T.LongType), (T.DateType, T.TimestampType),
}


def _cast_is_safe(src: T.DataType, dst: T.DataType) -> bool:
    return src == dst or (type(src), type(dst)) in _SAFE_WIDENING or isinstance(dst, T.StringType)


def conform(df: DataFrame, schema: T.StructType, check: bool = True) -> DataFrame:
    """Select the schema's columns by name and cast each to its declared type.

    Missing columns raise.  Casts that may fail are checked: when `check` is set, a
    non-NULL value that does not convert raises instead of turning into NULL.
    """
    by_name = {f.name.lower(): f for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_name]
    if missing:
        raise ValueError(f"input lacks declared columns: {missing}")
    risky = []
    cols = []
    for f in schema.fields:
        src = by_name[f.name.lower()]
        if _cast_is_safe(src.dataType, f.dataType):
            cols.append(F.col(src.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(src.name).try_cast(f.dataType).alias(f.name))
            risky.append((src.name, f.dataType))
    if check and risky:
        bad = df.agg(*[
            F.count_if(F.col(name).isNotNull() & F.col(name).try_cast(t).isNull()).alias(name)
            for name, t in risky
        ]).first()
        failing = {k: v for k, v in bad.asDict().items() if v}
        if failing:
            raise ValueError(f"values that cannot be cast to the declared types: {failing}")
    return df.select(*cols)


def load_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    schema: T.StructType,
    location: str,
    mode: str = "overwrite",
) -> DataFrame:
    """Load rows into a persistent Parquet table with declared types.

    The table is created at `location` if it does not exist.  Columns are matched by
    name and cast to the declared types (failing casts raise).  The default replaces
    the table's contents, so a second load, or a load rerun after a stopped one,
    leaves one copy of the rows; `mode="append"` adds to them instead.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet LOCATION '{location}'")
    conform(df, schema).write.mode(mode).insertInto(name, overwrite=(mode == "overwrite"))
    return spark.table(name)


def register(df: DataFrame, name: str, persist: bool = False) -> DataFrame:
    """Name a result for SQL in this session, keeping it in memory and on disk if asked.

    Persist only what several later actions read; the storage level spills to disk,
    and a lost executor's blocks are recomputed from the plan.
    """
    from pyspark import StorageLevel

    out = df.persist(StorageLevel.MEMORY_AND_DISK) if persist else df
    out.createOrReplaceTempView(name)
    return out
