"""Readers for the feed tables and the typed CSV feeds.

Feed tables are stored as Parquet, one folder or file per table, all under
one folder.  ``read_table`` prunes columns and pushes filters down to the
scan like any ``spark.read.parquet``; ``read_feed`` loads the comma-separated
extracts the source systems deliver, typing every column by name and
sending rows that do not cast to a rejects frame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.sources.schemas import FEEDS, REQUIRED


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one feed table stored as Parquet under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the feed tables of one folder: ``t.tickets``, ``t['games']``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "tables_dir"):
            raise AttributeError(name)
        return self[name]


class SchemaMismatch(ValueError):
    """A feed lacks a declared column or carries it with another type."""


def check_schema(df: DataFrame, feed: str) -> DataFrame:
    """Fail when a declared column of ``feed`` is missing or mistyped.

    Returns the frame with exactly the declared columns, in declared order.
    """
    declared = FEEDS[feed]
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{feed}: " + "; ".join(problems))
    return df.select(*[f.name for f in declared.fields])


@dataclass
class FeedRead:
    """Accepted rows and quarantined rows of one feed read."""

    accepted: DataFrame
    rejected: DataFrame


def reject_reason(feed: str, required: tuple[str, ...] | None = None) -> Column:
    """Why a row breaks the NOT NULL rules of ``feed``; NULL for a good row."""
    cols = REQUIRED[feed] if required is None else required
    reasons = [F.when(F.col(c).isNull(), F.lit(f"{c} is null")) for c in cols]
    return F.concat_ws("; ", *reasons) if len(reasons) > 1 else reasons[0]


def split_rejects(df: DataFrame, feed: str, required: tuple[str, ...] | None = None) -> FeedRead:
    """Split a typed feed into accepted rows and rejects carrying a ``reason``."""
    cols = REQUIRED[feed] if required is None else required
    bad = F.lit(False)
    for c in cols:
        bad = bad | F.col(c).isNull()
    reason = reject_reason(feed, cols)
    return FeedRead(
        accepted=df.filter(~bad),
        rejected=df.filter(bad).withColumn("reason", reason),
    )


def typed_value(raw: Column, dt: T.DataType) -> Column:
    """A feed's text as a value of its column's type; NULL if it is none."""
    if isinstance(dt, T.BooleanType):
        s = F.lower(F.trim(raw))
        return (
            F.when(s.isin("1", "true", "t", "yes", "y"), F.lit(True))
            .when(s.isin("0", "false", "f", "no", "n"), F.lit(False))
            .otherwise(F.lit(None).cast("boolean"))
        )
    if isinstance(dt, T.StringType):
        return raw
    return raw.try_cast(dt)


def read_feed(spark: SparkSession, path: str, feed: str, with_file_name: bool = False) -> FeedRead:
    """Typed load of a comma-separated feed with a header row.

    Every column is read as text and picked by name, so the column order of
    the file does not matter and extra columns are ignored.  Values that do
    not cast to the declared type (or flags other than 0/1/true/false) send
    the row to ``rejected`` with a reason, as do NULLs in required columns.
    ``path`` may be a folder or a glob of many files that share one header
    layout; a file whose header differs fails the read rather than being
    read by position.  Each row keeps the file it came from as
    ``source_file`` when the feed declares that column and the files lack
    it, or always with ``with_file_name``.
    """
    declared = FEEDS[feed]
    names = spark.read.option("header", True).csv(path).columns
    text_schema = T.StructType([T.StructField(c, T.StringType(), True) for c in names])
    raw = (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("mode", "PERMISSIVE")
        .schema(text_schema)
        .csv(path)
    )
    header = {c.lower(): c for c in raw.columns}
    missing = [f.name for f in declared.fields if f.name not in header and f.name != "source_file"]
    if missing:
        raise SchemaMismatch(f"{feed}: missing column(s) {', '.join(missing)}")
    cols, checks = [], []
    for f in declared.fields:
        if f.name not in header:
            cols.append(F.col("_metadata.file_name").alias(f.name))
            continue
        src = F.col(f"`{header[f.name]}`")
        typed = typed_value(src, f.dataType)
        cols.append(typed.alias(f.name))
        checks.append(F.when(src.isNotNull() & typed.isNull(), F.lit(f"{f.name} is not a {f.dataType.simpleString()}")))
    if with_file_name and "source_file" not in [f.name for f in declared.fields]:
        cols.append(F.col("_metadata.file_name").alias("source_file"))
    typed_df = raw.select(*cols, F.concat_ws("; ", *checks).alias("_cast_errors"))
    cast_bad = F.col("_cast_errors") != ""
    required = REQUIRED.get(feed, ())
    null_bad = F.lit(False)
    for c in required:
        null_bad = null_bad | F.col(c).isNull()
    reason = F.concat_ws("; ", F.when(cast_bad, F.col("_cast_errors")), reject_reason(feed) if required else F.lit(None))
    accepted = typed_df.filter(~(cast_bad | null_bad)).drop("_cast_errors")
    rejected = typed_df.filter(cast_bad | null_bad).withColumn("reason", reason).drop("_cast_errors")
    return FeedRead(accepted=accepted, rejected=rejected)


def read_sql_table(
    spark: SparkSession,
    url: str,
    table: str,
    columns: list[str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a warehouse table or query over JDBC, split into parallel range reads.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries in parallel instead of one single-connection read.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    df = reader.load()
    return df.select(*columns) if columns else df
