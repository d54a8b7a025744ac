"""Stream the feeds' comma-separated files into typed staging tables.

Each file names its columns in a header row, in any order.  A row that has
too few or too many fields, or a value that does not fit its column, is
quarantined whole with its text and the reason.  All other rows are staged
as they came: repeats, blanks, quotes and line breaks included, and NULL (an
empty field) apart from empty text (a quoted empty field).

Every micro-batch writes folders of its own, named by its number.  A batch
that is repeated after a failure replaces them, so no file is loaded twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from turnstile.sources.schemas import FEEDS
from turnstile.sources.tables import typed_value

#: Marks an empty field while a file is parsed, so that quoted empty text stays text.
_NULL = "\u0000"
CSV_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
REJECTED = "file string, text string, reason string"


def type_rows(raw: DataFrame, feed: str) -> DataFrame:
    """Give the fields of parsed lines their columns and types.

    ``raw`` has the fields of each line as the array ``fields``, its ``file``
    and, where the number of fields is wrong, its ``text``.  Adds ``reason``,
    which is NULL for a good row, as is its ``text`` then.  One header row per file is joined to the
    file's lines; how many there are is bounded by the files of a batch.
    """
    columns = FEEDS[feed].fields
    names = sorted(f.name for f in columns)
    # Few other rows begin with a column's name, so few have their fields sorted.
    is_header = F.coalesce(F.get("fields", F.lit(0)).isin(names) & (F.array_sort("fields") == F.array(*[F.lit(c) for c in names])), F.lit(False))
    places = F.array(*[(F.array_position("fields", f.name) - 1).cast("int") for f in columns])
    headers = raw.filter(is_header).groupBy("file").agg(F.first(places).alias("places"))
    rows = raw.filter(~is_header).join(F.broadcast(headers), "file", "left")
    values = {f.name: F.get("fields", F.get("places", F.lit(i))) for i, f in enumerate(columns)}
    typed = {name: typed_value(value, FEEDS[feed][name].dataType) for name, value in values.items()}
    misfits = [
        F.when(values[f.name].isNotNull() & typed[f.name].isNull(), F.lit(f"{f.name} is not a {f.dataType.simpleString()}")) for f in columns
    ]
    # A lambda keeps these many expressions out of one generated method, which would be too long for the JVM to compile.
    found = F.filter(F.array(*misfits), lambda misfit: misfit.isNotNull())
    reason = (
        F.when(F.col("places").isNull(), "the file does not name the feed's columns")
        .when(F.col("text").isNotNull(), "wrong number of fields")
        .otherwise(F.nullif(F.array_join(found, "; "), F.lit("")))
    )
    line = F.to_csv(F.struct(*[F.get("fields", F.lit(i)).alias(f"f{i}") for i in range(len(columns))]), CSV_OPTIONS)
    checked = rows.select(*[typed[f.name].alias(f.name) for f in columns], "file", F.col("text").alias("_text"), "fields", reason.alias("reason"))
    text = F.when(F.col("reason").isNotNull(), F.coalesce("_text", line))
    return checked.select(*[f.name for f in columns], "file", text.alias("text"), "reason")


def _stage_batch(raw: DataFrame, batch_id: int, feed: str, staging_dir: str) -> None:
    rows = type_rows(raw, feed).persist()
    rows.filter("reason is null").select(*FEEDS[feed].fieldNames()).write.mode("overwrite").parquet(f"{staging_dir}/{feed}/batch={batch_id}")
    rows.filter("reason is not null").select("file", "text", "reason").write.mode("overwrite").parquet(
        f"{staging_dir}/rejected_{feed}/batch={batch_id}"
    )
    rows.unpersist()


def stage_feed_files(
    spark: SparkSession, landing_dir: str, feed: str, staging_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1000
) -> StreamingQuery:
    """Start a stream that stages every file of ``feed`` landed under ``landing_dir``, then stops; run it again for new files."""
    names = [f"f{i}" for i in range(len(FEEDS[feed].fields))]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*names, "text"]])
    lines = (
        spark.readStream.schema(schema)
        .options(**CSV_OPTIONS, multiLine="true", nullValue=_NULL, columnNameOfCorruptRecord="text", recursiveFileLookup="true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .csv(landing_dir)
        .select(F.array(*names).alias("fields"), "text", F.col("_metadata.file_path").alias("file"))
    )
    return (
        lines.writeStream.foreachBatch(lambda batch, batch_id: _stage_batch(batch, batch_id, feed, staging_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def staged(spark: SparkSession, staging_dir: str, feed: str) -> DataFrame:
    """The staging table of a feed."""
    return spark.read.schema(FEEDS[feed]).parquet(f"{staging_dir}/{feed}").select(*FEEDS[feed].fieldNames())


def rejected(spark: SparkSession, staging_dir: str, feed: str) -> DataFrame:
    """The quarantined rows of a feed: ``file``, ``text`` and ``reason``."""
    return spark.read.schema(REJECTED).parquet(f"{staging_dir}/rejected_{feed}").select("file", "text", "reason")


def staging_profile(spark: SparkSession, staging_dir: str, feeds: list[str]) -> DataFrame:
    """Per feed and column: rows staged, NULLs, distinct values, and how many rows of the feed were rejected."""

    def profile(feed: str, column: str, refused: int) -> DataFrame:
        # One narrow aggregate a column: counting all columns' values at once would copy each row for every column.
        values = staged(spark, staging_dir, feed).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        return values.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
            F.count("value").alias("distinct_values"),
        ).select(F.lit(feed).alias("feed"), F.lit(column).alias("column_name"), "rows", "nulls", "distinct_values", F.lit(refused).cast("bigint").alias("rejected"))

    profiles = []
    for feed in feeds:
        refused = rejected(spark, staging_dir, feed).count()
        profiles += [profile(feed, column, refused) for column in FEEDS[feed].fieldNames()]
    return reduce(DataFrame.unionByName, profiles)
