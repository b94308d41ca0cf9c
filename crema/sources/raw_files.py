"""Readers for landed files: raw feed files, the file listing and run manifests.

Raw feed files are small semicolon-separated texts whose header decides the
column order, which differs between files. Spark's CSV reader binds columns by
position, so each file is read whole (``wholetext``), split into lines with
``posexplode`` and every line is bound to its own file's header by name. The
result has the same shape as the landed feed tables: ``source_file``,
``line_no`` (header = line 1) and one text column per known name, NULL when the
header lacks it. A file must fit in one task, which landed five-minute files
always do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crema.operators.feeds import CLEANING_COMPOSITES, FEEDS, FeedSpec
from crema.operators.files import header_names

MANIFEST_ENTRY = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("source_lastwrite_utc", T.TimestampNTZType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("bronze_path", T.StringType()),
    T.StructField("bronze_name", T.StringType()),
    T.StructField("copied_utc", T.TimestampNTZType()),
])

MANIFEST = T.StructType([
    T.StructField("created_utc", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("file_count", T.IntegerType()),
    T.StructField("files", T.ArrayType(MANIFEST_ENTRY)),
    T.StructField("completed_utc", T.TimestampNTZType()),
])


def raw_columns(spec: FeedSpec) -> list[str]:
    extra = list(CLEANING_COMPOSITES) if spec.category == "Cleaning_History" else []
    return list(spec.columns) + extra


def _relative(path_col, root: str | None):
    """The part of a file URI after ``root`` (whose scheme, if any, is ignored)."""
    if not root:
        return path_col
    from urllib.parse import urlparse

    prefix = urlparse(root).path.rstrip("/") + "/"
    at = F.instr(path_col, prefix)
    return F.when(at > 0, path_col.substr(at + len(prefix), F.lit(1 << 30))).otherwise(path_col)


def read_feed_files(spark: SparkSession, spec: FeedSpec, paths: str | list[str], root: str | None = None) -> DataFrame:
    """Raw lines of feed files bound to each file's header, as text columns.

    ``root`` is stripped from the file paths so that ``source_file`` matches the
    relative bronze paths (``bronze/<site>/<category>/<name>``).
    """
    files = spark.read.text(paths, wholetext=True).select(
        _relative(F.col("_metadata.file_path"), root).alias("source_file"), F.col("value"))
    # The header is parsed from the same row as the file's lines, so binding
    # needs no join (and no shuffle): a file's lines never leave its task.
    with_header = files.select(
        "source_file",
        header_names(F.regexp_replace(F.substring_index(F.col("value"), "\n", 1), "\r$", "")).alias("names"),
        "value")
    lines = with_header.select("source_file", "names",
                               F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line"))
    lines = lines.withColumn("line", F.regexp_replace("line", "\r$", ""))
    body = lines.where((F.col("pos") > 0) & (F.col("line") != ""))
    # Values are found by their place in the header: a header may repeat a name, and the first one counts.
    values = F.split("line", ";")
    return body.select("source_file", (F.col("pos") + 1).cast("int").alias("line_no"), *[
        F.get(values, F.array_position("names", c) - 1).alias(c) for c in raw_columns(spec)])


def read_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Files under ``root`` with their bytes: ``bronze_path`` (below the root), size, modification time and ``content``."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob).load(root)
    return found.select(_relative(F.col("path"), root).alias("bronze_path"), F.col("length").alias("size_bytes"),
                        F.col("modificationTime").cast("timestamp_ntz").alias("modified_utc"), "content")


def unreadable(content: Column) -> Column:
    """Why a file's bytes can't be cleaned, or null."""
    return F.when(~F.is_valid_utf8(content.cast("string")), F.lit("not_utf8"))


def record_lines(content: Column) -> Column:
    """The records after a file's header, in file order; none if the file is unreadable."""
    lines = F.filter(F.split(content.cast("string"), "\r?\n"), lambda line: line != "")
    return F.when(unreadable(content).isNull() & (F.size(lines) > 1), F.slice(lines, 2, F.greatest(F.size(lines), F.lit(1)))).otherwise(
        F.array().cast("array<string>"))


def quoted_fields(line: Column) -> Column:
    """Fields of a line that may be quoted: separators inside quotes belong to the field, doubled quotes are one."""
    parts = F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(';("[^"]*+(?:""[^"]*+)*+"|[^;]*+)'), 1)
    return F.transform(parts, lambda p: F.when(
        p.startswith('"'), F.replace(p.substr(F.lit(2), F.length(p) - 2), F.lit('""'), F.lit('"'))).otherwise(p))


#: Streams take files however old they are; by default, files over a week older than the newest are passed over.
ANY_AGE = "36500d"


def stream_files(spark: SparkSession, folder: str, glob: str = "*.dat", files_per_batch: int | None = None) -> DataFrame:
    """Files as they arrive under a folder, each once, with their bytes."""
    reader = (spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
              .option("recursiveFileLookup", "true").option("pathGlobFilter", glob).option("maxFileAge", ANY_AGE))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder).select(_relative(F.col("path"), folder).alias("source_file"), "content")


def file_records(files: DataFrame, columns: list[str]) -> DataFrame:
    """The records of whole files (``source_file``, ``content``), bound to each file's header.

    ``record_no`` counts a file's records from 1; a column that the header lacks is null. An unreadable
    file gives one row without a record, whose ``reason`` tells why.
    """
    text, bad = F.col("content").cast("string"), unreadable(F.col("content"))
    lines = F.when(bad.isNotNull(), F.array(F.lit(None).cast("string"))).otherwise(record_lines(F.col("content")))
    # What holds for a whole file is worked out before its lines become rows, not again for each of them.
    whole = files.select("source_file", header_names(F.get(F.split(text, "\r?\n", 2), F.lit(0))).alias("names"), bad.alias("reason"),
                         lines.alias("lines"))
    rows = whole.select("source_file", "names", "reason", F.posexplode("lines").alias("pos", "line"))
    fields = rows.select("source_file", F.when(F.col("reason").isNull(), F.col("pos") + 1).cast("long").alias("record_no"), "names",
                         "reason", quoted_fields(F.col("line")).alias("fields"))
    return fields.select("source_file", "record_no", *(F.get("fields", F.array_position("names", c) - 1).alias(c) for c in columns), "reason")


def list_files(spark: SparkSession, root: str, glob: str = "*.dat") -> DataFrame:
    """Files under ``root`` with size and modification time; contents are not read."""
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
              .option("pathGlobFilter", glob).load(root))
    return listed.select(
        _relative(F.col("path"), root).alias("source_path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_utc"),
    )


def read_bronze_files(spark: SparkSession, root: str) -> DataFrame:
    """The landed-file table: relative path, size, modification time and raw header line."""
    listing = list_files(spark, root)
    heads = spark.read.text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.dat").select(
        _relative(F.col("_metadata.file_path"), root).alias("source_path"),
        F.regexp_replace(F.substring_index(F.col("value"), "\n", 1), "\r$", "").alias("header"))
    return listing.join(heads, "source_path").select(
        F.col("source_path").alias("bronze_path"), "size_bytes",
        F.col("modified_utc").alias("source_modified_utc"), "header")


def read_manifests(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Run manifests (one JSON document per file) with their path; a missing ``files`` is NULL."""
    docs = spark.read.schema(MANIFEST).option("multiLine", True).json(path)
    return docs.select(_relative(F.col("_metadata.file_path"), root).alias("manifest_path"), "*")


def read_feed(spark: SparkSession, category: str, root: str) -> DataFrame:
    """All landed files of one feed under a bronze root, as a raw feed table."""
    return read_feed_files(spark, FEEDS[category], f"{root.rstrip('/')}/bronze/*/{category}/*.dat", root)
