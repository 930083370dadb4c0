"""File sources and sinks: CSV, Parquet, JSON, text corpora, and table replacement.

Readers return DataFrames and never collect; writers overwrite their target.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.functions.text import normalize_line_ends
from refinery.sources.csv_lines import NULL_TOKENS


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Headered CSV. Without a schema every column is text (types are decided by
    the cleaning step, not guessed); any of ``null_tokens`` reads as null.

    Spark's ``nullValue`` takes one token, so the other tokens are mapped to
    null after reading. A missing path is an error.
    """
    reader = spark.read.option("header", True).option("multiLine", False).option("escape", '"')
    df = reader.schema(schema).csv(path) if schema is not None else reader.csv(path)
    tokens = list(null_tokens)
    return df.select(
        *[
            F.when(~F.col(f.name).isin(tokens), F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A stored Parquet table; a missing path is an error."""
    return spark.read.parquet(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Whole-file JSON documents read with a fixed schema.

    Returns ``(records, bad_files)``: a file that does not parse yields no
    record and is listed with its path instead of stopping the read. Each file
    is one row of text; ``try_parse_json`` tells valid JSON from the rest and
    ``from_json`` types the valid documents.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.try_parse_json("value").isNotNull().alias("valid"),
        F.from_json("value", schema).alias("doc"),
    )
    bad = files.where(~F.col("valid")).select("path")
    good = files.where(F.col("valid")).select("doc.*")
    return good, bad


def _file_name(path: Column, part: str) -> Column:
    """A folder or file name of a path, with URL escapes undone; a name that holds no valid escapes stays as it is."""
    name = F.regexp_extract(path, part, 1)
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Folders listed and files scanned inside this block are dealt to tasks by the thousand, not by the dozen.

    Spark counts every file as 4 MB when it fills tasks and lists up to 10,000
    folders in a task each. With small files, starting those tasks takes longer
    than reading. Settings of the session are restored at the end.
    """
    settings = {"spark.sql.files.openCostInBytes": "32k", "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _listed_files(found: DataFrame, block: int = 10_000) -> DataFrame:
    """``file_path`` of every file that Spark listed for a scan, as in ``_metadata.file_path``.

    ``DataFrame.inputFiles`` fetches one path per call to the JVM; here a call
    fetches a block of them, which is split again on the executors.
    """
    spark = found.sparkSession
    join = spark.sparkContext._jvm.org.apache.hadoop.util.StringUtils.join
    paths = found._jdf.inputFiles()
    # The paths are URL-encoded, so none holds a line feed.
    blocks = [(join("\n", paths[i : i + block]),) for i in range(0, len(paths), block)]
    listed = spark.createDataFrame(blocks, "paths string").select(F.explode(F.split("paths", "\n")).alias("path"))
    # Only the listing writes out an empty host, as in file:///folder.
    return listed.select(F.regexp_replace("path", "^([^:/]+:)///", "$1/").alias("file_path"))


def read_corpus(spark: SparkSession, root: str, glob: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Every file under ``root`` as one document: ``(documents, files)``.

    Documents are ``group, doc_key, text``: folder name, file name and whole
    content. Names may be URL-escaped (``%2F``) where a file system can't hold
    them. Bytes that aren't valid UTF-8 are dropped, with any replacement
    characters, then line ends become LF. Files that can't be read are left out
    of the documents; ``files`` has ``group, doc_key, length`` of every file
    found, so that the missing ones can be told.

    The documents are built on ``files``: persist it to use both. Run them
    within ``many_small_files`` if the files are small.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("ignoreCorruptFiles", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    with many_small_files(spark):
        found = reader.load(root)

    def names(path: Column) -> list[Column]:
        return [_file_name(path, r"([^/]+)/[^/]+$").alias("group"), _file_name(path, r"([^/]+)$").alias("doc_key")]

    # Scans leave out empty files, but Spark's listing has them.
    sizes = found.select("_metadata.file_path", "length").unionByName(_listed_files(found).withColumn("length", F.lit(0).cast("bigint")))
    path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    files = sizes.groupBy("file_path").agg(F.max("length").alias("length")).select(*names(path), "length")
    text = F.replace(F.make_valid_utf8(F.col("content").cast("string")), F.lit("\ufffd"), F.lit(""))
    documents = found.select(*names(F.col("path")), normalize_line_ends(text).alias("text"))
    empty = files.where("length = 0").select("group", "doc_key", F.lit("").alias("text"))
    return documents.unionByName(empty), files


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Headered CSV, null as an empty field, quotes escaped by doubling, values untrimmed."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_json(df: DataFrame, path: str) -> None:
    """JSON Lines, UTF-8 text kept as is, null fields written."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def write_corpus(df: DataFrame, path: str, group: str = "group") -> None:
    """Documents stored as Parquet, one folder per group."""
    df.write.mode("overwrite").partitionBy(group).parquet(path)


def replace_tables(tables: Mapping[str, DataFrame], root: str, schemas: Mapping[str, T.StructType] | None = None) -> dict[str, DataFrame]:
    """Full refresh of a set of tables: conform each to its schema, overwrite, re-register.

    Every frame is conformed before anything is written, so a schema mismatch
    fails the refresh without touching the stored tables. Returns the stored
    tables, also registered as temporary views under their names.
    """
    conformed = {name: (df.to(schemas[name]) if schemas and name in schemas else df) for name, df in tables.items()}
    spark = next(iter(conformed.values())).sparkSession
    stored = {}
    for name, df in conformed.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        stored[name] = spark.read.parquet(f"{root}/{name}")
        stored[name].createOrReplaceTempView(name)
    return stored
