"""Readers for the raw extracts of the order desk.

Each extract is one file per source entity, in Parquet or in comma-separated text
with a header. Columns are found by header name and given fixed types: keys as
64-bit integers, everything else as text. A missing extract is reported and read as
an empty table, so a load can go on without it.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import clean_text
from ..schemas import RAW_SCHEMAS
from ..session import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Extract:
    """One raw input: the file stem it is delivered under and its schema."""

    stem: str
    schema_name: str


# The extracts a load reads, by role, and the file names they are delivered under.
EXTRACTS: dict[str, Extract] = {
    "customers": Extract("shoppers", "customers"),
    "products": Extract("products", "products"),
    "orders": Extract("order_headers", "orders"),
    "order_details": Extract("order_details", "order_details"),
    "late_order_details": Extract("late_order_details", "order_details"),
    "customer_updates": Extract("shopper_updates", "customers"),
    "product_updates": Extract("product_updates", "products"),
    "customer_deliveries": Extract("shopper_deliveries", "dated_customers"),
    "product_deliveries": Extract("product_deliveries", "dated_products"),
    "sources": Extract("source_registry", "sources"),
}


class MissingColumnError(ValueError):
    """An extract lacks a column the load needs."""


def _read_key(text: Column, name: str, origin: str) -> Column:
    """A key delivered as text: `7` and `7.0` are 7; text that is not a whole number stops the load."""
    number = text.try_cast("decimal(38,10)")
    whole = F.when(number == F.floor(number), number.try_cast("bigint"))
    message = F.concat(F.lit(f"{origin}: {name} is not a whole number: "), text)
    return F.when(text.isNotNull(), F.coalesce(whole, F.raise_error(message).cast("bigint")))


def conform_columns(df: DataFrame, schema: T.StructType, origin: str = "input") -> DataFrame:
    """Select the schema's columns by name, in order, with the schema's types.

    Key columns delivered as text are cleaned first and must hold integers; other
    columns are read as text whatever their stored type.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{origin} lacks column(s) {', '.join(missing)}")
    stored = dict(df.dtypes)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.LongType) and stored[f.name] == "string":
            c = _read_key(clean_text(c), f.name, origin)
        elif isinstance(f.dataType, T.StringType) and stored[f.name] != "string":
            c = c.cast("string")
        else:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(cols)


def empty_extract(spark: SparkSession, role: str) -> DataFrame:
    """An empty table with the extract's schema."""
    return spark.createDataFrame([], RAW_SCHEMAS[EXTRACTS[role].schema_name])


FILE, RECORD, FIELDS = "_csv_file", "_csv_record", "_csv_fields"
CSV_OPTIONS = {"header": True, "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": RECORD, "columnPruning": False}


def csv_files(spark: SparkSession, path: str) -> list[str]:
    """The data files at `path`, a file or a folder of files; none, if nothing is there."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(hadoop):
        return []
    found = [f.getPath() for f in files.listStatus(hadoop) if f.isFile() and f.getLen()]
    return sorted(str(f.toString()) for f in found if not f.getName().startswith(("_", ".")))


def read_csv_records(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = True) -> DataFrame | None:
    """Every record of the comma-separated files at `path`, with its file; None when there is no file.

    Columns are found by the header of each file, as text. A record with more or fewer fields than
    its header has none of its values read into a column: it is kept whole, with the number of
    fields it has too many (or, below zero, too few). A header that lacks a column of `schema` fails, naming the file.
    """
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file in csv_files(spark, path):
        header = spark.read.csv(file, header=True, escape='"', multiLine=multiline, inferSchema=False).columns
        if missing := [f.name for f in schema if f.name not in header]:
            raise MissingColumnError(f"{file} lacks column(s) {', '.join(missing)}")
        by_header.setdefault(tuple(header), []).append(file)
    frames = []
    for header, files in by_header.items():
        read = spark.read.schema(csv_schema(header)).options(**CSV_OPTIONS, multiLine=multiline)
        frames.append(fit_records(read.csv(files), header, schema))
    return reduce(DataFrame.unionByName, frames) if frames else None


def csv_schema(header: Sequence[str]) -> T.StructType:
    """The columns of a header as text, and the text of a record that does not fit them."""
    return T.StructType([T.StructField(c, T.StringType()) for c in (*header, RECORD)])


def fit_records(read: DataFrame, header: Sequence[str], schema: T.StructType) -> DataFrame:
    """The `schema` columns of records read with `csv_schema`; those that don't fit the header are kept whole."""
    whole = F.col(RECORD).isNull()
    # Fields are counted by the commas outside quotes.
    commas = F.regexp_replace(F.regexp_replace(RECORD, r'"([^"]|"")*"', ""), "[^,]", "")
    columns = [F.when(whole, F.col(f.name)).alias(f.name) for f in schema]
    # Spark reads no records for their text alone, so the text refers to a column, of which it takes nothing.
    nothing = F.coalesce(F.substring(schema[0].name, 1, 0), F.lit(""))
    fields = F.when(~whole, F.length(commas) + 1 - len(header)).alias(FIELDS)
    return read.select(*columns, F.concat(RECORD, nothing).alias(RECORD), fields, F.col("_metadata.file_path").alias(FILE))


def damaged_records(records: DataFrame) -> DataFrame:
    """The records of `read_csv_records` that do not fit their header, as found: `File`, `Record`, `Outcome`."""
    outcome = F.when(F.col(FIELDS) > 0, "too_many_fields").otherwise("too_few_fields")
    return records.where(F.col(RECORD).isNotNull()).select(
        F.col(FILE).alias("File"), F.col(RECORD).alias("Record"), outcome.alias("Outcome")
    )


def sound_records(records: DataFrame, stop: bool = True) -> DataFrame:
    """The records that fit their header; the first other one stops the job, unless `stop` is off."""
    damaged = F.col(RECORD).isNotNull()
    if stop:
        message = F.concat(F.col(FILE), F.lit(": a record does not have the fields of the header: "), F.col(RECORD))
        damaged = F.when(damaged, F.raise_error(message).cast("boolean")).otherwise(F.lit(False))
    return records.where(~damaged).drop(FILE, RECORD, FIELDS)


def try_read_extract(
    spark: SparkSession, source_dir: str, role: str, csv_multiline: bool = True
) -> DataFrame | None:
    """The extract of `role` in `source_dir`, or None when no file is delivered.

    Parquet (`<stem>.parquet`) is preferred; comma-separated text (`<stem>.csv`, a file or a
    folder) is read with a header and doubled-quote escapes, and with quoted line breaks unless
    `csv_multiline` is off (a multi-line file cannot be split between tasks, so
    turn it off for large files known to hold none). A record with more or fewer fields than the
    header stops the load.
    """
    extract = EXTRACTS[role]
    schema = RAW_SCHEMAS[extract.schema_name]
    base = source_dir.rstrip("/") + "/" + extract.stem
    try:
        return conform_columns(spark.read.parquet(base + ".parquet"), schema, base + ".parquet")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
    records = read_csv_records(spark, base + ".csv", schema, csv_multiline)
    return None if records is None else conform_columns(sound_records(records), schema, base + ".csv")


# A scan split into fewer parts than half of this (and of the cores) is re-chunked. Such
# an input is small or unsplittable, so copying it is cheap next to the parallel
# cleaning it buys; a large, well-split input is never copied.
COARSE_SCAN_PARTITIONS = 64


def delivery_id(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and modification times of the files that match `path`.

    It changes whenever a delivery is replaced or added to, and is '' where there is no file.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    seen = []
    for match in files.globStatus(hadoop) or []:
        found = files.listFiles(match.getPath(), True)
        while found.hasNext():
            f = found.next()
            seen.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(seen)).encode()).hexdigest()[:16] if seen else ""


def spread(df: DataFrame) -> DataFrame:
    """Re-chunk an extract whose scan is too coarse to keep the cores busy.

    An extract delivered as one unsplittable file (one Parquet row group, a
    multi-line CSV) would otherwise be cleaned by a single task: even after a
    repartition, the optimizer pushes the cleaning filters down into that one scan
    task. So such an extract is written once, in up to `COARSE_SCAN_PARTITIONS`
    files, to the shared scratch folder and read from there. A scan that keeps half of
    the cores busy, as for a folder of many files or a large splittable file, is used
    as it is: a copy would cost more than it saves.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() >= min(cores, COARSE_SCAN_PARTITIONS):
        return df
    return materialize(df.repartition(min(cores, COARSE_SCAN_PARTITIONS)), "extracts")


def read_extract(spark: SparkSession, source_dir: str, role: str, csv_multiline: bool = True) -> DataFrame:
    """The extract of `role`, or an empty table (with a warning) when it is missing."""
    df = try_read_extract(spark, source_dir, role, csv_multiline)
    if df is None:
        log.warning("no %s extract found in %s; its table stays empty", EXTRACTS[role].stem, source_dir)
        return empty_extract(spark, role)
    return spread(df)
