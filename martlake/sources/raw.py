"""Readers for the raw inputs: one Parquet (or CSV) file per table in a source folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.schemas import RAW_SCHEMAS


SOURCE_FORMATS = ("parquet", "csv")


def raw_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared schema (no inference, columns by name).

    ``fmt="csv"`` reads ``<name>.csv`` (a file or a folder of part files) with a
    header row, casting each column by its header name.
    """
    if fmt == "csv":
        return csv_ingest(spark, raw_path(source_dir, name, "csv"), RAW_SCHEMAS[name])
    if fmt != "parquet":
        raise ValueError(f"unknown source format {fmt!r}; use one of {SOURCE_FORMATS}")
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(source_dir, name))


def read_raw_tables(spark: SparkSession, source_dir: str, names=None) -> dict[str, DataFrame]:
    names = names or list(RAW_SCHEMAS)
    return {n: read_raw(spark, source_dir, n) for n in names}


def csv_ingest(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV file with a header row.

    With a schema, every column is read as text and cast by *header name*, so
    a file whose columns come in another order still loads correctly (Spark
    would otherwise apply a CSV schema by position).  A column that the schema
    names but the file lacks raises ``ValueError``.  Without a schema the types
    are inferred, which needs an extra pass and is meant for unknown files only.

    Quoted text may hold commas, doubled quotes and line breaks.  A line break
    can only be told from a row's end by reading a file from its start, so each
    file is read by one task: deliver large tables as a folder of many files.
    """
    reader = (spark.read.option("header", "true").option("mode", "PERMISSIVE")
              .option("quote", '"').option("escape", '"').option("multiLine", "true")
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    text = reader.option("inferSchema", "false").csv(path)
    absent = [field.name for field in schema.fields if field.name not in text.columns]
    if absent:
        raise ValueError(f"{path} lacks the columns {', '.join(absent)}")
    cols = []
    for field in schema.fields:
        source = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            cols.append(source.cast("string").alias(field.name))
        else:
            cols.append(F.trim(source.cast("string")).try_cast(field.dataType).alias(field.name))
    return text.select(*cols)


def missing_inputs(spark: SparkSession, source_dir: str, names, fmt: str = "parquet") -> list[str]:
    """Names of raw inputs that do not exist under ``source_dir``.

    Resolving a read with a declared schema checks that its path exists
    without reading any rows, on any file system Spark can reach.
    """
    missing = []
    for name in names:
        try:
            reader = spark.read.schema(RAW_SCHEMAS[name])
            path = raw_path(source_dir, name, fmt)
            if fmt == "csv":
                reader.option("header", "true").csv(path)
            else:
                reader.parquet(path)
        except AnalysisException:
            missing.append(name)
    return missing
