"""Reading input tables with a declared schema.

A folder of tables holds one ``<name>.parquet`` (or ``<name>.csv``) per table. Reads check the
file's own schema against the declared one before any data is scanned, so a missing or
mistyped column fails fast instead of silently turning into NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lapse.sources.schemas import TABLES


class SchemaMismatch(ValueError):
    """The stored table lacks a declared column or stores it with another type."""


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def check_schema(found: T.StructType, declared: T.StructType, where: str) -> None:
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(f"column {field.name} is {stored[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def _csv_reader(spark: SparkSession, schema: T.StructType):
    """Text fields are kept exactly, leading and trailing spaces included; an empty field is
    NULL, since plain CSV cannot tell an empty text from a missing one."""
    return (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def read_declared(spark: SparkSession, path: str, schema: T.StructType,
                  fmt: str = "parquet") -> DataFrame:
    """Read ``path`` and return exactly the declared columns, after checking their types.

    Parquet is checked against its footer. CSV files must have a header; its names are
    checked and the values parsed with the declared types, failing on a malformed value.
    """
    if fmt == "parquet":
        df = spark.read.parquet(path)
        check_schema(df.schema, schema, path)
        return df.select(*[f.name for f in schema.fields])
    if fmt == "csv":
        header = spark.read.option("header", True).csv(path).columns
        missing = [f.name for f in schema.fields if f.name not in header]
        if missing:
            raise SchemaMismatch(f"{path}: missing column(s) {', '.join(missing)}")
        as_text = T.StructType([T.StructField(c, T.StringType()) for c in header])
        df = _csv_reader(spark, as_text).csv(path)
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    raise ValueError(f"unsupported format {fmt}")


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One of the known input tables (members, payments, user_logs, churn_train, churn_score)."""
    return read_declared(spark, table_path(data_dir, name, fmt), TABLES[name], fmt)


def read_indexed_csv(spark: SparkSession, path: str, schema: T.StructType, index: str = "seq") -> DataFrame:
    """A headed CSV whose first column is a saved row index (often with an empty header),
    returned as ``index`` (BIGINT) followed by the declared columns. The index keeps the
    original row order available as a tie-break."""
    header = spark.read.option("header", True).csv(path).columns
    if not header:
        raise SchemaMismatch(f"{path}: no header")
    first = header[0]
    as_text = T.StructType([T.StructField(c, T.StringType()) for c in header])
    df = _csv_reader(spark, as_text).csv(path)
    missing = [f.name for f in schema.fields if f.name not in header[1:]]
    if missing:
        raise SchemaMismatch(f"{path}: missing column(s) {', '.join(missing)}")
    return df.select(df[first].cast("long").alias(index),
                     *[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
