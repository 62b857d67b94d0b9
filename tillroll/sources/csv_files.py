"""CSV exchange of the customer summary and of labelled segments.

CSV loses types, so both directions use the declared schema, a header row,
and a NULL marker that differs from the empty string: a blank customer id is
written as "" and read back as '', a NULL as \\N and read back as NULL, and
leading zeros of ids survive because ids stay strings.  Reads fail on
malformed rows instead of silently nulling them.  (A text value equal to the
marker itself would read back as NULL; ids, labels and store names never
take that form.)
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.sources.schemas import CUSTOMER_SUMMARY

NULL_MARKER = "\\N"
SEGMENTS_SCHEMA = T.StructType(CUSTOMER_SUMMARY.fields + [T.StructField("cluster", T.IntegerType())])

_OPTIONS = {"header": "true", "nullValue": NULL_MARKER, "encoding": "UTF-8",
            "dateFormat": "yyyy-MM-dd",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).options(**_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).options(**_OPTIONS)
            .option("mode", "FAILFAST").option("enforceSchema", "false").csv(path))


def write_summary_csv(summary: DataFrame, path: str, replace: bool = False) -> None:
    """Write the 32 summary columns as a CSV folder with a header row."""
    write_csv(summary.select(*CUSTOMER_SUMMARY.fieldNames()), path,
              "overwrite" if replace else "errorifexists")


def read_summary_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, CUSTOMER_SUMMARY)


def segments_folder_name(started: datetime) -> str:
    return f"segments_{started.strftime('%Y%m%d_%H%M%S')}"


def write_segments_csv(segments: DataFrame, parent: str, started: datetime) -> str:
    """Write labelled rows to a new ``segments_yyyyMMdd_HHmmss`` folder under ``parent``.

    An existing folder is never overwritten; if the name is taken (two runs
    in one second), the next free second is used.  Returns the folder path.
    """
    stamp = started.replace(microsecond=0)
    for _ in range(3600):
        path = f"{parent.rstrip('/')}/{segments_folder_name(stamp)}"
        try:
            write_csv(segments.select(*SEGMENTS_SCHEMA.fieldNames()), path, "errorifexists")
            return path
        except AnalysisException as err:
            if "PATH_ALREADY_EXISTS" not in str(err) and "already exists" not in str(err):
                raise
            stamp += timedelta(seconds=1)
    raise RuntimeError(f"no free segments folder name under {parent}")


def read_segments_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, SEGMENTS_SCHEMA)
