"""CSV exchange keeps ids, blanks, NULLs and label text apart."""

from __future__ import annotations

from datetime import datetime

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import types as T

from tillroll.sources.csv_files import (SEGMENTS_SCHEMA, read_csv, segments_folder_name, write_csv,
                                         write_segments_csv)

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("typ", T.StringType()),
                       T.StructField("x", T.DoubleType())])


def test_round_trip_keeps_blank_null_and_text(spark, scratch):
    # Made-up ids and labels for the test, including a value that needs quoting.
    rows = [("007", "NA", None), (None, "Staff", 1.5), ("", "NA", None), ('a,"b"', "NULL", 0.1)]
    write_csv(spark.createDataFrame(rows, SCHEMA), f"{scratch}/out")
    back = sorted(read_csv(spark, f"{scratch}/out", SCHEMA).collect(), key=lambda r: str(r["id"]))
    assert sorted(map(tuple, back), key=lambda r: str(r[0])) == sorted(rows, key=lambda r: str(r[0]))


def test_malformed_rows_fail(spark, scratch):
    path = f"{scratch}/bad"
    os.makedirs(path)
    with open(f"{path}/part.csv", "w") as fh:  # made-up malformed file
        fh.write("id,typ,x\n007,NA,not-a-number\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv(spark, path, SCHEMA).collect()


def test_segments_folders_are_never_overwritten(spark, scratch):
    started = datetime(2025, 4, 1, 12, 0, 0)
    schema = SEGMENTS_SCHEMA
    rows = spark.createDataFrame([tuple([None] * (len(schema) - 1) + [0])], schema)
    first = write_segments_csv(rows, scratch, started)
    second = write_segments_csv(rows, scratch, started)
    assert first.endswith(segments_folder_name(started))
    assert second != first and second.endswith("segments_20250401_120001")


def test_summary_export_round_trips_exactly(spark, data_dir):
    from tillroll.plans import queries as q
    root = f"{data_dir}/odd"
    back = q.summary_csv_export(spark, root)
    original = q.customer_summary(spark, root)
    assert back.schema == original.schema
    assert original.exceptAll(back).count() == 0 and back.exceptAll(original).count() == 0
    assert back.where("customer_id = ''").count() > 0


def test_spaces_around_text_survive(spark, scratch):
    from tillroll.sources.csv_files import read_csv, write_csv
    rows = spark.createDataFrame([(" 12",), ("12 ",), ("",), (None,)], "customer_id string")
    write_csv(rows, f"{scratch}/spaces")
    found = [r[0] for r in read_csv(spark, f"{scratch}/spaces", rows.schema).collect()]
    assert sorted(found, key=str) == sorted([" 12", "12 ", "", None], key=str)
