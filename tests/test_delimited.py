"""Delimited text written by the standard library comes back value by value."""

from __future__ import annotations

import csv
import math
from datetime import datetime

import pytest
from pyspark.sql import types as T

from riskframe.sources.delimited import read_delimited

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name, full", T.StringType()),
                       T.StructField("amount", T.DoubleType()), T.StructField("count", T.IntegerType()),
                       T.StructField("at", T.TimestampType())])
TEXTS = [None, "", " ", "a,b\tc", 'say "hi"', '"', '""', "line\nbreak\r\nand\rmore", "back\\slash\\", "\\\"", "É  ", "n/a", "NULL", "#x", "'",
         "\n", "NaN", "0012", "x" * 200_000, "\ttab", " "]
NUMBERS = [0.1 + 0.2, None, math.nan, -0.0, 1e-300, 1.7976931348623157e308, math.inf, 5.0]


def rows() -> list[tuple]:
    return [(k - 3, text, NUMBERS[k % len(NUMBERS)], None if k % 3 else k, datetime(2020, 1, 2, 3, 4, 5, k * 111) if k % 4 else None)
            for k, text in enumerate(TEXTS + TEXTS[:2])]


@pytest.mark.parametrize("separator,files", [(",", 1), ("\t", 1), (",", 4), ("|", 3)])
def test_every_value_comes_back(spark, tmp_path, separator, files):
    order = [2, 1, 0, 3, 4]
    for part in range(files):
        with open(tmp_path / f"part{part}.csv", "w", newline="", encoding="utf-8") as out:
            writer = csv.writer(out, delimiter=separator, quoting=csv.QUOTE_NOTNULL, lineterminator="\n")
            writer.writerow([SCHEMA.names[k] for k in order])
            writer.writerows([r[k] for k in order] for r in rows()[part::files])
    df = read_delimited(spark, str(tmp_path), SCHEMA, "id", separator)
    assert [f.dataType.simpleString() for f in df.schema] == ["bigint", "string", "double", "double", "timestamp"]
    assert [f.metadata for f in df.schema] == [{}, {"categorical": True}, {}, {}, {}]
    expected = [(i, t, a, None if c is None else float(c), at) for i, t, a, c, at in rows()]
    assert sorted(map(repr, map(tuple, df.collect()))) == sorted(map(repr, expected))


def test_a_value_of_another_type_stops_the_job(spark, tmp_path):
    (tmp_path / "a.csv").write_text('"id","name, full","amount","count","at"\n1,a,ten,2,\n')
    with pytest.raises(Exception, match="ten"):
        read_delimited(spark, str(tmp_path), SCHEMA, "id").collect()
