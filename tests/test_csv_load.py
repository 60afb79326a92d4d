"""The checked CSV load, on lines made up for the tests and on the delivered lines."""

from __future__ import annotations

from pyspark.sql import types as T

from sparkmart.plans.profiling import run_shop_csv_load
from sparkmart.sources import checked_csv, read_csv

SCHEMA = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.DoubleType())])
LINES = {
    "1,2.5": (1, 2.5, None),
    ' "7" , " 3 "': (7, 3.0, None),
    ",": (None, None, None),
    '"",4': (None, 4.0, None),
    "-1,-0.5": (-1, -0.5, None),
    '5,"2,5"': (None, None, "b"),
    "1h,x": (None, None, "a"),
    "99999999999,1": (None, None, "a"),
    "1,1e5": (None, None, "b"),
    "1,.5": (None, None, "b"),
    "1," + "9" * 400: (None, None, "b"),
    "1,2,3": (None, None, "cells"),
    "1": (None, None, "cells"),
    '1,"2': (None, None, "cells"),
    '12",1': (None, None, "a"),
    "1.0,2": (None, None, "a"),
}


def test_cells_are_checked_against_their_types(spark):
    lines = spark.createDataFrame([(x,) for x in [*LINES, "a,b", "", "   "]], "line string")
    assert {r.line: (r.a, r.b, r.problem) for r in checked_csv(lines, SCHEMA).collect()} == LINES


def test_malformed_lines_go_to_quarantine(spark, sf001, scratch):
    loaded = run_shop_csv_load(spark, sf001, f"{scratch}/quarantine")
    bad = loaded.where("problem is not null")
    assert 0 < bad.count() == spark.read.parquet(f"{scratch}/quarantine").count() < loaded.count()


def test_csv_file_with_a_declared_schema(spark, scratch):
    """Typed columns, an empty cell as NULL, and a value that does not fit its type as NULL; without a schema, inferred types."""
    path = f"{scratch}/shops.csv"
    with open(path, "w") as file:
        file.write('a,b\n1,2.5\n"3",\nx,4\n')
    assert [tuple(r) for r in read_csv(spark, path, SCHEMA).collect()] == [(1, 2.5), (3, None), (None, 4.0)]
    assert read_csv(spark, path).dtypes == [("a", "string"), ("b", "double")]
