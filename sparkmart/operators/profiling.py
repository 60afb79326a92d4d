"""Column profiling: schema and null counts, summary statistics, correlations and histograms.

Each profile is one aggregation pass over the table (map-side partial aggregates, a single small
result per column); results are turned into rows with ``unpivot``/``inline`` on the executors.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOAT_TYPES = (T.DoubleType, T.FloatType)


def _present(df: DataFrame, c: str, schema: T.StructType | None = None) -> Column:
    """The column with NaN read as NULL (for floating columns)."""
    field = (schema or df.schema)[c]
    col = F.col(c)
    if isinstance(field.dataType, _FLOAT_TYPES):
        return F.nanvl(col, F.lit(None).cast(field.dataType))
    return col


def _present_values(df: DataFrame, cols: Sequence[str], prefix: str = "_c") -> DataFrame:
    """``cols`` as doubles named ``<prefix><i>``, NaN read as NULL."""
    schema = df.schema
    return df.select(*[_present(df, c, schema).cast("double").alias(f"{prefix}{i}") for i, c in enumerate(cols)])


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: type name, row count, non-null and null counts (NaN counts as null)."""
    cols = df.columns
    schema = df.schema
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(_present(df, c, schema)).alias(f"_nn{i}") for i, c in enumerate(cols)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(schema[c].dataType.simpleString()).alias("data_type"),
                F.col(f"_nn{i}").alias("non_null_count"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return agg.select(F.col("_rows").alias("row_count"), F.inline(entries)).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "data_type",
        "row_count",
        "non_null_count",
        (F.col("row_count") - F.col("non_null_count")).alias("null_count"),
    )


def describe_numeric(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample deviation, min, interpolated quartiles and max of each column."""
    return describe_tables([(table_name, df, cols)])


def describe_tables(tables: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """``describe_numeric`` of several tables (name, rows, columns) at once.

    Quartiles are exact (linear interpolation between order statistics at q * (n - 1)) and are
    computed by ``exact_quantiles``, which never gathers a column's values into one group. A column
    without values has count 0 and NULL statistics.
    """
    spark, ranges = tables[0][1].sparkSession, 8
    named = [_long_values(df, cols).select(F.concat(F.lit(f"{i} "), "column_name").alias("measure"), "value") for i, (_, df, cols) in enumerate(tables)]
    long = reduce(DataFrame.unionAll, named)
    found = long.groupBy("measure").agg(
        F.count("value"), F.avg("value"), F.stddev_samp("value"), F.min("value"), F.max("value"), _borders("value", ranges)
    )
    # One row per column, with its borders.
    stats = {r[0]: r[1:] for r in found.collect()}
    quartiles = _at_positions(long, "measure", "value", {m: s[-1] for m, s in stats.items()}, (0.25, 0.5, 0.75), ranges)
    rows = [(f"{i} {c}", name, c, *stats.get(f"{i} {c}", (0, None, None, None, None))[:5]) for i, (name, _, cols) in enumerate(tables) for c in cols]
    measures = spark.createDataFrame(
        rows, "measure string, table_name string, column_name string, count bigint, mean double, std double, min double, max double"
    )
    return measures.join(quartiles, "measure", "left").select(
        "table_name",
        "column_name",
        "count",
        "mean",
        "std",
        "min",
        F.col("q0").alias("p25"),
        F.col("q1").alias("p50"),
        F.col("q2").alias("p75"),
        "max",
    )


def exact_quantiles(long: DataFrame, key: str, value: str, probs: Sequence[float], ranges: int = 8) -> DataFrame:
    """Exact quantiles of ``value`` per ``key`` as columns q0, q1, ... (one per entry of ``probs``).

    A quantile q sits at position h = q * (n - 1) of the sorted non-NULL values and is
    interpolated linearly between the values at floor(h) and ceil(h).

    The values of a key are never gathered. Approximate quantiles cut them into ``ranges`` squared
    value ranges, and counting each range tells which of them hold the wanted positions. Only the
    values of those are shuffled (counted by value first, so a value repeated on a third of the rows
    is one row) and sorted, each range in its own task. Borders and counts, at most ``ranges``
    squared numbers per key, are read while the query is built; where the borders lie affects how
    even the ranges are, not the result. Keys are meant to be few, such as column names.
    """
    found = long.where(F.col(value).isNotNull()).groupBy(key).agg(_borders(value, ranges))
    return _at_positions(long, key, value, dict(map(tuple, found.collect())), probs, ranges)


def _borders(value: str, ranges: int) -> Column:
    """Aggregate: approximate quantiles that cut the values into ``ranges`` squared ranges."""
    return F.percentile_approx(value, [i / ranges**2 for i in range(1, ranges**2)], 10 * ranges**2)


def _at_positions(
    long: DataFrame, key: str, value: str, borders: dict[object, list[float]], probs: Sequence[float], ranges: int
) -> DataFrame:
    """``exact_quantiles`` with the borders of each key's value ranges."""
    spark, kind = long.sparkSession, long.schema[key]
    present = long.where(F.col(value).isNotNull()).select(key, F.col(value).alias("_value"))
    cuts = spark.createDataFrame(list(borders.items()), T.StructType([kind, T.StructField("_cuts", T.ArrayType(long.schema[value].dataType))]))

    def passed(places: list[Column]) -> Column:
        return reduce(Column.__add__, [F.when(F.get("_cuts", at) <= F.col("_value"), 1).otherwise(0) for at in places])

    # Borders not above the value: every ranges-th one is compared first, then those that follow the last one passed.
    coarse = present.join(F.broadcast(cuts), key).withColumn("_coarse", passed([F.lit(ranges * i - 1) for i in range(1, ranges)]))
    part = F.col("_coarse") * ranges + passed([F.col("_coarse") * ranges + i for i in range(ranges - 1)])
    sizes: dict = defaultdict(dict)
    for name, number, size in coarse.groupBy(key, part.alias("_part")).count().collect():
        sizes[name][number] = size

    wanted = []
    for name, counted in sizes.items():
        counts = sorted(counted.items())
        before = [0, *accumulate(size for _, size in counts)]
        for i, q in enumerate(probs):
            h = q * (before[-1] - 1)
            for rank in {math.floor(h), math.ceil(h)}:
                at = bisect_right(before, rank) - 1
                number = counts[at][0]
                low, high = ([None, *borders[name], None][number + j] for j in (0, 1))
                wanted.append((name, number, low, high, i, h, rank - before[at]))
    border = long.schema[value].dataType.simpleString()
    fields = T.StructType([kind, *T.StructType.fromDDL(f"_part int, _low {border}, _high {border}, _i int, _h double, _rank bigint")])
    ranks = spark.createDataFrame(wanted, fields)

    inside = (F.col("_low").isNull() | (F.col("_value") >= F.col("_low"))) & (F.col("_high").isNull() | (F.col("_value") < F.col("_high")))
    needed = ranks.select(key, "_part", "_low", "_high").distinct()
    counted = present.join(F.broadcast(needed), key).where(inside).groupBy(key, "_part", "_value").agg(F.count(F.lit(1)).alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy(key, "_part").orderBy("_value"))
    placed = counted.withColumn("_upto", upto).join(F.broadcast(ranks.drop("_low", "_high")), [key, "_part"])
    picked = placed.where((F.col("_rank") >= F.col("_upto") - F.col("_n")) & (F.col("_rank") < F.col("_upto")))
    low, high, h = F.min("_value"), F.max("_value"), F.any_value("_h")
    q = F.when(low == high, low).otherwise((F.ceil(h) - h) * low + (h - F.floor(h)) * high)
    per_prob = picked.groupBy(key, "_i").agg(q.alias("_q"))
    return per_prob.groupBy(key).agg(*[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(f"q{i}") for i in range(len(probs))])


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value) rows of the non-null values of ``cols``, as doubles."""
    schema = df.schema
    wide = df.select(*[_present(df, c, schema).cast("double").alias(c) for c in cols])
    return wide.unpivot([], list(cols), "column_name", "value").where(F.col("value").isNotNull())


def pearson(x: Column, y: Column) -> Column:
    """Aggregate: Pearson r over rows where both are non-null; NULL when either side is constant
    there or fewer than two rows remain."""
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x)
    ys = F.when(both, y)
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))


def target_correlations(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Pearson correlation of each feature with the target, all in one aggregation."""
    vals = _present_values(df, list(features) + [target])
    t = F.col(f"_c{len(features)}")
    agg = vals.agg(*[pearson(F.col(f"_c{i}"), t).alias(f"_r{i}") for i in range(len(features))])
    entries = F.array(
        *[F.struct(F.lit(f).alias("feature"), F.col(f"_r{i}").alias("correlation")) for i, f in enumerate(features)]
    )
    return agg.select(F.inline(entries))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(a, b, r) for every ordered pair of columns, a = b included; r(a, b) = r(b, a) exactly.

    Each row is expanded into its unordered column pairs inside one codegen'd stage and the pairs
    are aggregated by pair id with map-side partial aggregation, so only one small state per pair
    and partition is shuffled. The work is rows x pairs, as for any all-pairs correlation.
    """
    k = len(cols)
    pairs = ", ".join(
        f"named_struct('i', {i}, 'j', {j}, 'x', _c{i}, 'y', _c{j})" for i in range(k) for j in range(i, k)
    )
    expanded = _present_values(df, cols).selectExpr(f"inline(array({pairs}))")
    x, y = F.col("x"), F.col("y")
    per_pair = expanded.groupBy("i", "j").agg(
        F.when(F.col("i") == F.col("j"), _self_r(x)).otherwise(pearson(x, y)).alias("r")
    )
    names = F.array(*[F.lit(c) for c in cols])
    mirrored = per_pair.where(F.col("i") != F.col("j")).select(
        F.col("j").alias("i"), F.col("i").alias("j"), "r"
    )
    both = per_pair.unionByName(mirrored).select(F.col("i").alias("p"), F.col("j").alias("q"), "r")
    return both.select(
        F.element_at(names, F.col("p") + 1).alias("a"),
        F.element_at(names, F.col("q") + 1).alias("b"),
        "r",
    )


def _self_r(x: Column) -> Column:
    """r(a, a): 1 unless the column is constant or has fewer than two values."""
    sd = F.stddev_samp(x)
    return F.when(sd > 0, F.lit(1.0)).otherwise(F.lit(None).cast("double"))


def histogram(df: DataFrame, table_name: str, cols: Sequence[str], bins: int = 100) -> DataFrame:
    """Equal-width histogram per column over [min, max]; the last bin is closed. Empty bins are
    emitted with count 0; a constant column emits only bin 1 with every value.

    Plan: one aggregation for the ranges (one row per column), joined back by column name as a
    broadcast of at most ``len(cols)`` rows; one aggregation for the counts; the bin grid is
    ``len(cols) * bins`` rows generated from the ranges.
    """
    long = _long_values(df, cols)
    ranges = long.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    ranges = ranges.withColumn("w", width)
    near = F.floor((F.col("value") - F.col("lo")) / F.col("w")) + F.lit(1)
    # The division may round to the bin beside the right one; the emitted edges decide.
    above = (F.col("value") >= F.col("lo") + near * F.col("w")).cast("int")
    below = (F.col("value") < F.col("lo") + (near - F.lit(1)) * F.col("w")).cast("int")
    idx = F.least(near + above - below, F.lit(bins))
    binned = long.join(F.broadcast(ranges), "column_name").select(
        "column_name", F.when(F.col("w") > 0, idx).otherwise(F.lit(1)).cast("int").alias("bin")
    )
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select(
        "column_name",
        "lo",
        "w",
        F.explode(
            F.when(F.col("w") > 0, F.sequence(F.lit(1), F.lit(bins))).otherwise(F.array(F.lit(1)))
        ).alias("bin"),
    )
    out = grid.join(counts, ["column_name", "bin"], "left")
    return out.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "bin",
        (F.col("lo") + (F.col("bin") - F.lit(1)) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )
