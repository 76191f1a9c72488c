"""How far the values of features lie apart between groups of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repaycast.sources.store import stored_table


def feature_shifts(rows: DataFrame, features: list[str], groups: dict[str, Column],
                   comparisons: dict[str, tuple[str, str]]) -> DataFrame:
    """Compare groups of rows feature by feature: ``feature``, ``comparison``, ``loans``, ``base_loans`` and ``shift``.

    ``groups`` are conditions by name; ``comparisons`` name a group and the one it is compared with. The shift of a
    number (rounded to 6 places) is the largest difference between both groups' shares of rows with a value up to some
    x; that of a text is half the sum of the differences between their shares of each value. It is null if a group is
    empty. A missing number lies above every x; a missing text is a value of its own.

    Values are counted before they are shuffled, so a common value is one row per task, whatever its share.
    """
    flags = {g: F.coalesce(condition, F.lit(False)).cast("long") for g, condition in groups.items()}
    sizes = rows.select(*[flag.alias(g) for g, flag in flags.items()]).agg(
        *[F.coalesce(F.sum(g), F.lit(0)).alias(g) for g in groups]).first()
    is_text = lambda f: isinstance(rows.schema[f].dataType, T.StringType)
    numbers, texts = [f for f in features if not is_text(f)], [f for f in features if is_text(f)]

    def counted(names: list[str], value) -> DataFrame:
        long = rows.select(*[flag.alias(g) for g, flag in flags.items()],
                           F.posexplode(F.array(*[value(f) for f in names])).alias("number", "value"))
        return long.groupBy("number", "value").agg(*[F.sum(g).alias(g) for g in groups])

    def apart(a: str, b: str) -> Column:
        return F.abs(F.try_divide(F.col(a).cast("double"), F.lit(sizes[a])) - F.try_divide(F.col(b).cast("double"), F.lit(sizes[b])))

    parts = []
    if numbers:
        values = counted(numbers, lambda f: F.round(F.col(f).cast("double"), 6)).where("value IS NOT NULL")
        parts.append((numbers, running_sums(values, list(groups)), lambda c: F.max(c)))
    if texts:
        parts.append((texts, counted(texts, F.col), lambda c: F.least(F.sum(c) / 2, F.lit(1.0))))
    found = None
    for names, values, summary in parts:
        shifts = values.groupBy("number").agg(*[summary(apart(a, b)).alias(name) for name, (a, b) in comparisons.items()])
        listed = rows.sparkSession.createDataFrame(list(enumerate(names)), "number int, feature string")
        part = listed.join(shifts, "number", "left").drop("number")
        found = part if found is None else found.unionByName(part)
    # A feature without any value is the same in all groups.
    shift = lambda name, a, b: F.coalesce(F.col(name), F.lit(0.0)) if sizes[a] and sizes[b] else F.lit(None).cast("double")
    return found.select("feature", F.inline(F.array(*[
        F.struct(F.lit(name).alias("comparison"), F.lit(sizes[a]).cast("long").alias("loans"),
                 F.lit(sizes[b]).cast("long").alias("base_loans"), shift(name, a, b).alias("shift"))
        for name, (a, b) in comparisons.items()])))


def running_sums(values: DataFrame, counts: list[str]) -> DataFrame:
    """Turn the ``counts`` of each (``number``, ``value``) into sums over all values up to this one.

    The values of one number may be too many for a task. They are split into ranges; each range adds up its own rows and
    starts from the totals of the ranges before it.
    """
    ranged = stored_table(values.repartitionByRange("number", "value").withColumn("range", F.spark_partition_id()), "value_ranges")
    before = Window.partitionBy("number").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("number", "range").agg(*[F.sum(c).alias(c) for c in counts]).select(
        "number", "range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in counts])
    within = Window.partitionBy("number", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    return ranged.join(starts, ["number", "range"]).select(
        "number", "value", *[(F.sum(c).over(within) + F.col(f"{c}_before")).alias(c) for c in counts])
