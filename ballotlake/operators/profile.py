"""Table profiles and correlation matrices, each computed in one aggregation pass."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def profile_table(df: DataFrame, scopes: Mapping[str, Column | None]) -> DataFrame:
    """Row count and, per column, its type and non-null count, for each named scope.

    ``scopes`` maps a scope name to a row condition (None for all rows). Every
    scope and column is counted in a single aggregation; the one-row result is
    then unpivoted into (scope, column_name, data_type, rows, non_null).
    """
    aggs = []
    for s, cond in scopes.items():
        keep = F.lit(True) if cond is None else F.coalesce(cond, F.lit(False))
        aggs.append(F.count_if(keep).alias(f"{s}__rows"))
        for i, c in enumerate(df.columns):
            aggs.append(F.count(F.when(keep, F.col(c))).alias(f"{s}__{i}"))
    counts = df.agg(*aggs)
    entries = []
    for s in scopes:
        for i, field in enumerate(df.schema.fields):
            entries.append(
                F.struct(
                    F.lit(s).alias("scope"),
                    F.lit(field.name).alias("column_name"),
                    F.lit(field.dataType.simpleString()).alias("data_type"),
                    F.col(f"{s}__rows").cast("long").alias("rows"),
                    F.col(f"{s}__{i}").cast("long").alias("non_null"),
                )
            )
    return counts.select(F.inline(F.array(*entries)))


def correlation_matrix(values: DataFrame, group_cols: list[str], row_cols: list[str], names: list[str]) -> DataFrame:
    """Sample Pearson correlation of every ordered pair of ``names`` within each group.

    ``values`` is in long form: one (group, row, name, value) line per whole-number
    value, 0 where a line is absent. Sums of products are exact decimals, so
    the order of rows cannot change a result. A name that is constant in a
    group, or a group with fewer than two rows, gives null; a name with itself
    gives 1.0 when it varies.
    """
    whole = values.withColumn("value", F.col("value").cast("decimal(18,0)")).filter(F.col("value") != 0)
    sums = whole.groupBy(*group_cols, "name").agg(
        F.sum("value").alias("s"), F.sum(F.col("value") * F.col("value")).alias("ss")
    )
    keys = [*group_cols, *row_cols]
    left = whole.select(*keys, F.col("name").alias("column_a"), F.col("value").alias("_a"))
    right = whole.select(*keys, F.col("name").alias("column_b"), F.col("value").alias("_b"))
    products = left.join(right, keys).groupBy(*group_cols, "column_a", "column_b").agg(
        F.sum(F.col("_a") * F.col("_b")).alias("_ab")
    )
    # The grid of names is as large as the result.
    labels = F.array(*[F.lit(n) for n in names])
    groups = values.groupBy(*group_cols).agg(F.count_distinct(F.struct(*row_cols)).alias("_n"))
    grid = groups.withColumn("column_a", F.explode(labels)).withColumn("column_b", F.explode(labels))
    for side in ("a", "b"):
        one = sums.select(*group_cols, F.col("name").alias(f"column_{side}"), F.col("s").alias(f"_s{side}"), F.col("ss").alias(f"_ss{side}"))
        grid = grid.join(one, [*group_cols, f"column_{side}"], "left")
    full = grid.join(products, [*group_cols, "column_a", "column_b"], "left").fillna(0)

    def spread(xy: str, x: str, y: str) -> Column:
        """n times the sum of products less the product of sums: n (n - 1) covariances."""
        return (F.col("_n") * F.col(xy) - F.col(x) * F.col(y)).cast("double")

    va, vb = spread("_ssa", "_sa", "_sa"), spread("_ssb", "_sb", "_sb")
    correlation = F.when(F.col("column_a") == F.col("column_b"), 1.0).otherwise(spread("_ab", "_sa", "_sb") / F.sqrt(va) / F.sqrt(vb))
    return full.select(*group_cols, "column_a", "column_b", F.when((va > 0) & (vb > 0), correlation).alias("correlation"))


def district_correlations(pres_long: DataFrame) -> DataFrame:
    """Correlations between district-result columns per presidential year and round.

    A district's columns are its counts, abstentions and the summed votes of
    every party label (absent party 0, null party left out).
    """
    group, counts = ["election_year", "election_round"], ["registered", "voters", "valid", "blank_null"]
    totals = pres_long.groupBy(*group, "district_code").agg(*[F.max(c).alias(c) for c in counts])
    totals = totals.withColumn("abstentions", F.col("registered") - F.col("voters"))
    counts = [*counts, "abstentions"]
    parties = pres_long.filter(F.col("party_label").isNotNull()).groupBy(
        *group, "district_code", F.col("party_label").alias("name")
    ).agg(F.sum("votes").alias("value"))
    values = totals.unpivot([*group, "district_code"], counts, "name", "value").unionByName(parties)
    # The result has one row per pair of labels, so the labels themselves are few.
    labels = [r[0] for r in parties.select("name").distinct().orderBy("name").collect()]
    return correlation_matrix(values, group, ["district_code"], counts + labels)
