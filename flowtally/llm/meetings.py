"""Bringing rows with equal keys together, in groups of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def meetings(rows: DataFrame, keys: list[str], member: Column, spread: Column, most: int) -> DataFrame:
    """``members`` of every key that at least two rows share.

    Each is a struct (``part``, ``row``: the column ``member``). A key with over
    ``most`` rows is cut into parts by ``spread``, and any two parts meet in a
    group of their own. Rows of different parts thus meet once, while rows of one
    part meet in several groups; ``alone`` marks the group in which the part
    meets nobody else, so that work on pairs is done once.
    """
    crowded = (rows.groupBy(*keys).agg(F.count("*").alias("met")).where(F.col("met") > most)
               .withColumn("parts", F.ceil(F.col("met") / most).cast("int")).drop("met"))
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64(spread), parts).cast("int")
    placed = rows.join(crowded, keys, "left").select(
        *keys, own.alias("part"), member.alias("row"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    return (placed.groupBy(*keys, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
            .agg(F.collect_list(F.struct("part", "row")).alias("members")).where(F.size("members") > 1)
            .select(*keys, (F.col("low") == F.col("high")).alias("alone"), "members"))
