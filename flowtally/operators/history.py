"""Visitor history: the last visit per (visitor, channel), and keyed table maintenance.

The history table has one row per ``row_key = user_id ':' channel_id``. It
seeds the first-visit flags of an incremental run and is merged with each
new batch by keeping the greatest last visit, so a late click never moves a
stored time back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

HISTORY_COLUMNS = ["row_key", "user_id", "channel_id", "last_visited_ms"]


def history_row_key(user_id: Column, channel_id: Column) -> Column:
    return F.concat(user_id, F.lit(":"), channel_id)


def split_row_key(row_key: Column) -> tuple[Column, Column]:
    """(user_id, channel_id) from a row key split at its first ':'."""
    user = F.substring_index(row_key, ":", 1)
    channel = F.when(F.instr(row_key, ":") > 0, F.substring(row_key, F.instr(row_key, ":") + 1, 1 << 30))
    return user, channel


def visitor_history(clicks: DataFrame) -> DataFrame:
    """Last visit time (epoch ms) per (visitor, channel) of the clicks."""
    last = clicks.groupBy("user_id", "channel_id").agg(F.max("event_time").alias("_last"))
    return last.select(history_row_key(F.col("user_id"), F.col("channel_id")).alias("row_key"),
                       "user_id", "channel_id", F.unix_millis("_last").alias("last_visited_ms"))


def last_visits(rows: DataFrame) -> DataFrame:
    """The greatest last visit per visitor and channel, from those of several batches."""
    return rows.groupBy("row_key", "user_id", "channel_id").agg(F.max("last_visited_ms").alias("last_visited_ms"))


def stored_last_visits(history: DataFrame) -> DataFrame:
    """``user_id, channel_id, last_ms`` from a stored history table.

    Partial rows (null user or channel, only the time written) are
    recovered from the row key.
    """
    user, channel = split_row_key(F.col("row_key"))
    pairs = history.select(F.coalesce("user_id", user).alias("user_id"),
                           F.coalesce("channel_id", channel).alias("channel_id"),
                           F.col("last_visited_ms").alias("last_ms"))
    return pairs.groupBy("user_id", "channel_id").agg(F.max("last_ms").alias("last_ms"))


def upsert_history(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge new last visits into stored history by row key.

    The merged time is the greater of the two (a null side counts as
    absent). Ids keep their stored values where present, else take the new
    ones. Keys with no new visit stay exactly as stored.
    """
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in HISTORY_COLUMNS])
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in HISTORY_COLUMNS])
    joined = s.join(n, s["s_row_key"] == n["n_row_key"], "full_outer")
    return joined.select(
        F.coalesce("s_row_key", "n_row_key").alias("row_key"),
        F.coalesce("s_user_id", "n_user_id").alias("user_id"),
        F.coalesce("s_channel_id", "n_channel_id").alias("channel_id"),
        F.greatest("s_last_visited_ms", "n_last_visited_ms").alias("last_visited_ms"))


def lookup(df: DataFrame, table: DataFrame, left_key: Column, right_key: str,
           columns: list[str], found: str | None = None) -> DataFrame:
    """Fetch columns of a keyed table for each row of ``df`` (left join).

    A miss gives nulls; ``found`` names an optional flag telling whether the
    key exists. The table side has one row per key, so the join never
    multiplies ``df``'s rows.
    """
    right = table.select(F.col(right_key).alias("_lookup_key"), *columns)
    if found:
        right = right.withColumn(found, F.lit(True))
    out = df.withColumn("_lookup_key", left_key).join(right, "_lookup_key", "left").drop("_lookup_key")
    if found:
        out = out.withColumn(found, F.coalesce(F.col(found), F.lit(False)))
    return out


def upsert(current: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Write the change rows' columns by key, leaving other keys alone.

    Columns of ``current`` missing from ``changes`` keep their stored values
    on matched keys; a column present in ``changes`` is written even when its
    value is null (the match marker decides, not the value). Columns that only
    ``changes`` has are added, null on the keys it leaves alone. Changes that
    bring every column replace whole rows, so a few of them need no shuffle of
    the table.
    """
    cols = [c for c in current.columns if c not in keys]
    changed = [c for c in changes.columns if c not in keys]
    if set(cols) <= set(changed):
        added = [c for c in changed if c not in cols]
        return delete_keys(current, changes, keys).unionByName(changes, allowMissingColumns=True).select(*keys, *cols, *added)
    c = current.select(*keys, *[F.col(x).alias(f"_c_{x}") for x in cols])
    n = changes.select(*keys, F.lit(True).alias("_matched"), *[F.col(x).alias(f"_n_{x}") for x in changed])
    joined = c.join(n, keys, "full_outer")
    out = []
    for x in cols:
        if x in changed:
            out.append(F.when(F.col("_matched"), F.col(f"_n_{x}")).otherwise(F.col(f"_c_{x}")).alias(x))
        else:
            out.append(F.col(f"_c_{x}").alias(x))
    out += [F.col(f"_n_{x}").alias(x) for x in changed if x not in cols]
    return joined.select(*keys, *out)


def delete_keys(current: DataFrame, deleted: DataFrame, keys: list[str]) -> DataFrame:
    """Remove whole rows whose key appears in ``deleted``."""
    return current.join(deleted.select(*keys).distinct(), keys, "left_anti")
