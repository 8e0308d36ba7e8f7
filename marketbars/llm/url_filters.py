"""Filtering captures of web pages by the list entries that were active when each was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``(list, pattern, action, since, until)`` of dated entries ``(list, pattern, action, listed_at)``.

    An entry holds from its date until the next one of its list for the same
    pattern, or for ever (null). ``remove`` ends an entry without a new one.
    Of entries with one date, ``remove`` gives way to ``allow`` and ``allow``
    to ``block``. Rows with a null are left out.
    """
    whole = entries.dropna(subset=["list", "pattern", "action", "listed_at"]).where(F.col("action").isin("block", "allow", "remove"))
    strictness = F.when(F.col("action") == "block", 2).when(F.col("action") == "allow", 1).otherwise(0)
    dated = whole.groupBy("list", F.lower("pattern").alias("pattern"), F.col("listed_at").alias("since")).agg(F.max_by("action", strictness).alias("action"))
    until = F.lead("since").over(Window.partitionBy("list", "pattern").orderBy("since"))
    return dated.withColumn("until", until).where("action != 'remove'")


def url_patterns(url: Column) -> Column:
    """Patterns that cover a URL: its host, each parent domain, and the host with each leading part of the path.

    Upper and lower case, scheme, user, port, query and fragment do not matter.
    """
    place = F.regexp_replace(F.lower(url), r"^[a-z][a-z0-9+.-]*://|[?#].*$", "")
    host = F.regexp_replace(F.split_part(place, F.lit("/"), F.lit(1)), r"^.*@|:[0-9]*$", "")
    labels = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.filter(F.slice(F.split(place, "/"), F.lit(2), F.size(F.split(place, "/"))), lambda s: s != "")
    paths = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.concat_ws("/", host, F.slice(steps, F.lit(1), i)))
    return F.array_distinct(F.concat(parents, F.when(F.size(steps) > 0, paths).otherwise(F.array().cast("array<string>"))))


def filter_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """``(id_col, url_col, time_col, pattern, lists, blocked)`` for every capture.

    Of the entries active at the fetch time, those with the longest matching
    pattern decide; among them ``block`` wins over ``allow``. ``lists`` names
    the lists that hold this pattern with that action. Captures that nothing
    matches, or with a null URL or time, are not blocked. Each URL and time is
    looked up once, however many rows have it.
    """
    rows = captures.select(F.col(id_col), F.col(url_col).alias("url"), F.col(time_col).alias("at"))
    asked = rows.dropna(subset=["url", "at"]).select("url", "at").distinct()
    keyed = asked.withColumn("pattern", F.explode(url_patterns(F.col("url"))))
    active = (F.col("at") >= F.col("since")) & (F.col("until").isNull() | (F.col("at") < F.col("until")))
    matches = keyed.join(validity_intervals(entries), "pattern").where(active)
    rank = F.struct(F.length("pattern").alias("length"), (F.col("action") == "block").alias("blocked"), "pattern")
    agreed = matches.groupBy("url", "at", rank.alias("rank")).agg(F.array_sort(F.collect_set("list")).alias("lists"))
    verdicts = agreed.groupBy("url", "at").agg(F.max(F.struct("rank", "lists")).alias("x")).select("url", "at", "x.rank.pattern", "x.rank.blocked", "x.lists").checkpoint()
    found = rows.join(verdicts, ["url", "at"], "left")
    return found.select(id_col, F.col("url").alias(url_col), F.col("at").alias(time_col), "pattern", "lists", F.coalesce("blocked", F.lit(False)).alias("blocked"))
