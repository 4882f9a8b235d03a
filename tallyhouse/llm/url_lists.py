"""Judge page captures by the URL lists that were in force when they were fetched.

Lists change: entries are added and removed on dates. Each change opens or closes a
validity interval of its entry, and a capture is joined to the entries of its host, its
parent domains and its path that were active at its fetch time. Only built-in column
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.tables import packed, unpacked


def entry_keys(url: Column) -> Column:
    """The entries that would match a URL: its host and all parent domains, and its host with any leading path segments.

    The scheme, user, port, query, fragment, a final slash and the host's case do not count.
    """
    rest = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.\-]*://", "")
    place = F.regexp_extract(rest, r"^([^?#]*)", 1)
    host = F.lower(F.regexp_extract(place, r"^(?:[^/@]*@)?([^/:]*)", 1))
    labels = F.split(F.regexp_replace(host, r"\.$", ""), r"\.")
    segments = F.filter(F.split(F.regexp_replace(place, r"^[^/]*", ""), "/"), lambda s: s != "")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda n: F.array_join(F.slice(labels, -n, n), "."),
    )
    whole = F.array_join(labels, ".")
    paths = F.transform(
        F.filter(F.sequence(F.lit(0), F.size(segments)), lambda n: n > 0),
        lambda n: F.concat(whole, F.lit("/"), F.array_join(F.slice(segments, 1, n), "/")),
    )
    return F.when(host != "", F.array_distinct(F.concat(F.array(whole), domains, paths)))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``(list, entry, valid_from, valid_to)`` from ``changes(list, entry, changed_at, active)``.

    An entry holds from a change with ``active`` true until its next change, exclusive;
    ``valid_to`` is null for the last one. Of several changes at one time, removal wins.
    Changes without an entry, a time or a decision are left out.
    """
    by_time = Window.partitionBy("list", "entry").orderBy("changed_at")
    at_once = changes.dropna(subset=["entry", "changed_at", "active"]).groupBy("list", "entry", "changed_at")
    return (
        at_once.agg(F.min("active").alias("active"))
        .withColumn("valid_to", F.lead("changed_at").over(by_time))
        .where("active")
        .select("list", "entry", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def judge_captures(captures: DataFrame, changes: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """``captures`` with ``blocked`` and ``matches``: the sorted ``(list, entry)`` active at fetch time.

    A capture without a URL, a host or a time matches nothing and is not blocked. Repeated
    captures are judged alike and all stay. Columns of those two names are replaced.
    """
    rows = packed(captures).select("row", F.col("row")[url_col].alias("url"), F.col("row")[time_col].alias("at"))
    # Equal captures are judged once, and entries are joined by key with the hot keys' partitions split.
    asked = rows.select("url", "at").distinct().select("url", "at", F.explode(entry_keys(F.col("url"))).alias("entry"))
    active = (F.col("at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to")))
    found = (
        asked.join(validity_intervals(changes), "entry")
        .where(active)
        .groupBy(F.col("url").alias("u"), F.col("at").alias("t"))
        .agg(F.sort_array(F.collect_set(F.struct("list", "entry"))).alias("matches"))
    )
    judged = rows.join(found, (F.col("url") == F.col("u")) & (F.col("at") == F.col("t")), "left")
    none = F.array().cast("array<struct<list:string,entry:string>>")
    return unpacked(judged, captures.columns, blocked=F.col("matches").isNotNull(), matches=F.coalesce("matches", none))
