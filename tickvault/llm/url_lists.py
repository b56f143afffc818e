"""Filtering of web captures by dated URL lists.

List changes become validity intervals.  Each capture is then judged by the entries
that were active when it was fetched, not by today's lists.  Everything runs as
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Scheme and user of a URL, then its host; the port, path, query and fragment follow.
_HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_PATH = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*/([^?#]*)"


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Intervals in which list entries are active.

    ``changes`` has ``list_name``, ``entry``, ``action`` ("add" or "remove") and
    ``changed_at``.  An interval runs from an addition to the next removal, which it
    excludes; without one it stays open (null ``valid_to``).  Repeated additions and
    removals change nothing, a removal at the time of an addition comes first, and rows
    with a null or another action are ignored.  Case, empty path segments and a final
    slash do not tell entries apart, as they do not in ``lookup_keys``.
    """
    changes = (changes.where("list_name IS NOT NULL AND entry IS NOT NULL AND changed_at IS NOT NULL "
                             "AND action IN ('add', 'remove')")
               .select("list_name", F.regexp_replace(F.lower(F.trim("entry")), "/+(?=/|$)", "").alias("entry"), "action", "changed_at"))
    order = Window.partitionBy("list_name", "entry").orderBy("changed_at", F.desc("action"))
    turns = (changes.withColumn("before", F.lag("action").over(order))
             .where("before IS NULL AND action = 'add' OR before <> action"))
    return (turns.withColumn("valid_to", F.lead("changed_at").over(order)).where("action = 'add'")
            .select("list_name", "entry", F.col("changed_at").alias("valid_from"), "valid_to"))


def lookup_keys(url: str) -> str:
    """SQL for the entries that can cover a URL: its host, the domains above it, and the host with each path prefix."""
    host = f"lower(rtrim('.', regexp_extract({url}, '{_HOST}', 1)))"
    path = f"filter(split(regexp_extract({url}, '{_PATH}', 1), '/'), x -> x <> '')"
    return f"""
        transform(array(struct({host} AS host, split({host}, '[.]') AS parts, {path} AS path)), u ->
          if(u.host = '', cast(array() AS array<string>), array_distinct(concat(
            transform(sequence(1, size(u.parts)), i -> array_join(slice(u.parts, i, size(u.parts)), '.')),
            if(size(u.path) = 0, cast(array() AS array<string>),
               transform(sequence(1, size(u.path)), i -> lower(concat(u.host, '/', array_join(slice(u.path, 1, i), '/')))))
          ))))[0]"""


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Judge every capture by the entries active at its fetch time.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``; other columns are ignored.  An
    entry is a domain, which also covers the domains below it, or a host with a path
    prefix of whole segments.  Returns a row for every row of ``captures``, repeated
    ones included: its three columns, ``blocked``, and the sorted ``lists`` and
    ``entries`` that cover it.  Nothing covers a null or malformed URL, or a null fetch
    time.

    Captures and entries are joined on the entry.  A host with a large share of all
    captures meets few intervals, and Spark splits its partition (skew join).
    """
    captures = captures.select("page_id", "url", "fetched_at")
    keys = (captures.where("url IS NOT NULL AND fetched_at IS NOT NULL").distinct()
            .select("url", "fetched_at", F.explode(F.expr(lookup_keys("url"))).alias("entry")))
    active = (keys.join(validity_intervals(changes), "entry")
              .where("fetched_at >= valid_from AND (valid_to IS NULL OR fetched_at < valid_to)"))
    verdicts = active.groupBy("url", "fetched_at").agg(
        F.sort_array(F.collect_set("list_name")).alias("lists"), F.sort_array(F.collect_set("entry")).alias("entries"))
    none = F.array().cast("array<string>")
    return (captures.join(verdicts, ["url", "fetched_at"], "left")
            .select("page_id", "url", "fetched_at", F.col("lists").isNotNull().alias("blocked"),
                    F.coalesce("lists", none).alias("lists"), F.coalesce("entries", none).alias("entries")))
