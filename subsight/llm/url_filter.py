"""Filtering captures of web pages by dated lists.

List entries come and go: each is added on one date and perhaps removed on a
later one. Their dates become validity intervals, and every capture is judged by
the entries that held when it was fetched, not by today's list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated changes of lists into intervals.

    ``entries`` has list_name, policy ('block' or 'allow'), pattern, action
    ('add' or 'remove') and changed_at. An entry holds from its addition up to
    the next change of the same pattern in the same list. Of changes at one
    moment a removal comes last. Rows with a null pattern or date are ignored.
    """
    history = Window.partitionBy("list_name", "policy", "pattern").orderBy("changed_at", "action")
    known = entries.where("pattern IS NOT NULL AND changed_at IS NOT NULL").select(
        "list_name", "policy", F.lower("pattern").alias("pattern"), "action", "changed_at").distinct()
    return known.withColumn("valid_to", F.lead("changed_at").over(history)).where(
        "action = 'add' AND (valid_to IS NULL OR valid_to > changed_at)").select(
        "list_name", "policy", "pattern", F.col("changed_at").alias("valid_from"), "valid_to")


def url_keys(url: str = "url") -> Column:
    """What a pattern may be to match a URL: its host, each parent domain, and the host with each leading part of its path."""
    bare = F.lower(F.regexp_replace(F.regexp_replace(url, "^[A-Za-z][A-Za-z0-9+.-]*://", ""), "[?#].*$", ""))
    host = F.regexp_replace(F.regexp_replace(F.regexp_extract(bare, "^[^/]*", 0), "^.*@", ""), ":[0-9]*$", "")
    labels = F.split(host, r"\.")
    folders = F.filter(F.split(F.regexp_replace(bare, "^[^/]*", ""), "/"), lambda x: x != "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.when(F.size(folders) > 0, F.transform(
        F.sequence(F.lit(1), F.size(folders)), lambda i: F.concat_ws("/", host, F.array_join(F.slice(folders, 1, i), "/"))))
    return F.array_distinct(F.concat(domains, F.coalesce(paths, F.array().cast("array<string>"))))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge every capture (page_id, url, fetched_at) by the list entries active when it was fetched.

    The longest pattern decides; between equally long ones 'allow' wins. Returns
    the captures with blocked, list_name and pattern (null where no entry
    matched). A null url or fetch time matches nothing. Repeated captures are
    all kept. Other columns are ignored.
    """
    captures = captures.select("page_id", "url", "fetched_at")
    keyed = captures.where("url IS NOT NULL AND fetched_at IS NOT NULL").distinct().withColumn("pattern", F.explode(url_keys()))
    hits = keyed.join(validity_intervals(entries), "pattern").where(
        "fetched_at >= valid_from AND (valid_to IS NULL OR fetched_at < valid_to)")
    verdicts = hits.groupBy("page_id", "url", "fetched_at").agg(F.max(F.struct(
        F.length("pattern").alias("size"), (F.col("policy") == "allow").alias("allowed"), "pattern", "list_name")).alias("hit"))
    verdicts = verdicts.select(F.col("page_id").alias("_page"), F.col("url").alias("_url"), F.col("fetched_at").alias("_at"), "hit")
    same = captures["page_id"].eqNullSafe(verdicts["_page"]) & (captures["url"] == verdicts["_url"]) & (
        captures["fetched_at"] == verdicts["_at"])
    return captures.join(verdicts, same, "left").select(
        "page_id", "url", "fetched_at", F.coalesce(~F.col("hit.allowed"), F.lit(False)).alias("blocked"),
        F.col("hit.list_name").alias("list_name"), F.col("hit.pattern").alias("pattern"))
