"""Web captures judged by the URL lists in force when they were fetched.

List entries are dated additions and removals of domains.  They become intervals in
which a domain was listed.  The distinct hosts of the captures meet those intervals by
their domain and all parent domains, once for each host; every capture then looks up
its host's intervals as of its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import match

HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"


def host_of(url: Column) -> Column:
    """The lower-cased host of an absolute URL; null where there is none."""
    host = F.rtrim(F.lower(F.regexp_extract(url, HOST, 1)), F.lit("."))
    return F.when(host != "", host)


def listing_intervals(entries: DataFrame) -> DataFrame:
    """``list, domain, since, until`` from entries of ``list, domain, listed, dated``.

    ``until`` is null while a domain is still listed.  Of entries for one domain and
    instant an addition counts; entries without domain, date or ``listed`` are ignored.
    """
    domain = F.rtrim(F.lower(F.trim("domain")), F.lit("."))
    dated = (entries.select("list", domain.alias("domain"), "listed", "dated").where("domain <> '' and dated is not null and listed is not null")
             .groupBy("list", "domain", "dated").agg(F.max("listed").alias("listed")))
    later = F.lead("dated").over(Window.partitionBy("list", "domain").orderBy("dated"))
    return dated.withColumn("until", later).where("listed").select("list", "domain", F.col("dated").alias("since"), "until")


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` with their ``host``, the ``listings`` in force at ``fetched_at``, and ``allowed``.

    A listing names its list and domain and covers the domain's subdomains.  An interval
    holds from its first instant up to, but not at, its last.  A capture without a fetch
    time is judged by what is listed still; one without a host is allowed.  All columns of
    ``captures`` stay but for any of the three names above.
    """
    captures = captures.withColumn("host", host_of(F.col("url")))
    hosts = captures.select("host").where("host is not null").distinct()
    domains = F.expr("transform(sequence(1, size(split(host, '[.]'))), k -> substring_index(host, '.', -k))")
    listed = (hosts.withColumn("domain", F.explode(domains)).join(listing_intervals(entries), "domain")
              .groupBy("host").agg(F.sort_array(F.collect_list(F.struct("list", "domain", "since", "until"))).alias("intervals")))
    judged = match(captures, listed.withColumnRenamed("intervals", "host intervals"), "host", "left")
    now = F.coalesce(F.col("fetched_at"), F.lit("9999-01-01").cast("timestamp"))
    active = F.filter(F.col("host intervals"), lambda x: (x["since"] <= now) & (x["until"].isNull() | (now < x["until"])))
    named = F.transform(active, lambda x: F.struct(x["list"].alias("list"), x["domain"].alias("domain")))
    listings = F.coalesce(named, F.array().cast("array<struct<list:string,domain:string>>"))
    return judged.withColumn("listings", listings).withColumn("allowed", F.size("listings") == 0).drop("host intervals")
