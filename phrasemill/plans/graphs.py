"""Link and click graphs: PageRank of pages and hosts, query clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasemill.functions.urls import host_of, normalize_url, site_of
from phrasemill.operators.archive import responses
from phrasemill.operators.graph import connected_components, pagerank
from phrasemill.operators.links import resolved_followed_links
from phrasemill.plans.querylog_stats import well_formed


def link_graph(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of crawled pages: a page per normalized target URI,
    an edge per followed link that resolves to a crawled page."""
    nodes = (responses(records).where(F.col("target_uri").isNotNull())
             .select(normalize_url("target_uri").alias("node"))
             .where(F.col("node").isNotNull()).distinct())
    links = resolved_followed_links(records)
    edges = links.select(normalize_url("target_uri").alias("src"),
                         F.col("target").alias("dst"))
    return nodes, edges


def link_pagerank(records: DataFrame) -> DataFrame:
    nodes, edges = link_graph(records)
    return pagerank(nodes, edges).select(F.col("node").alias("uri"), "rank")


def host_pagerank(records: DataFrame) -> DataFrame:
    """PageRank over hosts: an edge A -> B when a followed link of a page on
    A resolves to a URL on host B."""
    nodes = (responses(records).select(host_of("target_uri").alias("node"))
             .where(F.col("node").isNotNull()).distinct())
    links = resolved_followed_links(records)
    edges = links.select(host_of("target_uri").alias("src"), host_of("target").alias("dst")) \
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    return pagerank(nodes, edges).select(F.col("node").alias("host"), "rank")


def query_click_components(log: DataFrame) -> DataFrame:
    """Queries clustered by shared clicked sites (connected components)."""
    clicks = (well_formed(log).where(F.col("is_click") & F.col("query").isNotNull())
              .select(F.col("query").alias("left"), site_of("click_url").alias("right")))
    comps = connected_components(clicks)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_queries"))
    return comps.join(sizes, "component").select(F.col("left").alias("query"), "component",
                                                 "component_queries")
