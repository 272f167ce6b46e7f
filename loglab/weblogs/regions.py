"""Impute the regions of unmapped IPs from mapped IPs with the same network prefix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglab.functions.weblog import extract_network_prefix
from loglab.operators.joins import lookup_join
from loglab.operators.relational import count_by
from loglab.session import truncate_lineage
from loglab.weblogs.parsing import parse_hits, get_primary_regions

# Fall back to the parent network only if a majority of its subnets, and at least this many, share a region.
MIN_AGREEING_SUBNETS = 3


def predict_regions(known_regions: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add `predicted_region` to each `ip` in `addresses`, trained on `ip` and `region` in `known_regions`.

    IPs are allocated in blocks, so the prediction is the subnet's most common region.
    An unseen subnet falls back to the majority region among its parent network's subnets, if that
    has enough support, and otherwise to the most common region overall.
    """
    subnets = _most_common_region(
        known_regions.withColumn("subnet", extract_network_prefix("ip")), "subnet"
    )
    networks = _most_common_region(
        subnets.withColumn("network", extract_network_prefix("subnet")), "network"
    )
    networks = networks.filter(
        f"support >= {MIN_AGREEING_SUBNETS} AND 2 * support > total"
    )
    default_region = (
        count_by(known_regions, ["region"], "n")
        .orderBy(F.desc("n"), "region")
        .limit(1)
        .select("region")
    )

    enriched = addresses.withColumn("subnet", extract_network_prefix("ip")).withColumn(
        "network", extract_network_prefix("subnet")
    )
    enriched = lookup_join(
        enriched,
        subnets.selectExpr("subnet", "region AS by_subnet"),
        ["subnet"],
        "left",
    )
    enriched = lookup_join(
        enriched,
        networks.selectExpr("network", "region AS by_network"),
        ["network"],
        "left",
    )
    prediction = F.coalesce("by_subnet", "by_network", default_region.scalar())
    return enriched.select(*addresses.columns, prediction.alias("predicted_region"))


def impute_regions(
    log_lines: DataFrame, ip_lines: DataFrame, is_holdout: Column
) -> DataFrame:
    """Predict regions for the log's unmapped IPs and for the mapped IPs that are `held_out`.

    `is_holdout` is a predicate on `ip`. Matching IPs are excluded from training, so their known
    regions can be compared with the predictions to measure accuracy.
    """
    primary_regions = get_primary_regions(ip_lines)
    all_ips = (
        parse_hits(log_lines)
        .selectExpr("ip", "false AS listed")
        .union(primary_regions.selectExpr("ip", "true"))
    )
    addresses = all_ips.groupBy("ip").agg(F.max("listed").alias("held_out"))
    return predict_regions(
        primary_regions.filter(~is_holdout),
        truncate_lineage(addresses.filter(~F.col("held_out") | is_holdout)),
    )


def _most_common_region(df: DataFrame, key: str) -> DataFrame:
    """Return each key's most common `region` (the minimum on a tie), its `support` and the `total` row count."""
    counts = count_by(df, [key, "region"], "n")
    return counts.groupBy(key).agg(
        F.expr("min(struct(-n, region)).region AS region"),
        F.max("n").alias("support"),
        F.sum("n").alias("total"),
    )
