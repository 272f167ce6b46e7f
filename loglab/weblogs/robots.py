"""Unsupervised robot detection.

Each signal's baseline is estimated from all IPs, and values far above it are flagged as outliers.
Humans occasionally trigger one flag by chance, while robots trigger several at once. A two-class
Bernoulli mixture model, fitted by expectation maximization (EM), gives each signal's weight and
the odds that an IP is a robot.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglab.functions.common import epoch_seconds, evaluate_once
from loglab.functions.weblog import parse_compact_time
from loglab.operators.joins import lookup_join
from loglab.session import truncate_lineage, spool
from loglab.weblogs.parsing import parse_hits

# Log-scale signals, each higher for robots, mapped to the minimum standard deviation assumed for humans.
# Most humans are active in only one hour per day, but a full working day should not be flagged.
PRIMARY_SIGNALS = {
    "ln(hits_per_minute)": 0.3,
    "ln(links_per_hour)": 0.3,
    "ln(hours_per_day)": 0.6,
}
SUPPORTING_SIGNALS = {"ln(hits_per_day)": 0.3, "-ln(agent_share)": 0.3}
SIGNALS = PRIMARY_SIGNALS | SUPPORTING_SIGNALS
SIGNAL_Z_THRESHOLD = 3.5
IQR_PER_STDDEV = 1.349
POPULAR_AGENT_SHARE = 0.1

# Priors for [humans, robots], which also initialize the fit: IP pseudo-counts and per-signal flag rates.
PRIOR_ADDRESSES = np.array([200.0, 4.0])
PRIOR_RATES = np.array([0.02, 0.6])
FIT_ITERATIONS = 50


def daily_activity(log_lines: DataFrame) -> DataFrame:
    """Sum `hits`, active `hours` and `minutes`, and hourly distinct `links` per IP, user agent and `day`.

    Grouping by user agent keeps the many users behind a gateway from looking like one high-rate client.
    Lines without a valid timestamp have a null day. Each hour's active minutes are tracked in a bitmask.
    """
    hits = (
        parse_hits(log_lines)
        .withColumn("ts", evaluate_once(parse_compact_time(F.col("stamp"))))
        .select(
            "ip",
            F.xxhash64("browser").alias("family"),
            F.xxhash64("user_agent").alias("agent"),
            F.xxhash64("link").alias("link"),
            F.floor(epoch_seconds(F.col("ts")) / 60).alias("minute"),
        )
    )
    client_cols = ["ip", "family", "agent"]
    link_stats = hits.groupBy(
        *client_cols, F.expr("floor(minute / 60) AS hour"), "link"
    ).agg(
        F.expr("count(*) AS hits"),
        F.expr("bit_or(shiftleft(1L, int(pmod(minute, 60)))) AS minutes"),
    )
    hourly_stats = link_stats.groupBy(*client_cols, "hour").agg(
        F.expr("sum(hits) AS hits"),
        F.expr("bit_count(bit_or(minutes)) AS minutes"),
        F.expr("count(*) AS links"),
    )
    totals = (F.sum(name).alias(name) for name in ("hits", "minutes", "links"))
    return hourly_stats.groupBy(*client_cols, F.expr("floor(hour / 24) AS day")).agg(
        F.count("*").alias("hours"), *totals
    )


def address_features(log_lines: DataFrame) -> DataFrame:
    """Compute features per IP: `hits`, `n_agents`, four activity rates and `agent_share`.

    Rates are per user agent and cover active time only; they are null if the IP has no valid timestamp.
    `agent_share` is the number of IPs using the same browsers, relative to the most popular browser.
    """
    timestamped_totals = (
        F.expr(f"sum({name}) FILTER (WHERE day IS NOT NULL) AS {name}")
        for name in ("hours", "minutes", "links")
    )
    clients = (
        daily_activity(log_lines)
        .groupBy("ip", "family", "agent")
        .agg(
            F.expr("sum(hits) AS hits"),
            F.expr("sum(hits) FILTER (WHERE day IS NOT NULL) AS timed_hits"),
            F.expr("nullif(count(day), 0) AS days"),
            *timestamped_totals,
        )
    )
    clients = spool(clients)
    users_per_browser = spool(
        clients.groupBy("family").agg(F.count_distinct("ip").alias("users"))
    )
    return (
        lookup_join(clients, users_per_browser, ["family"])
        .groupBy("ip")
        .agg(
            F.expr("sum(hits) AS hits"),
            F.expr("count(*) AS n_agents"),
            F.expr("sum(timed_hits) / sum(minutes) AS hits_per_minute"),
            F.expr("sum(links) / sum(hours) AS links_per_hour"),
            F.expr("sum(hours) / sum(days) AS hours_per_day"),
            F.expr("sum(timed_hits) / sum(days) AS hits_per_day"),
            F.expr("exp(sum(hits * ln(users)) / sum(hits)) AS agent_share"),
        )
        .withColumn(
            "agent_share",
            F.col("agent_share") / users_per_browser.agg(F.max("users")).scalar(),
        )
    )


def detect_robots(
    log_lines: DataFrame, min_hits: int = 20, max_agents: int = 25
) -> DataFrame:
    """Return each IP's features, its `robot_score` as log-odds, and an `is_robot` flag for positive scores.

    An IP is classified as human regardless of its score if it has fewer than `min_hits` hits (too
    little evidence), has more than `max_agents` mostly popular user agents (a gateway), or only shows
    high volume or a rare browser without triggering any of the `PRIMARY_SIGNALS`.
    """
    features = truncate_lineage(address_features(log_lines))
    is_gateway = (F.col("n_agents") > max_agents) & (
        F.col("agent_share") > POPULAR_AGENT_SHARE
    )
    flags = _build_signal_flags(features)
    is_candidate = (
        (F.col("hits") >= min_hits)
        & ~is_gateway
        & F.greatest(*flags[: len(PRIMARY_SIGNALS)])
    )
    patterns = features.groupBy(is_candidate, *flags).count().collect()
    pattern_matrix = np.array(patterns, float).reshape(-1, len(SIGNALS) + 2)
    intercept, weights = fit_mixture(
        pattern_matrix[:, 1:-1], pattern_matrix[:, -1], pattern_matrix[:, 0]
    )
    score = sum(
        (weight * flag.cast("int") for weight, flag in zip(weights.tolist(), flags)),
        F.lit(intercept),
    )
    return features.withColumn("robot_score", score).withColumn(
        "is_robot", is_candidate & (F.col("robot_score") > 0)
    )


def fit_mixture(
    flags: np.ndarray, ip_counts: np.ndarray, is_candidate: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit the mixture to IP counts per flag pattern and return the intercept and weights of the robot log-odds."""
    soft_counts = np.zeros((2, len(ip_counts)))
    for _ in range(FIT_ITERATIONS):
        class_sizes = soft_counts.sum(axis=1) + PRIOR_ADDRESSES
        human_rates, robot_rates = (
            soft_counts @ flags + (PRIOR_ADDRESSES * PRIOR_RATES)[:, None]
        ) / class_sizes[:, None]
        unflagged_log_ratio = np.log((1 - robot_rates) / (1 - human_rates))
        intercept = np.log(class_sizes[1] / class_sizes[0]) + unflagged_log_ratio.sum()
        weights = np.log(robot_rates / human_rates) - unflagged_log_ratio
        robot_posterior = is_candidate / (1 + np.exp(-intercept - flags @ weights))
        soft_counts = np.stack([1 - robot_posterior, robot_posterior]) * ip_counts
    return float(intercept), weights


def _build_signal_flags(features: DataFrame) -> list[Column]:
    """Build an outlier flag for each signal from its median and IQR, which robots are too rare to distort."""
    quartiles = features.selectExpr(
        *(f"percentile_approx({s}, array(0.25, 0.5, 0.75))" for s in SIGNALS)
    ).first()
    flags = []
    for (signal, min_stddev), signal_quartiles in zip(SIGNALS.items(), quartiles):
        q1, median, q3 = signal_quartiles or (0.0, 0.0, 0.0)
        threshold = median + SIGNAL_Z_THRESHOLD * max(
            (q3 - q1) / IQR_PER_STDDEV, min_stddev
        )
        flags.append(F.coalesce(F.expr(signal) > threshold, F.lit(False)))
    return flags
