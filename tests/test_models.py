"""Test ML models against baselines, held-out labels and synthetic cases. All names and phone numbers are fictitious."""

import random
import re
from datetime import datetime, timedelta
from itertools import count

import numpy as np
from pyspark.sql import functions as F

from loglab.labs import retests
from loglab.labs.clusters import cluster_patients
from loglab.plans.labs_sql import LAB_RELATIONS
from loglab.sources.files import read_inputs
from loglab.weblogs.browsers import browser_report
from loglab.weblogs.regions import predict_regions
from loglab.weblogs.robots import detect_robots
from tests.support import make_ip_lines_df, bag, make_df, make_log_row

RETESTS_WITH_BASELINE = f"""{LAB_RELATIONS}, outcomes AS (
    SELECT sheet_id, row_no, patient_id, test_code, received_at, bool_or(bad) AS abnormal
    FROM strict WHERE patient_id IS NOT NULL GROUP BY ALL
), retests AS (
    SELECT *, received_at < '2024-03-01' AS training,
           lag(abnormal) OVER (PARTITION BY patient_id, test_code ORDER BY received_at, sheet_id, row_no) AS last
    FROM outcomes QUALIFY last IS NOT NULL
)
SELECT sheet_id, row_no, patient_id, test_code, abnormal,
       avg(CAST(abnormal AS INT)) FILTER (training) OVER (PARTITION BY last)
FROM retests QUALIFY NOT training ORDER BY ALL
"""


def most_common_region(regions):
    return min(set(regions), key=lambda region: (-regions.count(region), region))


def mean_squared_error(rows):
    return np.mean([(row[-2] - row[-1]) ** 2 for row in rows])


def distances_to_means(vectors, clusters):
    centroids = {
        cluster: vectors[clusters == cluster].mean(axis=0) for cluster in set(clusters)
    }
    assigned_dists = np.array(
        [
            ((vector - centroids[cluster]) ** 2).sum()
            for vector, cluster in zip(vectors, clusters)
        ]
    )
    return assigned_dists, np.array(
        [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids.values()]
    )


def test_unseen_subnets_fall_back_to_network_then_global_mode(spark):
    labeled = [(f"1.1.{subnet}.1", "Coast") for subnet in range(3)] + [
        (f"2.2.2.{n}", "Capital") for n in range(5)
    ]
    labeled = make_df(
        spark,
        "ip STRING, region STRING",
        [*labeled, ("1.1.5.1", "Island"), ("3.3.3.3", "Hills")],
    )
    expected = {
        "1.1.5.9": "Island",
        "1.1.9.9": "Coast",
        "3.3.9.9": "Capital",
        "word": "Capital",
    }
    addresses_df = make_df(spark, "ip STRING", [(ip,) for ip in expected])
    assert dict(predict_regions(labeled, addresses_df).collect()) == expected
    assert dict(
        predict_regions(labeled.limit(0), addresses_df).collect()
    ) == dict.fromkeys(expected)


def test_retest_risk_has_no_leakage_from_current_or_future_values(spark, sample_dir):
    results_df, catalog_df = read_inputs(
        spark, sample_dir, "lab_results", "test_catalog"
    )
    cutoff = datetime(2024, 3, 1)
    is_holdout = F.expr("received_at >= TIMESTAMP_NTZ '2024-03-01 00:00:00'")
    altered_df = results_df.withColumn(
        "raw_value", F.when(is_holdout, "+").otherwise(F.col("raw_value"))
    )
    earliest = F.min(F.struct(*retests.ARRIVAL_ORDER)).alias("first")
    first_holdout_df = (
        results_df.filter(is_holdout)
        .groupBy(*retests.SERIES_KEY)
        .agg(earliest)
        .select("first.*")
    )

    def predict_first_holdout_risks(df):
        risks_df = retests.predict_retest_risk(df, catalog_df, cutoff).join(
            first_holdout_df, ["sheet_id", "row_no"]
        )
        return [row.risk for row in sorted(risks_df.collect())]

    original_risks = predict_first_holdout_risks(results_df)
    assert original_risks and np.allclose(
        original_risks, predict_first_holdout_risks(altered_df), atol=1e-6
    )


def test_clustering_recovers_synthetic_patient_groups(spark):
    rng = random.Random(3)
    rows = [
        (patient, f"{patient % 8}-{code}")
        for patient in range(400)
        for code in rng.sample(range(5), 4)
    ]
    clusters_df = cluster_patients(
        make_df(spark, "patient_id BIGINT, test_code STRING", rows)
    )
    pairs = bag(clusters_df.selectExpr("patient_id % 8", "cluster"))
    assert len(pairs) == len({cluster for _, cluster in pairs}) == 8


def test_synthetic_robots_are_detected_and_excluded_from_browser_report(spark):
    rng = random.Random(5)

    def generate_session(ip, agent, hits, mean_gap_seconds, n_links):
        event_time = datetime(2024, 1, 1) + timedelta(seconds=rng.randrange(86400))
        for _ in range(hits):
            event_time += timedelta(seconds=rng.expovariate(1 / mean_gap_seconds))
            yield make_log_row(
                ip, agent, f"{event_time:%Y%m%d%H%M%S}", f"/{rng.randrange(n_links)}"
            )

    def generate_human_session(ip, agent=None):
        agent = agent or f"{rng.choice(['Chrome', 'Opera'])}/{rng.randrange(30)}"
        return generate_session(ip, agent, rng.randrange(1, 15), 60, 40)

    robots = {
        "crawler": generate_session("crawler", "grazer/1", 400, 3, 10_000),
        "disguised": generate_session("disguised", "Chrome/5", 400, 2, 10_000),
        "pinger": generate_session("pinger", "pingtool", 400, 2, 1),
    }
    humans = [generate_human_session(f"home{n % 200}") for n in range(500)] + [
        generate_human_session("gateway") for _ in range(900)
    ]
    humans += [generate_human_session("rare browser", "Lynx/2") for _ in range(8)] + [
        generate_session("quick clicks", "Chrome/1", 8, 1, 40)
    ]
    malformed = [make_log_row("no stamps", stamp=""), (None, 1, datetime(2024, 1, 1))]
    log_lines = make_df(
        spark,
        "log_lines",
        [line for lines in [*robots.values(), *humans, malformed] for line in lines],
    )

    detected_df = detect_robots(log_lines).filter("is_robot")
    assert {row.ip for row in detected_df.collect()} == set(robots)
    ip_lines = make_ip_lines_df(spark, "crawler\tNorth", "rare browser\tNorth")
    assert bag(browser_report(log_lines, ip_lines, excluded=detected_df)) == {
        ("North", "Lynx"): 1
    }


def test_detects_fast_slow_and_spoofed_robots_among_humans_and_gateways(spark):
    rng, lines = random.Random(8), []

    def add_session(ip, agent, hits, mean_gap_seconds, n_links):
        event_time = datetime(2024, 1, 1) + timedelta(seconds=rng.randrange(10 * 86400))
        for _ in range(hits):
            event_time += timedelta(seconds=rng.expovariate(1 / mean_gap_seconds))
            lines.append(
                make_log_row(
                    ip,
                    agent,
                    f"{event_time:%Y%m%d%H%M%S}",
                    f"/{rng.randrange(n_links)}",
                )
            )

    def random_user_agent():
        return f"{rng.choice(['Chrome', 'Opera', 'Safari'])}/{rng.randrange(30)}"

    for i in range(600):
        agent = "Lynx/2" if i % 60 == 0 else random_user_agent()
        for _ in range(rng.choice([1, 2, 3, 12])):
            add_session(f"person{i}", agent, rng.randrange(1, 15), 60, 40)
    for i in range(1500):
        add_session(
            f"gateway{i % 5}", random_user_agent(), rng.randrange(1, 15), 60, 40
        )
    for i in range(12):
        agent = random_user_agent() if i % 2 else f"tool{i}/1"
        add_session(f"robot-fast{i}", agent, 200, 3, 10_000)
        add_session(f"robot-slow{i}", agent, 300, 900, 10_000)
        add_session(f"robot-monitor{i}", agent, 300, 600, 1)
    lines += [
        make_log_row("robot-wide", stamp="20240101120000", link=f"/{i}")
        for i in range(3000)
    ]

    predictions = {
        row.ip: row
        for row in detect_robots(make_df(spark, "log_lines", lines)).collect()
    }
    detected = {ip for ip, row in predictions.items() if row.is_robot}
    expected = {ip for ip in predictions if ip.startswith("robot")}
    assert len(detected & expected) >= 0.95 * max(len(detected), len(expected))
    assert predictions["robot-wide"].links_per_hour == 3000
