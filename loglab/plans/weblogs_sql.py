"""DuckDB SQL reference implementations of the web log queries."""

# CTEs shared by all the queries below.
LOG_RELATIONS = """
WITH fields AS (
    SELECT *, split_part(data, chr(9), 1) AS ip, split_part(data, chr(9), 4) AS stamp,
           split_part(data, chr(9), 5) AS link, split_part(data, chr(9), 8) AS user_agent
    FROM log_lines
), lines AS (
    SELECT *, split_part(user_agent, '/', 1) AS browser,
           CASE WHEN regexp_full_match(stamp, '[0-9]{14}') AND stamp NOT LIKE '0000%'
                THEN try_strptime(stamp, '%Y%m%d%H%M%S') END AS ts,
           CAST(ts AS DATE) AS dt
    FROM fields
), hits AS (
    SELECT * FROM lines WHERE data IS NOT NULL
), listings AS (
    SELECT split_part(data, chr(9), 1) AS ip, split_part(data, chr(9), 2) AS region
    FROM ip_lines WHERE data IS NOT NULL
), homes AS (
    SELECT ip, min(region) AS region FROM listings GROUP BY ip
), located AS (
    SELECT * FROM hits JOIN homes USING (ip)
), pairs AS (
    SELECT * FROM hits JOIN listings USING (ip)
), detail AS (
    SELECT * FROM pairs
    WHERE dt IS NOT NULL AND length(link) <= 50 AND length(user_agent) <= 200 AND length(region) <= 30
), ranking AS (
    SELECT region, browser, count(DISTINCT ip) AS use_count,
           rank() OVER (PARTITION BY region ORDER BY count(DISTINCT ip) DESC) AS rank
    FROM located GROUP BY region, browser
)"""

PARSED_LINES = (
    f"{LOG_RELATIONS} SELECT batch_id, ip, dt, link, user_agent, browser FROM lines"
)

LOG_DETAIL = f"""{LOG_RELATIONS}
SELECT dt, link, user_agent, region,
       CASE WHEN dt IS NULL THEN 'bad_stamp' WHEN length(link) > 50 THEN 'long_link'
            WHEN length(user_agent) > 200 THEN 'long_user_agent'
            WHEN length(region) > 30 THEN 'long_region' END AS reason
FROM pairs
"""

STORED_DETAIL = f"{LOG_RELATIONS} SELECT dt, link, user_agent, region FROM detail"

REJECTED_LINES = f"""{LOG_RELATIONS}
SELECT batch_id, data,
       CASE WHEN data IS NULL THEN 'null_line'
            WHEN dt IS NULL THEN 'bad_stamp'
            WHEN ip NOT IN (SELECT ip FROM listings) THEN 'unlisted_ip'
            WHEN length(link) > 50 THEN 'long_link'
            WHEN length(user_agent) > 200 THEN 'long_user_agent'
            WHEN ip IN (SELECT ip FROM listings WHERE length(region) > 30) THEN 'long_region' END AS reason
FROM lines WHERE reason IS NOT NULL
"""

BROWSER_REPORT = f"{LOG_RELATIONS} SELECT region, browser FROM ranking WHERE rank = 1"

BROWSER_RANKING = f"{LOG_RELATIONS} SELECT * FROM ranking"

DAILY_WINNERS = f"""{LOG_RELATIONS}, counts AS (
    SELECT dt, region, browser, count(DISTINCT ip) AS use_count FROM located GROUP BY ALL
), totals AS (
    SELECT dt, region, count(DISTINCT ip) AS region_visitors FROM located GROUP BY ALL
)
SELECT * FROM counts JOIN totals USING (dt, region)
QUALIFY use_count = max(use_count) OVER (PARTITION BY dt, region)
"""

WEEKLY_SHARES = f"""{LOG_RELATIONS}, counts AS (
    SELECT CAST(date_trunc('week', dt) AS DATE) AS week_start, region, browser,
           count(DISTINCT ip) AS use_count
    FROM located WHERE dt IS NOT NULL GROUP BY ALL
), shares AS (
    SELECT *, use_count / sum(use_count) OVER (PARTITION BY week_start, region) AS share FROM counts
)
SELECT *, (SELECT max(CASE WHEN earlier.browser = shares.browser THEN earlier.share ELSE 0 END)
           FROM shares earlier
           WHERE earlier.region = shares.region AND earlier.week_start = shares.week_start - 7
          ) AS previous_share
FROM shares
"""

VERSION_REACH = f"""{LOG_RELATIONS}, users AS (
    SELECT browser, count(DISTINCT ip) AS n FROM hits GROUP BY ALL
)
SELECT browser, regexp_extract(substr(user_agent, length(browser) + 2), '^[0-9]*') AS major,
       count(DISTINCT ip) AS visitors, count(*) AS hits, count(DISTINCT ip) / max(n) AS reach
FROM hits JOIN users USING (browser) GROUP BY 1, 2
"""

MONTHLY_SWITCHES = f"""{LOG_RELATIONS}, usage AS (
    SELECT ip, CAST(date_trunc('month', dt) AS DATE) AS month_start, browser, count(*) AS n
    FROM hits WHERE dt IS NOT NULL GROUP BY ALL
), favourite AS (
    SELECT * FROM usage QUALIFY row_number() OVER (PARTITION BY ip, month_start ORDER BY n DESC, browser) = 1
)
SELECT b.month_start, a.browser AS from_browser, b.browser AS to_browser, count(*) AS visitors
FROM favourite a JOIN favourite b ON a.ip = b.ip AND b.month_start = a.month_start + INTERVAL 1 MONTH
GROUP BY ALL
"""

TRAFFIC_ROLLUP = f"""{LOG_RELATIONS}
SELECT CAST(3 - bit_count(grouping(region, browser, dt)) AS INT) AS depth, region, browser, dt,
       count(*) AS hits, count(DISTINCT ip) AS visitors, count(DISTINCT link) AS links
FROM located WHERE ts IS NOT NULL GROUP BY ROLLUP (region, browser, dt) HAVING count(*) > 0
"""

TOP_LINKS = f"""{LOG_RELATIONS}, links AS (
    SELECT region, link, count(DISTINCT ip) AS visitors, count(*) AS hits
    FROM located WHERE link <> '' GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY region ORDER BY visitors DESC, hits DESC) AS rank
FROM links QUALIFY rank <= 10
"""

VISITOR_SESSIONS = f"""{LOG_RELATIONS}, moments AS (
    SELECT ip, browser, ts, count(*) AS n, min(link) AS link FROM hits WHERE ts IS NOT NULL GROUP BY ALL
), gaps AS (
    SELECT *, epoch(ts) - epoch(lag(ts) OVER (PARTITION BY ip, browser ORDER BY ts)) AS gap FROM moments
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY ip, browser ORDER BY ts) AS visit FROM gaps
)
SELECT ip, browser, min(ts) AS started_at, max(ts) AS ended_at, CAST(sum(n) AS BIGINT) AS hits,
       arg_min(link, ts) AS entry_link, region
FROM numbered LEFT JOIN homes USING (ip) GROUP BY ip, browser, visit, region
"""

LINK_TRANSITIONS = f"""{LOG_RELATIONS}, gaps AS (
    SELECT *, epoch(ts) - epoch(lag(ts) OVER (PARTITION BY ip, browser ORDER BY ts, link)) AS gap
    FROM (SELECT DISTINCT ip, browser, ts, link FROM hits WHERE ts IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY ip, browser ORDER BY ts) AS visit FROM gaps
), steps AS (
    SELECT ip, lag(link) OVER walk AS earlier, link, lead(link) OVER walk AS later FROM numbered WHERE link <> ''
    WINDOW walk AS (PARTITION BY ip, browser, visit ORDER BY ts, link)
), moves AS (
    SELECT ip, link AS from_link, later AS to_link FROM steps
    UNION ALL SELECT ip, NULL, link FROM steps WHERE earlier IS NULL
)
SELECT from_link, to_link, count(*) AS n_moves, count(DISTINCT ip) AS visitors,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY from_link) AS share
FROM moves GROUP BY from_link, to_link
"""

DELIVERY_AUDIT = f"""{LOG_RELATIONS}
SELECT dt, count(*) AS n_lines, count(*) - count(DISTINCT data) AS n_repeats,
       count(DISTINCT batch_id) AS n_batches, count(*) FILTER (CAST(received_at AS DATE) - dt > 1) AS n_late,
       CAST(max(CAST(received_at AS DATE) - dt) AS INT) AS max_lag_days
FROM hits WHERE dt IS NOT NULL GROUP BY dt
"""

UNMAPPED_ADDRESSES = f"""{LOG_RELATIONS}
SELECT ip, count(*) AS hits, count(DISTINCT browser) AS n_browsers, min(dt) AS first_dt, max(dt) AS last_dt
FROM hits ANTI JOIN listings USING (ip) GROUP BY ip
"""

ADDRESS_CONFLICTS = f"""{LOG_RELATIONS}, repeated AS (
    SELECT ip, count(*) AS n_listings, count(DISTINCT region) AS n_regions, min(region) AS voting_region
    FROM listings GROUP BY ip HAVING count(*) > 1
)
SELECT ip, n_listings, n_regions, voting_region, count(data) AS hits,
       count(data) * (n_listings - 1) AS extra_rows
FROM repeated LEFT JOIN hits USING (ip) GROUP BY ip, n_listings, n_regions, voting_region
"""

COHORT_RETENTION = f"""{LOG_RELATIONS}, weeks AS (
    SELECT ip, region, CAST(date_trunc('week', dt) AS DATE) AS week, min(week) OVER (PARTITION BY ip) AS cohort_week
    FROM located WHERE dt IS NOT NULL
), cohorts AS (
    SELECT region, cohort_week, count(DISTINCT ip) AS cohort_size FROM weeks GROUP BY ALL
)
SELECT region, cohort_week, CAST((week - cohort_week) // 7 AS INT) AS weeks_later, count(DISTINCT ip) AS visitors,
       cohort_size, visitors / cohort_size AS retention
FROM weeks JOIN cohorts USING (region, cohort_week) GROUP BY region, cohort_week, week, cohort_size
"""

CLIENT_FEATURES = f"""{LOG_RELATIONS}, requests AS (
    SELECT DISTINCT ip, user_agent, link, ts, floor(epoch(ts) / 600) AS period FROM hits
), gaps AS (
    SELECT *, epoch(ts) - epoch(lag(ts) OVER (PARTITION BY ip, user_agent ORDER BY ts)) AS silence,
           CASE WHEN silence <= 7200 THEN silence END AS gap
    FROM (SELECT DISTINCT ip, user_agent, ts FROM requests WHERE ts IS NOT NULL)
), rhythms AS (
    SELECT ip, user_agent, count(*) AS active_seconds, count(*) / count(*) FILTER (gap IS NULL) AS seconds_per_stretch,
           geomean(gap) AS typical_gap, stddev(ln(gap)) AS gap_spread, CAST(max(gap) AS BIGINT) AS longest_gap,
           avg(CAST(gap > 90 AS INT)) AS pause_share, avg(CAST(hour(ts) < 6 AS INT)) AS night_share
    FROM gaps GROUP BY ip, user_agent
), links AS (
    SELECT ip, user_agent, count(*) AS n, count(*) OVER (PARTITION BY link) AS audience
    FROM requests GROUP BY ip, user_agent, link
), interests AS (
    SELECT ip, user_agent, count(*) AS n_links, count(*) / sum(n) AS new_link_share,
           geomean(audience) AS typical_audience
    FROM links GROUP BY ip, user_agent
), crowds AS (
    SELECT ip, user_agent, count(*) OVER crowd AS agents, sum(count(*)) OVER crowd AS n
    FROM requests WHERE ts IS NOT NULL GROUP BY ip, user_agent, period WINDOW crowd AS (PARTITION BY ip, period)
), company AS (
    SELECT ip, user_agent, avg(agents) AS agents_at_once, sum(agents - 1) / sum(n) AS agent_turnover
    FROM crowds GROUP BY ip, user_agent
)
FROM (SELECT ip, user_agent, count(*) AS hits FROM hits GROUP BY ALL)
LEFT JOIN rhythms USING (ip, user_agent) JOIN interests USING (ip, user_agent) LEFT JOIN company USING (ip, user_agent)
"""
