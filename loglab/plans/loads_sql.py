"""DuckDB reference SQL for the trial runs of the batch jobs."""

from loglab.plans.labs_sql import LAB_RELATIONS
from loglab.plans.weblogs_sql import LOG_RELATIONS

RUN_NUMBER = """CASE WHEN received_at < TIMESTAMP '2024-02-01' THEN 1
                     WHEN received_at < TIMESTAMP '2024-03-01' THEN 2 ELSE 3 END"""

STORED_BROWSER_REPORT = f"""{LOG_RELATIONS}, votes AS (
    SELECT ip, browser, min(region) AS region FROM detail GROUP BY ip, browser
), winners AS (
    SELECT region, browser FROM votes GROUP BY region, browser
    QUALIFY count(*) = max(count(*)) OVER (PARTITION BY region)
)
SELECT * FROM winners WHERE length(browser) <= 10
"""

LOAD_VIOLATIONS = f"""{LOG_RELATIONS}, rules(rule, violations) AS (
    SELECT 'stamp', count(*) FROM hits WHERE dt IS NULL
    UNION ALL SELECT 'link', count(*) FROM pairs WHERE length(link) > 50
    UNION ALL SELECT 'user_agent', count(*) FROM pairs WHERE length(user_agent) > 200
    UNION ALL SELECT 'region', count(*) FROM pairs WHERE length(region) > 30
    UNION ALL SELECT 'browser', count(*) FROM ranking WHERE rank = 1 AND length(browser) > 10
)
SELECT *, violations = 0 AS passed FROM rules
"""

BATCH_OUTCOMES = f"""{LOG_RELATIONS}, judged AS (
    SELECT batch_id, (data IS NOT NULL AND dt IS NULL) OR EXISTS (
               SELECT 1 FROM listings WHERE listings.ip = lines.ip
               AND (length(link) > 50 OR length(user_agent) > 200 OR length(region) > 30)) AS bad,
           (SELECT count(*) FROM listings WHERE listings.ip = lines.ip) AS n_pairs
    FROM lines
)
SELECT batch_id, count(*) AS n_lines, count(*) FILTER (bad) AS bad_lines, bad_lines = 0 AS loaded,
       CAST(CASE WHEN loaded THEN sum(n_pairs) ELSE 0 END AS BIGINT) AS detail_rows
FROM judged GROUP BY batch_id
"""

DETAIL_ROWS_PER_RUN = f"""{LOG_RELATIONS}
SELECT {RUN_NUMBER} AS run_no, dt, region, count(*) AS n_rows FROM detail GROUP BY ALL
"""

DETAIL_ROWS_AFTER_BACKFILL = f"""{LOG_RELATIONS}
SELECT dt, region, count(*) FILTER (CAST(received_at AS DATE) <= dt + 1) AS n_before, count(*) AS n_rows
FROM detail WHERE CAST(received_at AS DATE) <= dt + 1 OR dt BETWEEN '2024-02-01' AND '2024-02-29'
GROUP BY dt, region
"""

WINNER_CHANGES = f"""{LOG_RELATIONS}, winners AS (
    SELECT CAST(run AS INT) AS run_no, region, browser
    FROM located JOIN range(1, 4) runs(run) ON {RUN_NUMBER} <= run GROUP BY run, region, browser
    QUALIFY count(DISTINCT ip) = max(count(DISTINCT ip)) OVER (PARTITION BY run, region)
), former AS (
    SELECT run_no + 1 AS run_no, region, browser FROM winners WHERE run_no < 3
)
SELECT *, 'insert' AS action FROM (FROM winners EXCEPT FROM former)
UNION ALL SELECT *, 'delete' FROM (FROM former EXCEPT FROM winners)
"""

STRICT_REPORT = f"{LAB_RELATIONS} SELECT phone, name, test, verdict FROM strict_report"

LENIENT_REPORT = f"""{LAB_RELATIONS}
SELECT phone, name, test_code AS test, verdict
FROM lenient JOIN lenient_tally USING (patient_id) JOIN patients ON id = patient_id
WHERE lenient_tally.flagged AND verdict IN ('Положительный', 'Понижен', 'Повышен')
  AND NOT coalesce(length(phone) > 20 OR length(name) > 100 OR length(test_code) > 20, false)
"""

SHEET_OUTCOMES = f"""{LAB_RELATIONS}, sized AS (
    SELECT *, count(patient_id) OVER (PARTITION BY sheet_id, patient_id) AS patient_rows FROM lenient
)
SELECT sheet_id, count(*) AS n_rows,
       count(*) FILTER (listed AND worded = 'Некорректное значение') AS n_invalid,
       count(*) FILTER (lookup_failed AND patient_rows >= 2) AS n_unknown_numbers,
       n_invalid = 0 AS strict_ok, n_unknown_numbers = 0 AS lenient_ok
FROM sized GROUP BY sheet_id
"""

FLAGGED_PATIENTS_BY_RUN = f"""{LAB_RELATIONS}, runs AS (
    SELECT patient_id, list_sort(list({RUN_NUMBER})) AS runs FROM abnormal GROUP BY patient_id
)
SELECT patient_id, len(runs) AS n_bad, runs[2] AS flagged_run, runs[-1] AS changed_run
FROM runs WHERE n_bad >= 2
"""

LATEST_RESULTS = """
SELECT patient_id, test_code, raw_value, received_at, sheet_id, row_no FROM lab_results
WHERE patient_id IS NOT NULL AND test_code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY patient_id, test_code ORDER BY received_at DESC, sheet_id DESC, row_no DESC) = 1
"""

EXPORTED_ROWS_BY_TEST = f"""{LAB_RELATIONS}, numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY test_code
        ORDER BY phone NULLS FIRST, name NULLS FIRST, test NULLS FIRST, verdict) - 1 AS n
    FROM strict_report
)
SELECT test_code, CAST(n // 1048575 AS INT) AS file_no, CAST(n % 1048575 AS INT) AS row_index,
       phone, name, test, verdict
FROM numbered
"""
