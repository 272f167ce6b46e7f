"""DuckDB reference SQL for the streaming jobs' output once all input is processed."""

from loglab.plans.labs_sql import LAB_RELATIONS
from loglab.plans.weblogs_sql import LOG_RELATIONS

DETAIL_WITH_BATCHES = (
    f"{LOG_RELATIONS} SELECT batch_id, dt, link, user_agent, region FROM detail"
)

WINNERS_WITH_COUNTS = (
    f"{LOG_RELATIONS} SELECT region, browser, use_count FROM ranking WHERE rank = 1"
)

HOURLY_TRAFFIC = f"""{LOG_RELATIONS}
SELECT date_trunc('hour', ts) AS hour_start, region, count(DISTINCT data) AS hits,
       count(DISTINCT ip) AS visitors
FROM located WHERE ts BETWEEN received_at - INTERVAL 168 HOURS AND received_at GROUP BY ALL
"""

DAILY_QUALITY = f"""{LAB_RELATIONS}
SELECT CAST(received_at AS DATE) AS received_date, count(*) AS n_rows,
       count(*) - count(patient_id) AS n_no_patient, count(*) - count(listed) AS n_unknown_code,
       count(*) FILTER (listed AND worded = 'Некорректное значение') AS n_invalid
FROM results LEFT JOIN ranges USING (test_code) GROUP BY ALL
"""

PATIENT_ALERTS = f"""{LAB_RELATIONS}
SELECT patient_id, received_at AS alerted_at, sheet_id, row_no,
       (SELECT min(phone) FROM patients WHERE id = patient_id) AS phone
FROM abnormal QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY received_at, sheet_id, row_no) = 2
"""
