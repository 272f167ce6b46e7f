"""DuckDB reference SQL for the individual report steps."""

from loglab.plans.labs_sql import LAB_RELATIONS
from loglab.plans.weblogs_sql import BROWSER_REPORT, LOG_RELATIONS

_VALUE_COLUMNS = "sheet_id, row_no, raw_value"
_RESULT_COLUMNS = "sheet_id, row_no, patient_id, test_code"

LINE_FIELDS = f"{LOG_RELATIONS} SELECT ip, stamp, link, user_agent FROM lines"

STAMP_DATES = f"{LOG_RELATIONS} SELECT stamp, dt FROM lines"

AGENT_BROWSERS = f"{LOG_RELATIONS} SELECT user_agent, browser FROM lines"

HITS_WITH_LISTINGS = f"{LOG_RELATIONS} SELECT ip, stamp, link, region FROM pairs"

HITS_WITH_A_REGION = f"{LOG_RELATIONS} SELECT batch_id, ip, region FROM pairs"

VOTES = f"{LOG_RELATIONS} SELECT DISTINCT ip, browser, region FROM located"

VOTE_COUNTS = f"{LOG_RELATIONS} SELECT region, browser, use_count FROM ranking"

FIRST_RANKED = f"{LOG_RELATIONS} SELECT * FROM ranking WHERE rank = 1"

VALUES_AS_TEXT = (
    f"SELECT {_VALUE_COLUMNS}, coalesce(raw_value, 'nan') AS text FROM lab_results"
)

VALUES_WITH_POINTS = (
    f"SELECT {_VALUE_COLUMNS}, replace(raw_value, ',', '.') AS text FROM lab_results"
)

STRICTLY_NORMALIZED = f"""
SELECT {_VALUE_COLUMNS}, CASE raw_value[1] WHEN 'П' THEN '+' WHEN 'О' THEN '-' ELSE raw_value END AS text
FROM lab_results
"""

LENIENTLY_NORMALIZED = f"""{LAB_RELATIONS}
SELECT {_VALUE_COLUMNS}, CASE WHEN measurement IS NULL THEN verdict ELSE raw_value END AS text FROM lenient
"""

DIGITS_AND_DOTS = f"SELECT {_VALUE_COLUMNS}, regexp_full_match(raw_value, '[0-9.]+') AS is_numeric FROM lab_results"

PLAIN_NUMBERS = f"""
SELECT {_VALUE_COLUMNS}, regexp_full_match(regexp_replace(raw_value, '[.]', ''), '[0-9]+') AS is_numeric
FROM lab_results
"""

MEASUREMENTS = (
    f"{LAB_RELATIONS} SELECT {_VALUE_COLUMNS}, number AS measurement FROM results"
)

RESULTS_WITH_CATALOG = f"""{LAB_RELATIONS}
SELECT {_RESULT_COLUMNS}, raw_value, test_name, min_value, max_value FROM strict
"""

RESULTS_WITH_BOUNDS = f"""{LAB_RELATIONS}
SELECT {_RESULT_COLUMNS}, raw_value, min_value, max_value, listed IS NOT NULL AS known_code FROM lenient
"""

STRICTLY_CLASSIFIED = (
    f"{LAB_RELATIONS} SELECT raw_value, min_value, max_value, verdict FROM strict"
)

LENIENTLY_CLASSIFIED = (
    f"{LAB_RELATIONS} SELECT raw_value, min_value, max_value, verdict FROM lenient"
)

ABNORMAL_RESULTS = (
    f"{LAB_RELATIONS} SELECT {_RESULT_COLUMNS}, verdict FROM strict WHERE bad"
)

RESULTS_OF_VALID_SHEETS = f"""{LAB_RELATIONS}
SELECT {_RESULT_COLUMNS}, verdict FROM strict
QUALIFY NOT bool_or(verdict = 'Некорректное значение') OVER (PARTITION BY sheet_id)
"""

RESULTS_OF_RETURNING_PATIENTS = """
SELECT * FROM lab_results QUALIFY count(patient_id) OVER (PARTITION BY patient_id) >= 2
"""

STRICT_COUNTS = f"{LAB_RELATIONS} SELECT patient_id, n_tests, n_bad FROM strict_tally"

LENIENT_COUNTS = f"""{LAB_RELATIONS}
SELECT patient_id, count(test_code) FILTER (NOT lookup_failed) AS n_tests,
       count(*) FILTER (
           NOT lookup_failed AND coalesce(verdict, '') NOT IN ('Норма', 'Отрицательный')) AS n_bad
FROM lenient WHERE patient_id IS NOT NULL GROUP BY patient_id
"""

COUNTS_AT_THRESHOLD = f"{STRICT_COUNTS} WHERE n_bad >= 2"

RESULTS_OF_FLAGGED = (
    f"{LAB_RELATIONS} SELECT * FROM lab_results SEMI JOIN flagged USING (patient_id)"
)

ABNORMAL_WITH_CONTACTS = f"""{LAB_RELATIONS}
SELECT {_RESULT_COLUMNS}, verdict, name, phone FROM abnormal JOIN patients ON id = patient_id
"""

FLAGGED_DETAILS = f"""{LAB_RELATIONS}
SELECT {_RESULT_COLUMNS}, measurement, verdict, name, phone
FROM strict JOIN flagged USING (patient_id) JOIN patients ON id = patient_id
"""

REPORT_WITH_HEADERS = f"""{LAB_RELATIONS}
SELECT phone AS "Телефон", name AS "Имя", test AS "Анализ", verdict AS "Заключение" FROM strict_report
"""

VERDICT_COUNTS = f"{LAB_RELATIONS} SELECT test_code, verdict, count(*) AS n_rows FROM strict GROUP BY ALL"

BROWSER_REPORT_TWICE = f"({BROWSER_REPORT}) UNION ALL ({BROWSER_REPORT})"

ROWS_PER_REGION = f"""{LOG_RELATIONS}, votes AS (
    SELECT ip, browser, min(region) AS region FROM detail GROUP BY ip, browser
), winners AS (
    SELECT region FROM votes GROUP BY region, browser
    QUALIFY count(*) = max(count(*)) OVER (PARTITION BY region)
)
SELECT region, (SELECT count(*) FROM detail WHERE detail.region = winners.region) AS detail_rows,
       count(*) AS winner_rows
FROM winners GROUP BY region
"""

EXPORT_MANIFEST = f"""{LAB_RELATIONS}, numbered AS (
    SELECT test_code, row_number() OVER (PARTITION BY test_code) - 1 AS n FROM strict_report
)
SELECT test_code, CAST(n // 1048575 AS INT) AS file_no, count(*) AS n_rows FROM numbered GROUP BY ALL
"""
