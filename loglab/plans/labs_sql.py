"""DuckDB reference SQL for the lab queries."""

# Common CTEs shared by the lab queries.
LAB_RELATIONS = """
WITH RECURSIVE tests AS (
    SELECT id AS test_code, name AS test_name,
           CASE WHEN NOT isnan(min_value) THEN min_value END AS min_value,
           CASE WHEN NOT isnan(max_value) THEN max_value END AS max_value
    FROM test_catalog WHERE id IS NOT NULL
), ranges AS (
    SELECT test_code, min_value, max_value, true AS listed FROM tests
    QUALIFY row_number() OVER (
        PARTITION BY test_code ORDER BY min_value NULLS FIRST, max_value NULLS FIRST) = 1
), results AS (
    SELECT *,
           CASE WHEN regexp_full_match(raw_value, '[0-9]+[.,]?[0-9]*|[.,][0-9]+')
                THEN CAST(replace(raw_value, ',', '.') AS DOUBLE) END AS number,
           CASE WHEN raw_value = '+' OR raw_value LIKE 'П%' THEN 'Положительный'
                WHEN raw_value = '-' OR raw_value LIKE 'О%' THEN 'Отрицательный'
                WHEN number IS NULL THEN 'Некорректное значение' END AS worded,
           lower(coalesce(raw_value, 'nan')) AS lowered
    FROM lab_results
), strict AS (
    SELECT *, number AS measurement,
           coalesce(worded, CASE WHEN number < min_value THEN 'Понижен'
                                 WHEN number > max_value THEN 'Повышен' ELSE 'Норма' END) AS verdict,
           verdict IN ('Положительный', 'Понижен', 'Повышен') AS bad
    FROM results JOIN tests USING (test_code)
), abnormal AS (
    SELECT * FROM strict WHERE bad AND patient_id IS NOT NULL
), flagged AS (
    SELECT patient_id, count(*) AS n_bad FROM abnormal GROUP BY patient_id HAVING count(*) >= 2
), strict_tally AS (
    SELECT patient_id, count(*) AS n_tests, count(*) FILTER (bad) AS n_bad, n_bad >= 2 AS flagged
    FROM strict GROUP BY patient_id
), strict_report AS (
    SELECT test_code, phone, name, test_name AS test, verdict
    FROM abnormal JOIN flagged USING (patient_id) JOIN patients ON id = patient_id
), lenient AS (
    SELECT *, CASE WHEN raw_value NOT LIKE '%,%' THEN number END AS measurement,
           CASE WHEN lowered[1] IN ('п', '+') THEN 'Положительный'
                WHEN lowered[1] IN ('о', '-') THEN 'Отрицательный'
                WHEN measurement IS NULL THEN lowered
                WHEN measurement > max_value THEN 'Повышен'
                WHEN measurement < min_value THEN 'Понижен'
                WHEN measurement BETWEEN min_value AND max_value THEN 'Норма' END AS verdict,
           measurement IS NOT NULL AND listed IS NULL AS lookup_failed
    FROM results LEFT JOIN ranges USING (test_code)
), lenient_tally AS (
    SELECT patient_id, count(test_code) FILTER (NOT lookup_failed) AS n_tests,
           count(*) FILTER (
               NOT lookup_failed AND coalesce(verdict, '') NOT IN ('Норма', 'Отрицательный')) AS n_bad,
           count(*) FILTER (lookup_failed) AS n_set_aside, n_bad >= 2 AS flagged
    FROM lenient WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) >= 2
), judged_once AS (
    SELECT DISTINCT *, coalesce(worded, CASE WHEN number < min_value THEN 'Понижен'
                                             WHEN number > max_value THEN 'Повышен'
                                             ELSE 'Норма' END) AS verdict
    FROM results JOIN ranges USING (test_code)
)"""

STRICT_VERDICTS = f"""{LAB_RELATIONS}
SELECT sheet_id, row_no, patient_id, test_code, test_name, measurement, min_value, max_value, verdict
FROM strict
"""

LENIENT_VERDICTS = f"""{LAB_RELATIONS}
SELECT sheet_id, row_no, patient_id, test_code, measurement, verdict, lookup_failed FROM lenient
"""

VOCABULARY_READINGS = f"""{LAB_RELATIONS}, words AS (
    SELECT lowered AS value_text, count(*) AS n_rows
    FROM results WHERE raw_value IS NOT NULL AND number IS NULL GROUP BY ALL
)
SELECT *,
       CASE WHEN value_text[1] IN ('п', '+') THEN 'Положительный'
            WHEN value_text[1] IN ('о', '-') THEN 'Отрицательный' END AS default_reading,
       CASE WHEN regexp_matches(value_text, '^(пол|обнаруж|выявл|[+])') THEN 'Положительный'
            WHEN regexp_matches(value_text, '^(отр|не обнаруж|не выявл|-)') THEN 'Отрицательный'
            END AS custom_reading,
       default_reading IS DISTINCT FROM custom_reading AS differs
FROM words
"""

STRICT_TALLY = f"{LAB_RELATIONS} SELECT * FROM strict_tally"

LENIENT_TALLY = f"{LAB_RELATIONS} SELECT * FROM lenient_tally"

VERDICT_DIFFERENCES = f"""{LAB_RELATIONS}, readings AS (
    SELECT patient_id,
           CASE WHEN listed IS NULL THEN 'dropped' WHEN worded IS NOT NULL THEN worded
                WHEN number < tests.min_value THEN 'Понижен'
                WHEN number > tests.max_value THEN 'Повышен' ELSE 'Норма' END AS strict_verdict,
           CASE WHEN lookup_failed THEN 'error' WHEN verdict IS NULL THEN 'undecided'
                WHEN verdict = lowered THEN 'junk' ELSE verdict END AS lenient_verdict
    FROM lenient LEFT JOIN tests USING (test_code)
)
SELECT strict_verdict, lenient_verdict, count(*) AS n_rows, count(DISTINCT patient_id) AS n_patients,
       strict_verdict = lenient_verdict AS agree
FROM readings GROUP BY 1, 2
"""

FLAG_DIFFERENCES = f"""{LAB_RELATIONS}
SELECT patient_id, coalesce(s.n_bad, 0) AS strict_bad, coalesce(l.n_bad, 0) AS lenient_bad,
       CASE WHEN strict_bad >= 2 THEN 'strict' ELSE 'lenient' END AS flagged_by
FROM strict_tally s FULL JOIN lenient_tally l USING (patient_id)
WHERE patient_id IS NOT NULL AND (strict_bad >= 2) <> (lenient_bad >= 2)
"""

REJECTED_RESULTS = f"""{LAB_RELATIONS}
SELECT sheet_id, row_no, patient_id, test_code, raw_value,
       CASE WHEN listed IS NULL THEN 'unknown_code'
            WHEN worded = 'Некорректное значение' THEN 'invalid_value'
            WHEN patient_id IS NULL THEN 'no_patient'
            WHEN patient_id NOT IN (SELECT id FROM patients WHERE id IS NOT NULL) THEN 'no_contact'
            END AS reason
FROM results LEFT JOIN ranges USING (test_code) WHERE reason IS NOT NULL
"""

CATALOG_AUDIT = f"""{LAB_RELATIONS}, entries AS (
    SELECT test_code, count(*) AS n, count(DISTINCT (min_value, max_value)) AS n_ranges,
           bool_or(min_value > max_value) AS inverted,
           bool_or(min_value IS NULL OR max_value IS NULL) AS open_ended
    FROM tests GROUP BY test_code
), uses AS (
    SELECT test_code, count(*) AS n, count(number) AS n_numbers
    FROM results WHERE test_code IS NOT NULL GROUP BY test_code
)
SELECT test_code, coalesce(entries.n, 0) AS n_catalog_rows, coalesce(n_ranges, 0) AS n_ranges,
       coalesce(inverted, false) AS inverted, coalesce(open_ended, false) AS open_ended,
       coalesce(uses.n, 0) AS n_results, coalesce(n_numbers, 0) AS n_numbers
FROM entries FULL JOIN uses USING (test_code)
"""

UNREACHABLE_PATIENTS = f"""{LAB_RELATIONS}
SELECT patient_id,
       CASE WHEN patient_id IN (SELECT id FROM patients) THEN 'no_phone' ELSE 'no_contact' END AS reason,
       count(*) AS n_bad, max(received_at) AS last_abnormal_at
FROM abnormal ANTI JOIN patients ON id = patient_id AND regexp_matches(phone, '[1-9]')
GROUP BY patient_id HAVING count(*) >= 2
"""

CALL_LIST = f"""{LAB_RELATIONS}, contacts AS (
    SELECT id AS patient_id, min(name) AS name, string_agg(DISTINCT phone, '; ' ORDER BY phone) AS phones
    FROM patients GROUP BY id
), notes AS (
    SELECT patient_id, string_agg(DISTINCT note, '; ' ORDER BY note) AS findings
    FROM (SELECT patient_id, test_code || ':' || verdict AS note FROM abnormal) GROUP BY patient_id
)
SELECT * FROM contacts JOIN notes USING (patient_id) JOIN flagged USING (patient_id)
"""

THRESHOLD_SWEEP = f"""{LAB_RELATIONS}, counts AS (
    SELECT count(*) AS n, count(DISTINCT test_code) AS codes FROM abnormal GROUP BY patient_id
)
SELECT CAST(level AS INT) AS min_bad, count(n) AS n_patients, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows,
       count(*) FILTER (codes >= level) AS n_patients_by_code
FROM range(1, 11) levels(level) LEFT JOIN counts ON n >= level GROUP BY level
"""

MONTHLY_VERDICT_RATES = f"""{LAB_RELATIONS}
SELECT test_code, CAST(date_trunc('month', received_at) AS DATE) AS month_start,
       count(*) FILTER (verdict = 'Положительный') AS n_positive,
       count(*) FILTER (verdict = 'Отрицательный') AS n_negative,
       count(*) FILTER (verdict = 'Понижен') AS n_low, count(*) FILTER (verdict = 'Повышен') AS n_high,
       count(*) FILTER (verdict = 'Норма') AS n_normal,
       count(*) FILTER (verdict = 'Некорректное значение') AS n_invalid,
       count(*) FILTER (bad) / nullif(count(*) - n_invalid, 0) AS abnormal_rate
FROM strict GROUP BY 1, 2
"""

WORST_DEVIATIONS = f"""{LAB_RELATIONS}
SELECT sheet_id, row_no, patient_id, test_code, verdict, number AS measurement,
       CASE verdict WHEN 'Понижен' THEN min_value ELSE max_value END AS bound,
       rank() OVER (PARTITION BY test_code, verdict
                    ORDER BY CASE verdict WHEN 'Понижен' THEN number ELSE -number END) AS rank
FROM judged_once WHERE verdict IN ('Понижен', 'Повышен') QUALIFY rank <= 10
"""

RETEST_TRANSITIONS = f"""{LAB_RELATIONS}, steps AS (
    SELECT test_code, verdict AS from_verdict, lead(verdict) OVER series AS to_verdict,
           epoch_us(lead(received_at) OVER series) - epoch_us(received_at) AS micros
    FROM judged_once WHERE patient_id IS NOT NULL AND verdict <> 'Некорректное значение'
    WINDOW series AS (PARTITION BY patient_id, test_code ORDER BY received_at, sheet_id, row_no)
)
SELECT test_code, from_verdict, to_verdict, count(*) AS n_pairs, avg(micros) / 86400e6 AS mean_days
FROM steps WHERE to_verdict IS NOT NULL GROUP BY ALL
"""

FREQUENT_TEST_SETS = f"""{LAB_RELATIONS}, items AS (
    SELECT * FROM (SELECT DISTINCT patient_id, test_code FROM abnormal)
    QUALIFY count(*) OVER (PARTITION BY patient_id) >= 2
), baskets AS (
    SELECT count(DISTINCT patient_id) AS n FROM items
), grown AS (
    SELECT patient_id, [test_code] AS chosen FROM items
    UNION ALL
    SELECT patient_id, list_append(chosen, test_code) FROM grown JOIN items USING (patient_id)
    WHERE test_code > chosen[-1] AND len(chosen) < 4
    QUALIFY 100 * count(*) OVER (PARTITION BY chosen, test_code) >= greatest(500, (SELECT n FROM baskets))
)
SELECT array_to_string(chosen, ' + ') AS codes, CAST(len(chosen) AS INT) AS n_codes, count(*) AS n_patients,
       count(*) / (SELECT n FROM baskets) AS support
FROM grown WHERE len(chosen) >= 2 GROUP BY chosen
"""

CONTACT_GROUPS = """
WITH RECURSIVE phones AS (
    SELECT DISTINCT id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM patients
    WHERE id IS NOT NULL AND length(digits) >= 7 AND regexp_matches(digits, '[1-9]')
), reach AS (
    SELECT id AS patient_id, id AS other FROM patients WHERE id IS NOT NULL
    UNION
    SELECT patient_id, b.id FROM reach JOIN phones a ON a.id = other JOIN phones b ON a.digits = b.digits
)
SELECT patient_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY patient_id
"""
