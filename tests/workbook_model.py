"""Reference model that computes the expected output of the workbook jobs per file, without Spark."""

from loglab.plans.labs_sql import LAB_RELATIONS
from loglab.plans.loads_sql import LENIENT_REPORT, SHEET_OUTCOMES, STRICT_REPORT

LENIENT_ROWS_OF_ANY_WIDTH = f"""{LAB_RELATIONS}
SELECT phone, name, test_code, verdict
FROM lenient JOIN lenient_tally USING (patient_id) JOIN patients ON id = patient_id
WHERE lenient_tally.flagged AND verdict IN ('Положительный', 'Понижен', 'Повышен')
"""
