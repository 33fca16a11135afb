"""DuckDB batch queries that define the expected final results of the streaming jobs."""

from fitmill.plans.evaluation.sql import BINARY_ROWS, MULTICLASS_ROWS
from fitmill.plans.runs.sql import EARLY_STOPPING_CTES
from fitmill.plans.xray.sql import LABELLED_IMAGES

LATEST_READINGS = """
SELECT run_id, title, series, iteration, report_id, reported_at, reading FROM scalar_reports
QUALIFY row_number() OVER (PARTITION BY run_id, title, series, iteration ORDER BY reported_at DESC, report_id DESC) = 1
"""

SERIES_OVERVIEW = """
SELECT run_id, title, series, count(DISTINCT report_id) AS reports, min(reading) AS min_reading,
       max(reading) AS max_reading, max(iteration) AS last_iteration,
       last(reading ORDER BY iteration, reported_at, report_id) AS last_reading
FROM scalar_reports WHERE isfinite(reading) GROUP BY ALL
"""

F1_EARLY_STOP = f"""
WITH monitored AS (
    SELECT run_id, 3 AS patience, epoch, arg_max(valid_f1, line_no) AS value, value AS merit
    FROM metric_log WHERE epoch IS NOT NULL AND valid_f1 IS NOT NULL GROUP BY run_id, epoch
), {EARLY_STOPPING_CTES}
SELECT run_id, stop_epoch, best_epoch, best_value AS best_f1 FROM verdicts
"""

EPOCH_METRICS = f"""
WITH {BINARY_ROWS}, {MULTICLASS_ROWS},
used AS (
    SELECT run_id, task, epoch, phase, says_yes::INT = label AS hit, row_loss FROM scored
    UNION ALL SELECT run_id, task, epoch, phase, predicted = label, row_loss FROM classified
)
SELECT run_id, task, epoch, phase, count(*) AS n, count(*) FILTER (hit) AS correct, correct / n AS accuracy,
       avg(row_loss) AS loss
FROM used GROUP BY run_id, task, epoch, phase
"""

HOURLY_SCORING = """
WITH outputs AS (
    SELECT DISTINCT output_id, run_id, to_timestamp(floor(epoch(logged_at) / 3600) * 3600) AS hour_start,
           if(isfinite(score), score::DOUBLE, NULL) AS z
    FROM step_outputs WHERE task = 'binary'
)
SELECT run_id, hour_start, count(*) - count(z) AS errors, count(*) FILTER (z <= 0) AS class_0,
       count(*) FILTER (z > 0) AS class_1, avg(1 / (1 + exp(-z))) AS mean_probability
FROM outputs GROUP BY ALL
"""

LABEL_TABLE = f"WITH {LABELLED_IMAGES} SELECT * FROM labelled"
