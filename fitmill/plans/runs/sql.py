"""Independent reference implementations of the training run queries in DuckDB SQL."""

from fitmill.plans.evaluation.sql import BINARY_COUNTS, BINARY_ROWS
from fitmill.sources.tables import METRIC_COLUMNS

_METRICS = ", ".join(METRIC_COLUMNS)
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_POINTS = f"""
points AS (
    SELECT * FROM (SELECT DISTINCT run_id, line_no, epoch, {_METRICS} FROM metric_log)
    UNPIVOT (reading FOR series IN ({_METRICS}))
)"""
_MONITORED = f"""{_POINTS},
monitored AS (
    SELECT run_id, monitor, if(patience >= 1, patience, 3) AS patience, epoch, arg_max(reading, line_no) AS value,
           arg_max(if(monitor_mode = 'min', -reading, reading), line_no) AS merit
    FROM points JOIN training_runs USING (run_id)
    WHERE series = monitor AND monitor_mode IN ('max', 'min') AND epoch IS NOT NULL GROUP BY ALL
)"""
_BEST = f"""{_MONITORED},
best AS (
    SELECT run_id, monitor, first(epoch ORDER BY merit DESC, epoch) AS best_epoch,
           first(value ORDER BY merit DESC, epoch) AS best_value, max(epoch) AS last_epoch,
           arg_max(value, epoch) AS last_reading
    FROM monitored WHERE isfinite(value) GROUP BY ALL
)"""
# Reads a "monitored" relation (run_id, patience, epoch, value, merit) and yields one early stopping result per run.
EARLY_STOPPING_CTES = """
marked AS (
    SELECT *, row_number() OVER run AS place,
           coalesce(merit > max(merit) OVER (run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
               AND isfinite(value) AS improves
    FROM monitored WINDOW run AS (PARTITION BY run_id ORDER BY epoch)
), waited AS (
    SELECT *, place - max(place) FILTER (improves) OVER (PARTITION BY run_id ORDER BY epoch) AS wait FROM marked
), stopped AS (
    SELECT *, min(epoch) FILTER (NOT isfinite(value) OR wait >= patience) OVER (PARTITION BY run_id) AS stop_epoch
    FROM waited
), verdicts AS (
    SELECT run_id, count(*) AS epochs, stop_epoch,
           max(epoch) FILTER (improves AND coalesce(epoch < stop_epoch, true)) AS best_epoch,
           arg_max(value, epoch) FILTER (improves AND coalesce(epoch < stop_epoch, true)) AS best_value,
           count(*) FILTER (epoch > stop_epoch) AS epochs_after
    FROM stopped GROUP BY run_id, stop_epoch
)"""


def _parse_cell(name: str, data_type: str) -> str:
    pattern = (
        f"{_DECIMAL_PATTERN}|nan|inf|-inf" if data_type == "DOUBLE" else "[+-]?[0-9]+"
    )
    cell_expr = f"cells[list_position(header, '{name}')]"
    return (
        f"if(regexp_full_match({cell_expr}, '{pattern}'), TRY_CAST({cell_expr} AS {data_type}), NULL) AS {name}, "
        f"coalesce({cell_expr}, '') = '' OR {name} IS NOT NULL AS {name}_fits"
    )


_LOG_COLUMN_TYPES = {"epoch": "INT", "step": "BIGINT"} | dict.fromkeys(
    METRIC_COLUMNS, "DOUBLE"
)

METRIC_FILE_LINES = rf"""
WITH files AS (SELECT run_id, regexp_split_to_array(metrics_csv, '\r?\n') AS lines FROM training_runs),
bodies AS (SELECT run_id, string_split(lines[1], ',') AS header, [x FOR x IN lines[2:] IF x <> ''] AS body FROM files),
split AS (
    SELECT run_id, header, unnest(range(1, len(body) + 1)) AS line_no, string_split(unnest(body), ',') AS cells
    FROM bodies
), typed AS (SELECT *, {", ".join(_parse_cell(*field) for field in _LOG_COLUMN_TYPES.items())} FROM split),
judged AS (
    SELECT *, len(cells) = len(header) AND {" AND ".join(f"{name}_fits" for name in _LOG_COLUMN_TYPES)} AS ok FROM typed
)
SELECT run_id, line_no, if(ok, 'ok', 'bad_line') AS status,
       {", ".join(f"if(ok, {name}, NULL) AS {name}" for name in _LOG_COLUMN_TYPES)}
FROM judged
"""

MASKED_PARAMS = """
WITH listed AS (
    SELECT run_id, unnest(params, recursive := true), unnest(range(len(params))) AS place FROM training_runs
),
latest AS (SELECT run_id, param, last(setting ORDER BY place) AS text FROM listed WHERE param IS NOT NULL GROUP BY ALL)
SELECT run_id, param, contains(param, 'SECRET') OR contains(param, 'KEY') AS is_secret,
       CASE WHEN NOT is_secret OR coalesce(text, '') = '' THEN text
            WHEN length(text) > 8 THEN left(text, 4) || '****' || right(text, 4) ELSE '****' END AS setting
FROM latest
"""

EPOCH_TABLE = f"""
SELECT run_id, epoch, count(DISTINCT line_no) AS line_count, max(step) AS step,
       {", ".join(f"arg_max({name}, line_no) AS {name}" for name in METRIC_COLUMNS)}
FROM metric_log WHERE epoch IS NOT NULL GROUP BY run_id, epoch
"""

LEARNING_CURVES = f"""
WITH {_POINTS}
SELECT run_id, series, (row_number() OVER (PARTITION BY run_id, series ORDER BY line_no) - 1)::INT AS point_no,
       epoch, reading
FROM points WHERE NOT isnan(reading)
"""

BOOSTING_CURVES = """
WITH curves AS (
    SELECT run_id, unnest(range(len(eval_curves)))::INT AS curve_no, unnest(eval_curves) AS curve FROM training_runs
)
SELECT * FROM (
    SELECT run_id, curve_no, unnest(range(len(curve.points)))::INT AS iteration, curve.metric AS metric,
           unnest(curve.points) AS reading
    FROM curves
) WHERE reading IS NOT NULL
"""

EVERY_TENTH_STEP = """
SELECT DISTINCT report_id, run_id, title, series, iteration, reading FROM scalar_reports WHERE iteration % 10 = 0
"""

DURATIONS = f"""
WITH parsed AS (
    SELECT run_id, if(regexp_full_match(elapsed, ' *{_DECIMAL_PATTERN} *'), TRY_CAST(elapsed AS DOUBLE), NULL) AS x
    FROM training_runs
), whole AS (
    SELECT run_id, if(x > 0 AND x <= 1e12, x, 0) AS total_seconds, floor(total_seconds)::BIGINT AS s FROM parsed
)
SELECT run_id, total_seconds, s // 3600 AS hours, (s % 3600 // 60)::INT AS minutes,
       total_seconds - s // 60 * 60 AS seconds, printf('%d:%02d:%02d', s // 3600, s % 3600 // 60, s % 60) AS clock
FROM whole
"""

BEST_EPOCH = f"WITH {_BEST} SELECT * FROM best"

EARLY_STOP = (
    f"WITH {_MONITORED}, {EARLY_STOPPING_CTES} SELECT * EXCLUDE epochs FROM verdicts"
)

LEADERBOARD = f"""
WITH {_BEST}
SELECT experiment, monitor, monitor_mode,
       row_number() OVER (
           PARTITION BY experiment, monitor, monitor_mode
           ORDER BY if(monitor_mode = 'min', best_value, -best_value), run_id
       )::INT AS place,
       run_id, best_epoch, best_value, [x.setting FOR x IN params IF x.param = 'learning_rate'][-1] AS learning_rate
FROM best JOIN training_runs USING (run_id, monitor) QUALIFY place <= 10
"""

BOOSTING_STOP = """
WITH curves AS (SELECT run_id, [x.points FOR x IN eval_curves IF x.metric = 'loss'][1] AS losses FROM training_runs),
points AS (
    SELECT run_id, len(losses)::INT AS rounds, unnest(range(len(losses)))::INT AS place,
           unnest([if(isfinite(x), x, NULL) FOR x IN losses]) AS loss
    FROM curves
), marked AS (
    SELECT *, loss < coalesce(min(loss) OVER (run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'inf') AS improves
    FROM points WINDOW run AS (PARTITION BY run_id ORDER BY place)
), waited AS (
    SELECT *, place - max(place) FILTER (improves) OVER (PARTITION BY run_id ORDER BY place) AS wait FROM marked
), stopped AS (SELECT *, min(place) FILTER (wait = 50) OVER (PARTITION BY run_id) AS stop_round FROM waited)
SELECT run_id, rounds, stop_round, max(place) AS best_round, min(loss) AS best_loss
FROM stopped WHERE improves AND coalesce(place < stop_round, true) GROUP BY ALL
"""

SELECTION_FROM_OUTPUTS = f"""
WITH {BINARY_ROWS},
batches AS (
    SELECT run_id, epoch, batch_idx, count(*) AS n, {BINARY_COUNTS} FROM scored WHERE phase = 'valid' GROUP BY ALL
),
monitored AS (
    SELECT run_id, 3 AS patience, epoch, round(sum(n * 2 * tp / greatest(2 * tp + fp + fn, 1)) / sum(n), 9) AS value,
           value AS merit
    FROM batches GROUP BY run_id, epoch
), {EARLY_STOPPING_CTES}
SELECT run_id, epochs, stop_epoch, best_epoch, best_value AS best_f1 FROM verdicts
"""
