"""Independent reference implementations of the evaluation queries in DuckDB SQL."""

BINARY_ROWS = """
scored AS (
    SELECT *, score > 0 AS says_yes,
           greatest(if(label = 1, -z, z), 0) + ln(1 + exp(-abs(z))) AS row_loss
    FROM (SELECT DISTINCT *, score::DOUBLE AS z FROM step_outputs)
    WHERE task = 'binary' AND label IN (0, 1) AND isfinite(score)
)"""
_SOFTMAX = """
shifted AS (
    SELECT *, list_max(z) AS top, [exp(x - top) FOR x IN z] AS powers, (list_position(z, top) - 1)::INT AS predicted
    FROM (
        SELECT DISTINCT *,
               if(list_bool_and([coalesce(isfinite(x), false) FOR x IN logits]), logits, NULL)::DOUBLE[] AS z
        FROM step_outputs WHERE task = 'multiclass'
    )
), soft AS (SELECT *, list_sum(powers) AS mass FROM shifted)"""
MULTICLASS_ROWS = f"""{_SOFTMAX},
classified AS (
    SELECT *, [x / mass FOR x IN powers] AS probabilities, ln(mass) + (top - z[label + 1]) AS row_loss
    FROM soft WHERE label >= 0 AND label < len(z)
)"""
_EPOCH_KEYS = "run_id, epoch, phase"
_BATCH_KEYS = f"{_EPOCH_KEYS}, batch_idx"
_WEIGHTS = "(SELECT run_id, pos_weight FROM training_runs WHERE isfinite(pos_weight) AND pos_weight > 0)"
BINARY_COUNTS = """
    count(*) FILTER (says_yes AND label = 1) AS tp, count(*) FILTER (says_yes AND label = 0) AS fp,
    count(*) FILTER (NOT says_yes AND label = 0) AS tn, count(*) FILTER (NOT says_yes AND label = 1) AS fn"""


def _class_counts(keys: str) -> str:
    """Build a subquery of per-class counts: support ``s``, predictions ``p`` and true positives ``t``."""
    return f"""(
    SELECT {keys}, class, sum(s)::BIGINT AS s, sum(p)::BIGINT AS p, sum(t)::BIGINT AS t
    FROM (
        SELECT {keys}, label AS class, 1 AS s, 0 AS p, (label = predicted)::INT AS t FROM classified
        UNION ALL SELECT {keys}, predicted, 0, 1, 0 FROM classified
    ) GROUP BY ALL
)"""


def _logged_scores(keys: str) -> str:
    return f"""(
    SELECT {keys}, sum(s)::BIGINT AS n, sum(t) / sum(s) AS acc,
           sum(s * 1.25e0 * t / (p + 0.25e0 * s)) / sum(s) AS fbeta,
           avg((p - t) / p) FILTER (p > 0) AS fdr
    FROM {_class_counts(keys)} GROUP BY ALL
)"""


def _rank_sum_auc(relation: str, keys: str) -> str:
    """Build a subquery that computes AUC from the midranks of the positive examples (Mann-Whitney U)."""
    return f"""(
    SELECT {keys}, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
           (sum(mid_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY score)
                  + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2 AS mid_rank
        FROM {relation}
    ) GROUP BY {keys}
)"""


def _macro_auc(keys: str) -> str:
    per_class = f"""(
        SELECT {keys}, class, score, (label = class)::INT AS label
        FROM (SELECT *, unnest(range(len(z))) AS class, unnest(probabilities) AS score
              FROM (SELECT * EXCLUDE score FROM classified))
    )"""
    return f"""(
    SELECT {keys}, sum(positives)::BIGINT AS n, count(auc)::INT AS classes, avg(auc) AS macro_auc
    FROM {_rank_sum_auc(per_class, f"{keys}, class")} GROUP BY ALL
)"""


MULTICLASS_PROBABILITIES = f"""
WITH {_SOFTMAX} SELECT output_id, predicted, [x / mass FOR x IN powers] AS probabilities FROM soft
"""

CONFUSION_COUNTS = f"""
WITH {MULTICLASS_ROWS} SELECT {_EPOCH_KEYS}, label, predicted, count(*) AS n FROM classified GROUP BY ALL
"""

MULTICLASS_SCORES = f"""
WITH {MULTICLASS_ROWS}
SELECT {_EPOCH_KEYS}, sum(s)::BIGINT AS n, sum(t) / n AS accuracy, sum(t) / n AS micro_f1,
       sum(s * t / greatest(p, 1)) / n AS weighted_precision, sum(t) / n AS weighted_recall,
       sum(s * 2 * t / (p + s)) / n AS weighted_f1, sum(s * 1.25e0 * t / (p + 0.25e0 * s)) / n AS weighted_fbeta
FROM {_class_counts(_EPOCH_KEYS)} GROUP BY {_EPOCH_KEYS}
"""

CLASSIFICATION_REPORT = f"""
WITH {MULTICLASS_ROWS},
classes AS (SELECT *, t / greatest(p, 1) AS pr, t / greatest(s, 1) AS re, 2 * t / (p + s) AS f FROM {_class_counts(_EPOCH_KEYS)})
SELECT {_EPOCH_KEYS}, class::VARCHAR AS entry, pr AS "precision", re AS recall, f AS f1, s AS support FROM classes
UNION ALL
SELECT {_EPOCH_KEYS}, 'accuracy', sum(t) / sum(s), sum(t) / sum(s), sum(t) / sum(s), sum(s)::BIGINT FROM classes GROUP BY ALL
UNION ALL
SELECT {_EPOCH_KEYS}, 'macro avg', avg(pr), avg(re), avg(f), sum(s)::BIGINT FROM classes GROUP BY ALL
UNION ALL
SELECT {_EPOCH_KEYS}, 'weighted avg', sum(pr * s) / sum(s), sum(re * s) / sum(s), sum(f * s) / sum(s), sum(s)::BIGINT
FROM classes GROUP BY ALL
"""

FALSE_DISCOVERY_RATE = f"""
WITH {MULTICLASS_ROWS},
batched AS (
    SELECT {_EPOCH_KEYS}, count(*) AS pairs, avg((p - t) / p) AS batched_fdr FROM {_class_counts(_BATCH_KEYS)} WHERE p > 0 GROUP BY ALL
)
SELECT {_EPOCH_KEYS}, n, pairs, batched_fdr, fdr AS whole_fdr FROM batched JOIN {_logged_scores(_EPOCH_KEYS)} USING ({_EPOCH_KEYS})
"""

BATCH_VERSUS_EPOCH = f"""
WITH {MULTICLASS_ROWS},
batched AS (
    SELECT {_EPOCH_KEYS}, metric, count(*) AS batches, sum(reading * n) / sum(n) AS batch_weighted
    FROM {_logged_scores(_BATCH_KEYS)} UNPIVOT (reading FOR metric IN (acc, fbeta, fdr)) GROUP BY ALL
), whole AS (SELECT * FROM {_logged_scores(_EPOCH_KEYS)} UNPIVOT (whole_epoch FOR metric IN (acc, fbeta, fdr)))
SELECT {_EPOCH_KEYS}, metric, batches, batch_weighted, whole_epoch FROM batched JOIN whole USING ({_EPOCH_KEYS}, metric)
"""

CROSS_ENTROPY = f"""
WITH {MULTICLASS_ROWS} SELECT {_EPOCH_KEYS}, count(*) AS n, avg(row_loss) AS loss FROM classified GROUP BY ALL
"""

ONE_VS_REST_AUC = f"WITH {MULTICLASS_ROWS} SELECT * FROM {_macro_auc(_EPOCH_KEYS)}"

MULTICLASS_BATCH_LOG = f"""
WITH {MULTICLASS_ROWS}, losses AS (SELECT {_BATCH_KEYS}, avg(row_loss) AS loss FROM classified GROUP BY ALL)
SELECT {_BATCH_KEYS}, n, loss, acc, fbeta, fdr, macro_auc AS auc
FROM losses JOIN {_logged_scores(_BATCH_KEYS)} USING ({_BATCH_KEYS}) JOIN {_macro_auc(_BATCH_KEYS)} USING ({_BATCH_KEYS}, n)
"""

BINARY_PROBABILITIES = """
SELECT DISTINCT output_id, if(isfinite(score), 1 / (1 + exp(-score::DOUBLE)), NULL) AS probability,
       if(isfinite(score), (score > 0)::INT, NULL) AS prediction
FROM step_outputs WHERE task = 'binary'
"""

BINARY_RATES = f"""
WITH {BINARY_ROWS}
SELECT *, (tp + tn) / (tp + fp + tn + fn) AS accuracy, tp / greatest(tp + fn, 1) AS recall,
       tn / greatest(tn + fp, 1) AS specificity, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM (SELECT {_EPOCH_KEYS}, {BINARY_COUNTS} FROM scored GROUP BY ALL)
"""

BINARY_AUC = f"WITH {BINARY_ROWS} SELECT * FROM {_rank_sum_auc('scored', _EPOCH_KEYS)}"

WEIGHTED_BINARY_LOSS = f"""
WITH {BINARY_ROWS}, weighted AS (SELECT *, coalesce(pos_weight, 1) AS w FROM scored LEFT JOIN {_WEIGHTS} USING (run_id))
SELECT {_EPOCH_KEYS}, count(*) AS n, w AS pos_weight, avg(if(label = 1, w, 1) * row_loss) AS weighted_loss,
       avg(row_loss) AS plain_loss
FROM weighted GROUP BY {_EPOCH_KEYS}, w
"""

BINARY_EPOCH_LOG = f"""
WITH {BINARY_ROWS},
batches AS (
    SELECT {_BATCH_KEYS}, count(*) AS size, avg(if(label = 1, coalesce(pos_weight, 1), 1) * row_loss) AS loss,
           {BINARY_COUNTS}
    FROM scored LEFT JOIN {_WEIGHTS} USING (run_id) GROUP BY ALL
)
SELECT {_EPOCH_KEYS}, sum(size)::BIGINT AS n, sum(size * loss) / n AS loss, sum(tp + tn) / n AS acc,
       sum(size * tp / greatest(tp + fn, 1)) / n AS recall, sum(size * tn / greatest(tn + fp, 1)) / n AS spec,
       sum(size * 2 * tp / greatest(2 * tp + fp + fn, 1)) / n AS f1, sum(size * coalesce(auc, 0)) / n AS auc
FROM batches JOIN {_rank_sum_auc("scored", _BATCH_KEYS)} USING ({_BATCH_KEYS}) GROUP BY {_EPOCH_KEYS}
"""

ADVERSARIAL_LOSSES = """
WITH verdicts AS (
    SELECT DISTINCT output_id, run_id, epoch, phase, if(phase = 'fake', 1 - score::DOUBLE, score::DOUBLE) AS p
    FROM step_outputs WHERE task = 'adversarial' AND phase IN ('real', 'fake', 'fooling') AND score BETWEEN 0 AND 1
), losses AS (SELECT *, least(-ln(greatest(p, 1e-300)), 100) AS loss FROM verdicts)
SELECT run_id, epoch, count(*) AS n, avg(loss) FILTER (phase = 'real') AS loss_real,
       avg(loss) FILTER (phase = 'fake') AS loss_fake, loss_real + loss_fake AS loss_d,
       avg(loss) FILTER (phase = 'fooling') AS loss_g
FROM losses GROUP BY run_id, epoch
"""
