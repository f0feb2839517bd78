"""Jobs over per-epoch training logs: early-stopping summaries and a model leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import evaluation as ev
from tessera.session import table


def training_history_summary(spark: SparkSession, base: str, patience: int = 5) -> DataFrame:
    """Per run: epochs, best validation epoch and loss, early-stopping epoch and train-validation gap."""
    return ev.training_history_summary(table(spark, base, "training_history"), patience)


TRAINING_HISTORY_SUMMARY_SQL = """
WITH r AS (SELECT run_id, epoch, arg_min(model, val_loss) AS model, MIN(val_loss) AS v, arg_min(loss, val_loss) AS l
           FROM training_history WHERE val_loss IS NOT NULL GROUP BY run_id, epoch),
p AS (SELECT *, MIN(CASE WHEN NOT isnan(v) THEN v END) OVER (PARTITION BY run_id ORDER BY epoch
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM r),
m AS (SELECT *, CASE WHEN NOT isnan(v) AND (prior IS NULL OR v < prior) THEN 1 ELSE 0 END AS imp FROM p),
g AS (SELECT *, SUM(imp) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM m),
s AS (SELECT *, row_number() OVER (PARTITION BY run_id, grp ORDER BY epoch) - CASE WHEN grp > 0 THEN 1 ELSE 0 END AS streak FROM g)
SELECT run_id, arg_min(model, epoch) AS model, CAST(COUNT(*) AS INTEGER) AS epochs,
       CAST(MAX(CASE WHEN imp = 1 THEN epoch END) AS INTEGER) AS best_epoch,
       arg_max(v, CASE WHEN imp = 1 THEN epoch END) AS best_val_loss,
       CAST(MIN(CASE WHEN streak = 5 THEN epoch END) AS INTEGER) AS stop_epoch,
       arg_max(v - l, CASE WHEN imp = 1 THEN epoch END) AS gap
FROM s GROUP BY run_id
"""


def model_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Models ranked by the test accuracy of their best run, with gain over the best baseline."""
    return ev.model_leaderboard(table(spark, base, "training_history"))


MODEL_LEADERBOARD_SQL = """
WITH e AS (SELECT DISTINCT ON (run_id, model, epoch) * FROM training_history
           ORDER BY run_id, model, epoch, val_accuracy DESC NULLS LAST),
runs AS (SELECT run_id, model, arg_max(accuracy, epoch) AS train_accuracy, arg_max(val_accuracy, epoch) AS test_accuracy,
                MAX(epoch) AS last_epoch, SUM(seconds) AS seconds FROM e GROUP BY run_id, model),
fin AS (SELECT r.* FROM runs r JOIN e ON e.run_id = r.run_id AND e.epoch = r.last_epoch WHERE e.val_accuracy IS NOT NULL),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model ORDER BY test_accuracy DESC, run_id) AS k FROM fin) WHERE k = 1),
b AS (SELECT MAX(test_accuracy) AS base FROM best WHERE starts_with(model, 'BASELINE'))
SELECT model, run_id, train_accuracy, test_accuracy, seconds,
       CAST(row_number() OVER (ORDER BY test_accuracy DESC, model) AS INTEGER) AS rank,
       test_accuracy - b.base AS gain, 100.0 * (test_accuracy - b.base) / b.base AS gain_pct
FROM best, b
"""
