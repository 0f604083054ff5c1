"""Training-run jobs over the metric log tree and checkpoint listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.operators import runs as rn
from gridcast.sources.tables import read_table


def read_run_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training log tree as long rows, one per file and header column."""
    return rn.read_run_logs(read_table(spark, base_dir, "run_logs"))


def rank_training_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: best validation epoch and loss, early-stop epoch, phase winner."""
    return rn.rank_training_runs(rn.read_run_logs(read_table(spark, base_dir, "run_logs")))


def learning_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and epoch: losses and first/last-step validation RMSE."""
    return rn.learning_curves(rn.read_run_logs(read_table(spark, base_dir, "run_logs")))


def select_best_checkpoint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowest-loss checkpoint per folder and overall."""
    return rn.select_best_checkpoint(read_table(spark, base_dir, "checkpoints"))


def checkpoint_log_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each run's best checkpoint matches its best logged epoch and loss."""
    ranked = rank_training_runs(spark, base_dir)
    return rn.checkpoint_log_agreement(ranked, read_table(spark, base_dir, "checkpoints"))


_LONG_SQL = """
WITH f AS (
  SELECT CAST(NULLIF(regexp_extract(path, 'phase(\\d+)', 1), '') AS INTEGER) AS phase,
         NULLIF(regexp_extract(path, 'lr_([^/]*)', 1), '') AS lr,
         CAST(NULLIF(regexp_extract(path, 'epoch[_=](\\d+)', 1), '') AS INTEGER) AS epoch,
         string_split(replace(content, chr(13), ''), chr(10)) AS lines
  FROM run_logs WHERE path LIKE '%.csv'),
v AS (SELECT * FROM f WHERE len(lines) >= 2 AND trim(lines[2]) <> ''),
p AS (SELECT phase, lr, epoch, trim(unnest(string_split(lines[1], ','))) AS h,
             unnest(string_split(lines[2], ',')) AS val FROM v),
l AS (SELECT phase, lr, epoch,
             CASE WHEN contains(h, '/') THEN split_part(h, '/', 1) END AS stage,
             CASE WHEN contains(h, '/') THEN regexp_extract(h, '[^/]*$') ELSE h END AS name, val
      FROM p WHERE h <> '')
"""

READ_RUN_LOGS_SQL = _LONG_SQL + """
SELECT phase, lr, epoch, stage,
       CASE WHEN regexp_matches(name, '^(.*)_step_(\\d+)$') THEN regexp_extract(name, '^(.*)_step_(\\d+)$', 1) ELSE name END,
       CASE WHEN regexp_matches(name, '^(.*)_step_(\\d+)$') THEN CAST(regexp_extract(name, '^(.*)_step_(\\d+)$', 2) AS INTEGER) END,
       TRY_CAST(trim(val) AS DOUBLE)
FROM l
"""

SELECT_BEST_CHECKPOINT_SQL = """
WITH c AS (
  SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, path,
         TRY_CAST(regexp_extract(regexp_extract(regexp_replace(regexp_extract(path, '[^/]*$'), '\\.ckpt$', ''), '[^-]*$'), '[^=]*$') AS DOUBLE) AS loss
  FROM checkpoints WHERE NOT contains(regexp_extract(path, '[^/]*$'), 'last')),
a AS (SELECT folder, path, loss FROM c UNION ALL SELECT '*', path, loss FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY folder ORDER BY loss ASC NULLS LAST, path) AS rn FROM a)
SELECT folder, path, loss FROM r WHERE rn = 1
"""

LEARNING_CURVES_SQL = _LONG_SQL + """,
m AS (SELECT phase, lr, epoch, stage,
             CASE WHEN regexp_matches(name, '^(.*)_step_(\\d+)$') THEN regexp_extract(name, '^(.*)_step_(\\d+)$', 1) ELSE name END AS metric,
             CASE WHEN regexp_matches(name, '^(.*)_step_(\\d+)$') THEN CAST(regexp_extract(name, '^(.*)_step_(\\d+)$', 2) AS INTEGER) END AS step,
             TRY_CAST(trim(val) AS DOUBLE) AS value
      FROM l)
SELECT phase, lr, epoch,
       max(value) FILTER (WHERE stage = 'train' AND metric = 'loss' AND step IS NULL),
       max(value) FILTER (WHERE stage = 'val' AND metric = 'loss' AND step IS NULL),
       max(value) FILTER (WHERE stage = 'val' AND metric = 'rmse' AND step = 1),
       max(value) FILTER (WHERE stage = 'val' AND metric = 'rmse'
                          AND step = CASE phase WHEN 1 THEN 1 WHEN 2 THEN 6 WHEN 3 THEN 12 END)
FROM m GROUP BY phase, lr, epoch
"""

RANK_TRAINING_RUNS_SQL = _LONG_SQL.replace("WITH f AS", "WITH RECURSIVE f AS", 1) + """,
m AS (SELECT phase, lr, epoch, stage,
             CASE WHEN regexp_matches(name, '^(.*)_step_(\\d+)$') THEN regexp_extract(name, '^(.*)_step_(\\d+)$', 1) ELSE name END AS metric,
             CASE WHEN regexp_matches(name, '^(.*)_step_(\\d+)$') THEN 1 END AS stepped,
             TRY_CAST(trim(val) AS DOUBLE) AS value
      FROM l),
runs AS (SELECT DISTINCT phase, lr FROM m),
vl AS (SELECT phase, lr, epoch, value AS loss FROM m
      WHERE stage = 'val' AND metric = 'loss' AND stepped IS NULL AND value IS NOT NULL AND isfinite(value)),
o AS (SELECT *, row_number() OVER (PARTITION BY phase, lr ORDER BY epoch) AS rn,
             CASE phase WHEN 1 THEN 0.0001 WHEN 2 THEN 0.01 WHEN 3 THEN 0.1 ELSE 0 END AS md FROM vl),
r(phase, lr, rn, best, streak, stop) AS (
  SELECT phase, lr, rn, CASE WHEN loss + md < 'inf'::DOUBLE THEN loss ELSE 'inf'::DOUBLE END,
         CASE WHEN loss + md < 'inf'::DOUBLE THEN 0 ELSE 1 END, CAST(NULL AS INTEGER) FROM o WHERE rn = 1
  UNION ALL
  SELECT o.phase, o.lr, o.rn,
         CASE WHEN o.loss + o.md < r.best THEN o.loss ELSE r.best END,
         CASE WHEN o.loss + o.md < r.best THEN 0 ELSE r.streak + 1 END,
         CASE WHEN r.stop IS NULL AND NOT (o.loss + o.md < r.best) AND r.streak + 1 >= 15 THEN o.epoch ELSE r.stop END
  FROM r JOIN o ON o.phase = r.phase AND o.lr = r.lr AND o.rn = r.rn + 1),
stops AS (SELECT phase, lr, max(stop) AS stop_epoch FROM r GROUP BY phase, lr),
best AS (SELECT phase, lr, count(*) AS epochs, arg_min(epoch, struct_pack(l := loss, e := epoch)) AS best_epoch,
                min(loss) AS best_loss FROM vl GROUP BY phase, lr),
j AS (SELECT runs.phase, runs.lr, CAST(coalesce(best.epochs, 0) AS INTEGER) AS epochs, best.best_epoch,
             best.best_loss, stops.stop_epoch
      FROM runs LEFT JOIN best USING (phase, lr) LEFT JOIN stops USING (phase, lr))
SELECT phase, lr, epochs, best_epoch, best_loss, stop_epoch,
       best_loss IS NOT NULL AND row_number() OVER (PARTITION BY phase ORDER BY best_loss ASC NULLS LAST,
                                                    TRY_CAST(lr AS DOUBLE) DESC NULLS LAST, lr DESC) = 1 AS phase_winner
FROM j
"""

CHECKPOINT_LOG_AGREEMENT_SQL = "WITH rk AS (" + RANK_TRAINING_RUNS_SQL + """),
c AS (SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, path, regexp_extract(path, '[^/]*$') AS base,
             TRY_CAST(regexp_extract(regexp_extract(regexp_replace(regexp_extract(path, '[^/]*$'), '\\.ckpt$', ''), '[^-]*$'), '[^=]*$') AS DOUBLE) AS loss
      FROM checkpoints WHERE NOT contains(regexp_extract(path, '[^/]*$'), 'last')),
b AS (SELECT *, row_number() OVER (PARTITION BY folder ORDER BY loss ASC NULLS LAST, path) AS rn FROM c)
SELECT rk.phase, rk.lr, rk.best_epoch, rk.best_loss, b.path AS ckpt_path,
       TRY_CAST(split_part(b.base, '-', 2) AS INTEGER) AS ckpt_epoch, b.loss AS ckpt_loss,
       coalesce(TRY_CAST(split_part(b.base, '-', 2) AS INTEGER) = rk.best_epoch
                AND abs(b.loss - rk.best_loss) <= 0.00005, false) AS agrees
FROM rk LEFT JOIN b ON b.rn = 1 AND b.folder = 'checkpoints/phase' || CAST(rk.phase AS VARCHAR) || '/lr_' || rk.lr
"""
