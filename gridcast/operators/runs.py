"""Training-run analytics over metric logs and checkpoint listings.

Run logs arrive as a table ``(path, content)`` with one small CSV per run
and epoch: a header line and a value line. Every file is parsed with Spark
string and array functions -- each file pairs its own header with its own
values, so runs with different column sets coexist. Per-run sequential
rules (early stopping) fold over the run's epochs with ``aggregate``; a
run's epoch list is bounded by its number of epochs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Early-stopping settings: patience in epochs and the improvement margin of
# each training phase.
PATIENCE = 15
MIN_DELTA = {1: 0.0001, 2: 0.01, 3: 0.1}
# Steps forecast in each training phase.
PHASE_STEPS = {1: 1, 2: 6, 3: 12}


def run_keys(path: F.Column) -> list[F.Column]:
    phase = F.regexp_extract(path, r"phase(\d+)", 1)
    lr = F.regexp_extract(path, r"lr_([^/]*)", 1)
    epoch = F.regexp_extract(path, r"epoch[_=](\d+)", 1)
    return [
        F.when(phase != "", phase).try_cast("int").alias("phase"),
        F.when(lr != "", lr).alias("lr"),
        F.when(epoch != "", epoch).try_cast("int").alias("epoch"),
    ]


def read_run_logs(logs: DataFrame) -> DataFrame:
    """Long rows ``(phase, lr, epoch, stage, metric, step, value)``: one per
    ``.csv`` file and header column that has a value line."""
    files = logs.where(F.col("path").endswith(".csv")).select(
        *run_keys(F.col("path")),
        F.split(F.regexp_replace("content", "\r", ""), "\n").alias("lines"),
    )
    files = files.where((F.size("lines") >= 2) & (F.trim(F.col("lines")[1]) != ""))
    pairs = files.select(
        "phase", "lr", "epoch",
        F.explode(F.arrays_zip(
            F.split(F.col("lines")[0], ",").alias("h"), F.split(F.col("lines")[1], ",").alias("v")
        )).alias("p"),
    ).where(F.col("p.h").isNotNull() & (F.trim("p.h") != ""))
    h = F.trim("p.h")
    has_stage = h.contains("/")
    name = F.when(has_stage, F.substring_index(h, "/", -1)).otherwise(h)
    stepped = F.regexp_extract(name, r"^(.*)_step_(\d+)$", 2) != ""
    return pairs.select(
        "phase", "lr", "epoch",
        F.when(has_stage, F.substring_index(h, "/", 1)).alias("stage"),
        F.when(stepped, F.regexp_extract(name, r"^(.*)_step_(\d+)$", 1)).otherwise(name).alias("metric"),
        F.when(stepped, F.regexp_extract(name, r"^(.*)_step_(\d+)$", 2).try_cast("int")).alias("step"),
        F.trim("p.v").try_cast("double").alias("value"),
    )


def _finite(c: F.Column) -> F.Column:
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def validation_losses(long_rows: DataFrame) -> DataFrame:
    """``(phase, lr, epoch, loss)`` for epochs with a finite validation loss."""
    return long_rows.where(
        (F.col("stage") == "val") & (F.col("metric") == "loss") & F.col("step").isNull()
    ).select("phase", "lr", "epoch", _finite(F.col("value")).alias("loss")).where(F.col("loss").isNotNull())


def _min_delta(phase: F.Column) -> F.Column:
    expr = None
    for p, d in MIN_DELTA.items():
        expr = F.when(phase == p, F.lit(d)) if expr is None else expr.when(phase == p, F.lit(d))
    return expr.otherwise(F.lit(0.0))


def early_stop_epoch(epochs: F.Column, min_delta: F.Column, patience: int = PATIENCE) -> F.Column:
    """Fold over ``array<struct<epoch, loss>>`` sorted by epoch: an epoch
    improves when ``loss + min_delta < best`` and only then moves ``best``;
    the result is the epoch completing ``patience`` consecutive
    non-improving epochs, or null."""
    zero = F.struct(
        F.lit(float("inf")).alias("best"), F.lit(0).alias("streak"), F.lit(None).cast("int").alias("stop")
    )

    def step(acc, e):
        improves = (e["loss"] + min_delta) < acc["best"]
        streak = F.when(improves, F.lit(0)).otherwise(acc["streak"] + 1)
        stop = F.when(acc["stop"].isNull() & (streak >= patience), e["epoch"]).otherwise(acc["stop"])
        return F.struct(
            F.when(improves, e["loss"]).otherwise(acc["best"]).alias("best"),
            streak.alias("streak"),
            stop.cast("int").alias("stop"),
        )

    return F.aggregate(epochs, zero, step, lambda acc: acc["stop"])


def best_epoch(losses: DataFrame) -> DataFrame:
    """Per run: epochs with a loss, the lowest loss and its epoch (earliest
    on ties)."""
    return losses.groupBy("phase", "lr").agg(
        F.count(F.lit(1)).cast("int").alias("epochs"),
        F.min_by("epoch", F.struct("loss", "epoch")).alias("best_epoch"),
        F.min("loss").alias("best_loss"),
    )


def phase_winner(runs: DataFrame) -> F.Column:
    """True for the run with the lowest best loss of its phase; ties go to
    the larger learning rate (compared as a number). A window per phase over
    the run table (a handful of rows per phase)."""
    w = Window.partitionBy("phase").orderBy(
        F.col("best_loss").asc_nulls_last(), F.col("lr").try_cast("double").desc_nulls_last(), F.col("lr").desc()
    )
    return (F.row_number().over(w) == 1) & F.col("best_loss").isNotNull()


def rank_training_runs(long_rows: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """Per run: epochs with a loss, best epoch and loss, early-stop epoch and
    whether it wins its phase (lowest best loss; ties to the larger rate)."""
    runs = long_rows.select("phase", "lr").distinct()
    losses = validation_losses(long_rows)
    sequences = losses.groupBy("phase", "lr").agg(
        F.array_sort(F.collect_list(F.struct("epoch", "loss"))).alias("_seq")
    ).select("phase", "lr", early_stop_epoch(F.col("_seq"), _min_delta(F.col("phase")), patience).alias("stop_epoch"))
    per_run = best_epoch(losses).join(sequences, ["phase", "lr"])
    out = runs.join(per_run, ["phase", "lr"], "left")
    return out.select(
        "phase", "lr", F.coalesce("epochs", F.lit(0)).alias("epochs"), "best_epoch", "best_loss", "stop_epoch",
        phase_winner(out).alias("phase_winner"),
    )


def learning_curves(long_rows: DataFrame) -> DataFrame:
    """Per run and epoch: train and validation loss, and validation RMSE at
    the first and at the phase's last step."""
    last = None
    for p, k in PHASE_STEPS.items():
        last = F.when(F.col("phase") == p, F.lit(k)) if last is None else last.when(F.col("phase") == p, F.lit(k))

    rows = long_rows.withColumn("_k", last)
    g = rows.groupBy("phase", "lr", "epoch").agg(
        F.max(F.when((F.col("stage") == "train") & (F.col("metric") == "loss") & F.col("step").isNull(), F.struct("value"))).alias("tl"),
        F.max(F.when((F.col("stage") == "val") & (F.col("metric") == "loss") & F.col("step").isNull(), F.struct("value"))).alias("vl"),
        F.max(F.when((F.col("stage") == "val") & (F.col("metric") == "rmse") & (F.col("step") == 1), F.struct("value"))).alias("vf"),
        F.max(F.when((F.col("stage") == "val") & (F.col("metric") == "rmse") & (F.col("step") == F.col("_k")), F.struct("value"))).alias("vk"),
    )
    return g.select(
        "phase", "lr", "epoch",
        F.col("tl.value").alias("train_loss"), F.col("vl.value").alias("val_loss"),
        F.col("vf.value").alias("val_rmse_first"), F.col("vk.value").alias("val_rmse_last"),
    )


def checkpoint_losses(listing: DataFrame) -> DataFrame:
    """Candidate checkpoints ``(folder, path, base, loss)``; names containing
    ``last`` are excluded; an unparsable loss is null."""
    base = F.substring_index("path", "/", -1)
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    stem = F.regexp_replace(base, r"\.ckpt$", "")
    tail = F.substring_index(stem, "-", -1)
    tail = F.substring_index(tail, "=", -1)
    return listing.select(
        folder.alias("folder"), "path", base.alias("base"), tail.try_cast("double").alias("loss")
    ).where(~F.col("base").contains("last"))


def _best(df: DataFrame, keys: list[str]) -> DataFrame:
    order = F.struct(F.col("loss").isNull().alias("n"), F.col("loss").alias("l"), F.col("path").alias("p"))
    return df.groupBy(*keys).agg(F.min_by(F.struct("path", "loss"), order).alias("b")).select(
        *keys, F.col("b.path").alias("path"), F.col("b.loss").alias("loss")
    )


def select_best_checkpoint(listing: DataFrame) -> DataFrame:
    """The lowest-loss checkpoint of each folder, and over the whole listing
    (folder ``*``); ties by path, unparsable losses last."""
    cands = checkpoint_losses(listing)
    per_folder = _best(cands, ["folder"])
    overall = _best(cands.withColumn("folder", F.lit("*")), ["folder"])
    return per_folder.unionByName(overall)


def checkpoint_log_agreement(ranked: DataFrame, listing: DataFrame, tolerance: float = 0.00005) -> DataFrame:
    """Per run: the folder's best checkpoint, its epoch and loss, and whether
    they agree with the run's best validation epoch and loss."""
    best = _best(checkpoint_losses(listing), ["folder"])
    epoch = F.split(F.substring_index("path", "/", -1), "-")
    best = best.select(
        "folder", F.col("path").alias("ckpt_path"),
        F.try_element_at(epoch, F.lit(2)).try_cast("int").alias("ckpt_epoch"),
        F.col("loss").alias("ckpt_loss"),
    )
    runs = ranked.select(
        "phase", "lr", "best_epoch", "best_loss",
        F.concat(F.lit("checkpoints/phase"), F.col("phase").cast("string"), F.lit("/lr_"), F.col("lr")).alias("folder"),
    )
    out = runs.join(best, "folder", "left")
    agrees = (F.col("ckpt_epoch") == F.col("best_epoch")) & (F.abs(F.col("ckpt_loss") - F.col("best_loss")) <= F.lit(tolerance))
    return out.select(
        "phase", "lr", "best_epoch", "best_loss", "ckpt_path", "ckpt_epoch", "ckpt_loss",
        F.coalesce(agrees, F.lit(False)).alias("agrees"),
    )


def run_log_files(spark, root: str) -> DataFrame:
    """A folder tree of metric CSV files as ``(path, content)`` rows.

    Each file is read whole (``wholetext``) with its path from the file
    metadata, relative to ``root``; the rows then parse with
    :func:`read_run_logs`.
    """
    base = root.rstrip("/")
    df = spark.read.text(base, wholetext=True, recursiveFileLookup=True)
    path = F.col("_metadata.file_path")
    rel = F.regexp_replace(path, r"^.*?" + _re_escape(base.split(":", 1)[-1]) + "/", "")
    return df.select(rel.alias("path"), F.col("value").alias("content"))


def _re_escape(s: str) -> str:
    import re

    return re.escape(s)


def write_run_log_sets(long_rows: DataFrame, root: str) -> None:
    """Write long run-log rows back as headered CSV sets, one per phase,
    rate and epoch (folders ``phase=phase<P>/lr=lr_<rate>/epoch=<N>``).

    Each phase has its own columns, ``stage/metric[_step_s]``; rows are
    pivoted per phase (the column list is the phase's distinct headers) and
    written with one value line per file.
    """
    name = F.concat(
        F.coalesce(F.concat(F.col("stage"), F.lit("/")), F.lit("")),
        F.col("metric"),
        F.coalesce(F.concat(F.lit("_step_"), F.col("step").cast("string")), F.lit("")),
    )
    named = long_rows.select("phase", "lr", "epoch", name.alias("header"), "value")
    phases = sorted(r["phase"] for r in named.select("phase").distinct().collect() if r["phase"] is not None)
    for phase in phases:
        part = named.where(F.col("phase") == phase)
        headers = sorted(r["header"] for r in part.select("header").distinct().collect())
        wide = part.groupBy("lr", "epoch").pivot("header", headers).agg(F.first("value"))
        wide.select(
            F.lit(f"phase{phase}").alias("phase"), F.concat(F.lit("lr_"), F.col("lr")).alias("lr"), "epoch",
            *[F.col(f"`{h}`") for h in headers],
        ).write.mode("append").option("header", True).partitionBy("phase", "lr", "epoch").csv(root)
