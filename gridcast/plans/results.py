"""Jobs on saved evaluation results: the newest set and the history of all sets.

A result set is one CSV file, or all ``part-`` files of a folder. Files carry
their own headers, whose columns vary in number and order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.columns import nan_to_null
from gridcast.operators import verify as vf
from gridcast.sources.tables import read_table

ERROR_COLUMNS = ["rmse_finetuned", "rmse_pretrained", "rmse_persistence", "rmse_climatology", "mae_finetuned"]


def result_files(files: DataFrame) -> DataFrame:
    """CSV files of ``files (path, modification_time, content)`` with the ``set`` they belong to."""
    name = F.substring_index("path", "/", -1)
    folder = F.regexp_replace("path", "/[^/]*$", "")
    return files.where(F.col("path").endswith(".csv")).withColumn("set", F.when(name.startswith("part-"), folder).otherwise(F.col("path")))


def result_lines(files: DataFrame) -> DataFrame:
    """Typed data lines of ``files (set, content)``: ``path`` (the set), ``batch_idx, step`` and the errors.

    Values are found by the name in their file's header; a column the file
    lacks, an empty value, NaN and text that is no number give null.
    """
    lines = F.filter(F.split("content", "\r?\n"), lambda line: F.trim(line) != "")
    cells = F.transform("lines", lambda line: F.transform(F.split(line, ","), lambda cell: F.trim(cell)))
    data = files.select("set", lines.alias("lines")).where(F.size("lines") > 1).select("set", cells.alias("cells"))
    data = data.select("set", F.col("cells")[0].alias("names"), F.explode(F.slice("cells", F.lit(2), F.size("cells") - 1)).alias("cells"))

    def value(name: str) -> F.Column:
        place = F.nullif(F.array_position("names", name), F.lit(0)).cast("int")
        return nan_to_null(F.try_element_at("cells", place).try_cast("double"))

    return data.select(
        F.col("set").alias("path"), value("batch_idx").try_cast("bigint").alias("batch_idx"), value("step").try_cast("int").alias("step"),
        *[value(c).alias(c) for c in ERROR_COLUMNS],
    )


def read_latest_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the newest saved result set; of equally new ones, the one with the greatest path."""
    files = result_files(read_table(spark, base_dir, "result_files"))
    newest = files.agg(F.max(F.struct("modification_time", "set")).alias("newest")).select("newest.set")
    return result_lines(files.join(F.broadcast(newest), "set"))


def evaluation_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tuned model's error and skill per lead step in every saved evaluation.

    Each row also has the error of the evaluation before and whether it was
    the lowest so far.
    """
    files = result_files(read_table(spark, base_dir, "result_files"))
    times = files.groupBy(F.col("set").alias("path")).agg(F.max("modification_time").alias("time"))
    means = result_lines(files).where("step IS NOT NULL").groupBy("path", "step").agg(
        F.count("*").alias("lines"), *[F.avg(c).alias(c) for c in ERROR_COLUMNS]
    )
    earlier = Window.partitionBy("step").orderBy("time", "path").rowsBetween(Window.unboundedPreceding, -1)
    rmse = F.col("rmse_finetuned")
    return means.join(times, "path").select(
        "path", "time", "step", "lines", "rmse_finetuned", "mae_finetuned",
        vf.skill(rmse, F.col("rmse_persistence")).alias("skill_vs_persistence"),
        vf.skill(rmse, F.col("rmse_pretrained")).alias("skill_vs_pretrained"),
        F.last(rmse, ignorenulls=True).over(earlier).alias("previous_rmse"),
        F.coalesce(rmse < F.min(rmse).over(earlier), rmse.isNotNull()).alias("is_best"),
    )


def _value_sql(name: str, kind: str = "DOUBLE") -> str:
    number = f"TRY_CAST(trim(cells[list_position(names, '{name}')]) AS DOUBLE)"
    return f"CAST(CASE WHEN isnan({number}) THEN NULL ELSE {number} END AS {kind}) AS {name}"


_LINES_SQL = """
WITH f AS (SELECT *, CASE WHEN regexp_extract(path, '[^/]*$') LIKE 'part-%' THEN regexp_replace(path, '/[^/]*$', '') ELSE path END AS grp
           FROM result_files WHERE path LIKE '%.csv'),
sets AS (SELECT grp, max(modification_time) AS time FROM f GROUP BY grp),
l AS (SELECT grp, list_filter(string_split(replace(content, chr(13), ''), chr(10)), lambda x: trim(x) <> '') AS lines FROM f),
d AS (SELECT grp, string_split(lines[1], ',') AS names, string_split(unnest(lines[2:]), ',') AS cells FROM l),
n AS (SELECT grp AS path, """ + ", ".join([_value_sql("batch_idx", "BIGINT"), _value_sql("step", "INTEGER"), *map(_value_sql, ERROR_COLUMNS)]) + " FROM d)"

READ_LATEST_RESULTS_SQL = _LINES_SQL + """
SELECT * FROM n WHERE path = (SELECT grp FROM sets ORDER BY time DESC, grp DESC LIMIT 1)
"""

EVALUATION_HISTORY_SQL = _LINES_SQL + """,
m AS (SELECT path, step, count(*) AS lines, avg(rmse_finetuned) AS r, avg(mae_finetuned) AS mae,
             avg(rmse_persistence) AS p, avg(rmse_pretrained) AS q
      FROM n WHERE step IS NOT NULL GROUP BY path, step),
t AS (SELECT m.*, sets.time FROM m JOIN sets ON sets.grp = m.path)
SELECT path, time, step, lines, r, mae, 100 * (p - r) / nullif(p, 0), 100 * (q - r) / nullif(q, 0),
       (SELECT arg_max(e.r, (e.time, e.path)) FROM t e WHERE e.step = t.step AND (e.time, e.path) < (t.time, t.path) AND e.r IS NOT NULL),
       r IS NOT NULL AND NOT EXISTS (SELECT 1 FROM t e WHERE e.step = t.step AND (e.time, e.path) < (t.time, t.path) AND e.r <= t.r)
FROM t
"""
