"""Run ledgers: per-run reports, interrupted runs, request outcomes, failure quarantine,
throughput and retry candidates, from the ledger rows earlier runs wrote.

Identical repeated ledger rows count once. Per-run figures are computed in two steps: first per
(run, key, action), which spreads even a run holding a third of all rows over many tasks, then
per run, where the partial aggregates are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keyspace import strip_whitespace, utc_date
from ..session import scratch_path
from ..sources import estate


def unique_rows(log: DataFrame) -> DataFrame:
    return log.distinct()


def _per_action(log: DataFrame) -> DataFrame:
    """``run_id, key, action`` with whether a done, failed or started row exists and how many started rows."""
    return unique_rows(log).groupBy("run_id", "key", "action").agg(
        F.max("request_id").alias("request_id"),
        F.count_if(F.col("status") == "done").alias("done_rows"),
        F.count_if(F.col("status") == "failed").alias("failed_rows"),
        F.count_if(F.col("status") == "started").alias("started_rows"),
        F.min("started_at").alias("first_start"),
        F.max("started_at").alias("last_start"),
        F.max("finished_at").alias("last_finish"),
    )


def job_report(log: DataFrame) -> DataFrame:
    """Per run: written and deleted keys, failed actions, unfinished rows, runtime and rate."""
    a = _per_action(log)
    done, failed = F.col("done_rows") > 0, F.col("failed_rows") > 0
    writes = F.col("action").isin("copy", "put")
    per_run = a.groupBy("run_id").agg(
        F.count_distinct(F.when(done & writes, F.col("key"))).alias("written"),
        F.count_distinct(F.when(done & (F.col("action") == "delete"), F.col("key"))).alias("deleted"),
        F.count_if(failed & ~done).alias("failed"),
        F.sum("started_rows").alias("unfinished"),
        F.min("first_start").alias("start"),
        F.coalesce(F.max("last_finish"), F.max("last_start")).alias("end"),
    )
    runtime = (F.unix_micros(F.col("end")) - F.unix_micros(F.col("start"))) / F.lit(1e6)
    return per_run.select(
        "run_id",
        F.col("written").cast("bigint"),
        F.col("deleted").cast("bigint"),
        F.col("failed").cast("bigint"),
        F.col("unfinished").cast("bigint"),
        runtime.alias("runtime_s"),
    ).withColumn(
        "objects_per_s",
        F.when(F.col("runtime_s") == 0, F.lit(0)).otherwise(F.floor(F.col("written") / F.col("runtime_s"))).cast("bigint"),
    )


def job_report_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    return job_report(estate.transfer_log(spark, data_dir))


def interrupted_runs(log: DataFrame) -> DataFrame:
    """Runs with an unfinished ('started') row: where they stopped and what they had finished."""
    rows = unique_rows(log)
    started = rows.where(F.col("status") == "started").groupBy("run_id").agg(
        F.max("started_at").alias("stopped_at"),
        F.max_by("key", F.struct("started_at", "key")).alias("last_key"),
    )
    a = _per_action(log)
    progress = a.groupBy("run_id").agg(
        F.max("request_id").alias("request_id"),
        F.count_if(F.col("done_rows") > 0).alias("done"),
        F.count_if(F.col("failed_rows") > 0).alias("failed"),
    )
    return started.join(progress, "run_id").select(
        "run_id", "request_id", "stopped_at", "last_key", F.col("done").cast("bigint"), F.col("failed").cast("bigint")
    )


def interrupted_runs_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    return interrupted_runs(estate.transfer_log(spark, data_dir))


def request_outcomes(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Per submitted request: runs started, done and failed actions, and runs that stopped part way."""
    a = _per_action(log.where(F.col("request_id").isNotNull()))
    per_run = a.groupBy("request_id", "run_id").agg(
        F.count_if(F.col("done_rows") > 0).alias("done"),
        F.count_if(F.col("failed_rows") > 0).alias("failed"),
        F.max((F.col("started_rows") > 0).cast("int")).alias("stopped"),
    )
    per_request = per_run.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("done").alias("done"), F.sum("failed").alias("failed"),
        F.sum("stopped").alias("stopped"),
    )
    return requests.select("request_id").join(per_request, "request_id", "left").select(
        "request_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("runs", "done", "failed", "stopped")]
    )


def request_outcomes_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_outcomes(estate.job_requests(spark, data_dir), estate.transfer_log(spark, data_dir))


def error_class(error: str = "error"):
    """The text before the first ':' (or all of it), trimmed and lower-cased; null stays null."""
    return F.lower(strip_whitespace(F.substring_index(F.col(error), ":", 1)))


def failed_transfers(log: DataFrame) -> DataFrame:
    """Every failed (run, bucket, key, action) with the error of its latest failure and its class."""
    failed = unique_rows(log).where(F.col("status") == "failed")
    return (
        failed.groupBy("run_id", "bucket", "key", "action")
        .agg(F.max_by("error", F.struct("started_at", "error")).alias("error"))
        .withColumn("error_class", error_class())
    )


def failed_transfer_quarantine(log: DataFrame, path: str) -> DataFrame:
    """Write the failures to a quarantine table at ``path`` and return the stored table."""
    failed_transfers(log).write.mode("overwrite").parquet(path)
    return log.sparkSession.read.parquet(path)


def failed_transfer_quarantine_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    return failed_transfer_quarantine(estate.transfer_log(spark, data_dir), scratch_path(spark, "quarantine"))


def transfer_throughput(log: DataFrame) -> DataFrame:
    """Daily objects, bytes and busy seconds per bucket and action, from completed rows."""
    done = unique_rows(log).where(F.col("status") == "done")
    # Whole microseconds are summed exactly and divided once, so the result is the same in any order.
    busy_us = F.unix_micros("finished_at") - F.unix_micros("started_at")
    return done.groupBy("bucket", "action", utc_date("finished_at").alias("day")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        (F.sum(busy_us) / F.lit(1e6)).alias("busy_s"),
    )


def transfer_throughput_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    return transfer_throughput(estate.transfer_log(spark, data_dir))


def retry_failed_transfers(log: DataFrame, objects_df: DataFrame) -> DataFrame:
    """Writes whose latest attempt failed and whose target still lacks the object.

    The latest attempt has the greatest started_at; on a tie a failure ranks after a success.
    """
    writes = unique_rows(log).where(F.col("action").isin("copy", "put"))
    order = F.struct("started_at", (F.col("status") == "failed").alias("is_failed"), "error")
    latest = writes.groupBy("bucket", "key").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(F.struct("status", "error"), order).alias("last"),
    )
    held = objects_df.select("bucket", "key")
    return (
        latest.where(F.col("last.status") == "failed")
        .join(held, ["bucket", "key"], "left_anti")
        .select("bucket", "key", F.col("attempts").cast("bigint"), F.col("last.error").alias("last_error"))
    )


def retry_failed_transfers_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    return retry_failed_transfers(estate.transfer_log(spark, data_dir), estate.objects(spark, data_dir))


_UNIQUE = "(SELECT DISTINCT * FROM transfer_log)"

JOB_REPORT_SQL = f"""
WITH l AS {_UNIQUE},
r AS (
  SELECT run_id,
    count(DISTINCT key) FILTER (WHERE status = 'done' AND action IN ('copy', 'put')) AS written,
    count(DISTINCT key) FILTER (WHERE status = 'done' AND action = 'delete') AS deleted,
    count(*) FILTER (WHERE status = 'started') AS unfinished,
    min(started_at) AS s, coalesce(max(finished_at), max(started_at)) AS e
  FROM l GROUP BY run_id),
f AS (
  SELECT run_id, count(*) AS failed FROM (SELECT DISTINCT run_id, key, action FROM l a WHERE status = 'failed'
    AND NOT EXISTS (SELECT 1 FROM l b WHERE b.run_id = a.run_id AND b.key = a.key AND b.action = a.action AND b.status = 'done'))
  GROUP BY run_id)
SELECT r.run_id, CAST(written AS BIGINT) AS written, CAST(deleted AS BIGINT) AS deleted,
  CAST(coalesce(f.failed, 0) AS BIGINT) AS failed, CAST(unfinished AS BIGINT) AS unfinished,
  (epoch_us(e) - epoch_us(s)) / 1e6 AS runtime_s,
  CAST(CASE WHEN epoch_us(e) = epoch_us(s) THEN 0 ELSE floor(written / ((epoch_us(e) - epoch_us(s)) / 1e6)) END AS BIGINT) AS objects_per_s
FROM r LEFT JOIN f USING (run_id)
"""

INTERRUPTED_RUNS_SQL = f"""
WITH l AS {_UNIQUE},
s AS (SELECT run_id, started_at, key FROM l WHERE status = 'started'
      QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY started_at DESC, key DESC) = 1)
SELECT s.run_id,
  (SELECT max(request_id) FROM l WHERE l.run_id = s.run_id) AS request_id,
  s.started_at AS stopped_at, s.key AS last_key,
  CAST((SELECT count(*) FROM (SELECT DISTINCT key, action FROM l WHERE l.run_id = s.run_id AND status = 'done')) AS BIGINT) AS done,
  CAST((SELECT count(*) FROM (SELECT DISTINCT key, action FROM l WHERE l.run_id = s.run_id AND status = 'failed')) AS BIGINT) AS failed
FROM s
"""

REQUEST_OUTCOMES_SQL = f"""
WITH l AS (SELECT * FROM {_UNIQUE} WHERE request_id IS NOT NULL)
SELECT q.request_id,
  CAST((SELECT count(DISTINCT run_id) FROM l WHERE l.request_id = q.request_id) AS BIGINT) AS runs,
  CAST((SELECT count(*) FROM (SELECT DISTINCT run_id, key, action FROM l WHERE l.request_id = q.request_id AND status = 'done')) AS BIGINT) AS done,
  CAST((SELECT count(*) FROM (SELECT DISTINCT run_id, key, action FROM l WHERE l.request_id = q.request_id AND status = 'failed')) AS BIGINT) AS failed,
  CAST((SELECT count(DISTINCT run_id) FROM l WHERE l.request_id = q.request_id AND status = 'started') AS BIGINT) AS stopped
FROM job_requests q
"""

FAILED_TRANSFER_QUARANTINE_SQL = f"""
SELECT run_id, bucket, key, action, error,
  lower(regexp_replace(CASE WHEN strpos(error, ':') > 0 THEN substr(error, 1, strpos(error, ':') - 1) ELSE error END,
        '^\\s+|\\s+$', '', 'g')) AS error_class
FROM {_UNIQUE} WHERE status = 'failed'
QUALIFY row_number() OVER (PARTITION BY run_id, bucket, key, action ORDER BY started_at DESC, error DESC) = 1
"""

TRANSFER_THROUGHPUT_SQL = f"""
SELECT bucket, action, CAST(timezone('UTC', finished_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS objects,
  CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes, sum(epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS busy_s
FROM {_UNIQUE} WHERE status = 'done' GROUP BY 1, 2, 3
"""

RETRY_FAILED_TRANSFERS_SQL = f"""
WITH w AS (SELECT * FROM {_UNIQUE} WHERE action IN ('copy', 'put')),
last AS (SELECT bucket, key, status, error FROM w
         QUALIFY row_number() OVER (PARTITION BY bucket, key ORDER BY started_at DESC, (status = 'failed') DESC, error DESC) = 1)
SELECT last.bucket, last.key, CAST((SELECT count(*) FROM w WHERE w.bucket = last.bucket AND w.key = last.key) AS BIGINT) AS attempts,
  last.error AS last_error
FROM last WHERE status = 'failed'
  AND NOT EXISTS (SELECT 1 FROM objects o WHERE o.bucket = last.bucket AND o.key = last.key)
"""
