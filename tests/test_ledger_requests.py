import datetime as dt

from bucketry.operators import ledger
from tests.oracle import assert_matches_sql


def test_job_report(spark, sf001):
    assert_matches_sql(ledger.job_report_for_estate(spark, sf001), ledger.JOB_REPORT_SQL, sf001)


def test_interrupted_runs(spark, sf001):
    assert_matches_sql(ledger.interrupted_runs_for_estate(spark, sf001), ledger.INTERRUPTED_RUNS_SQL, sf001)


def test_request_outcomes(spark, sf001):
    assert_matches_sql(ledger.request_outcomes_for_estate(spark, sf001), ledger.REQUEST_OUTCOMES_SQL, sf001)


def test_failed_transfer_quarantine(spark, sf001):
    assert_matches_sql(
        ledger.failed_transfer_quarantine_for_estate(spark, sf001), ledger.FAILED_TRANSFER_QUARANTINE_SQL, sf001
    )


def test_transfer_throughput(spark, sf001):
    assert_matches_sql(ledger.transfer_throughput_for_estate(spark, sf001), ledger.TRANSFER_THROUGHPUT_SQL, sf001)


def test_retry_failed_transfers(spark, sf001):
    assert_matches_sql(
        ledger.retry_failed_transfers_for_estate(spark, sf001), ledger.RETRY_FAILED_TRANSFERS_SQL, sf001
    )


def test_odd_ledger_tables(spark):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches_sql(ledger.job_report_for_estate(spark, odd), ledger.JOB_REPORT_SQL, odd)
    assert_matches_sql(ledger.interrupted_runs_for_estate(spark, odd), ledger.INTERRUPTED_RUNS_SQL, odd)
    assert_matches_sql(ledger.retry_failed_transfers_for_estate(spark, odd), ledger.RETRY_FAILED_TRANSFERS_SQL, odd)


def _brute_validate(req, providers):
    """Independent per-row reading of the request rules."""
    args = list(req["args"])
    job = req["job"].strip().lower()
    job = job if job in ("sync", "list", "empty", "fill") else None
    opts = {}
    for a, b in zip(args, args[1:]):
        if a in ("--originBucket", "--destBucket", "--bucket", "--prefix", "--partitions", "--size", "--count"):
            opts[a] = b
    style = opts.get("--prefix", "all").lower() if "--prefix" in opts else "all"

    def num(word):
        import re

        if word is None:
            return None, False
        if not re.fullmatch(r"[+-]?[0-9]+", word):
            return None, True
        v = int(word)
        return (v, False) if -(2**63) <= v < 2**63 else (None, True)

    parts, bad_p = num(opts.get("--partitions"))
    size, bad_s = num(opts.get("--size"))
    count, bad_c = num(opts.get("--count"))
    origin, dest, bucket = opts.get("--originBucket"), opts.get("--destBucket"), opts.get("--bucket")
    refs = [origin, dest] if job == "sync" else [bucket] if job else []
    if job is None:
        reason = "unknown_job"
    elif (job == "sync" and (origin is None or dest is None)) or (job in ("list", "empty", "fill") and bucket is None) or (
        job == "fill" and (opts.get("--size") is None or opts.get("--count") is None)
    ):
        reason = "missing_option"
    elif bad_p or bad_s or bad_c or (parts is not None and parts < 1):
        reason = "bad_number"
    elif style not in ("numeric", "letters", "hex", "alphanumerics", "all", "nonnumeric"):
        reason = "bad_style"
    elif any(r not in providers for r in refs):
        reason = "unknown_bucket"
    elif any(providers[r].strip().lower() not in ("s3", "storagegrid", "azure", "file") for r in refs):
        reason = "unsupported_provider"
    elif job == "sync" and origin == dest:
        reason = "same_bucket"
    elif job == "fill" and size < 4:
        reason = "size_below_4"
    else:
        reason = None
    return (req["request_id"], job, reason is None, reason, origin, dest, bucket, style, parts, size, count,
            "--dryrun" in args, "--delete" in args, args.count("--verbose"), "--summary" in args)


def test_throughput_days_do_not_follow_the_session_time_zone(spark, sf001):
    before = sorted(ledger.transfer_throughput_for_estate(spark, sf001).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        shifted = sorted(ledger.transfer_throughput_for_estate(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == shifted
