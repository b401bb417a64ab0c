"""Streaming jobs over made-up notifications split into several files (one micro-batch each)."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from bucketry.streaming import notifications as N

T0 = dt.datetime(2026, 10, 1, 12, 0, tzinfo=dt.timezone.utc)
SCHEMA = pa.schema(
    [
        ("event_id", pa.int64()),
        ("bucket", pa.string()),
        ("key", pa.string()),
        ("event_type", pa.string()),
        ("event_time", pa.timestamp("us", tz="UTC")),
        ("received_at", pa.timestamp("us", tz="UTC")),
        ("size", pa.int64()),
        ("etag", pa.string()),
        ("sequencer", pa.string()),
    ]
)


def ev(eid, key, kind, minute, recv_minute, seq, size=10, bucket="b"):
    t = T0 + dt.timedelta(minutes=minute)
    r = T0 + dt.timedelta(minutes=recv_minute)
    created = kind == "put"
    return (
        eid, bucket, key, "ObjectCreated:Put" if created else "ObjectRemoved:Delete", t, r,
        size if created else None, f"e{eid}" if created else None, f"{seq:020X}",
    )


def write_batches(folder, batches):
    os.makedirs(folder)
    for i, rows in enumerate(batches):
        cols = list(zip(*rows))
        table = pa.table({f.name: list(c) for f, c in zip(SCHEMA, cols)}, schema=SCHEMA)
        pq.write_table(table, os.path.join(folder, f"part-{i:03d}.parquet"))


# Made-up deliveries in received order: e1 redelivered in the next batch, e3 two days late.
BATCHES = [
    [ev(1, "a", "put", 0, 1, 10), ev(2, "b", "put", 5, 6, 11), ev(2, "b", "put", 5, 7, 11)],
    [ev(1, "a", "put", 0, 30, 10), ev(4, "a", "del", 40, 41, 20), ev(5, "c", "put", 70, 71, 30, size=7)],
    [ev(3, "a", "put", 20, 20 + 2 * 24 * 60, 15), ev(6, "d", "put", 400, 401, 40)],
]


def test_event_dedupe_across_batches_and_restart(spark, scratch_dir):
    src = os.path.join(scratch_dir, "events")
    write_batches(src, BATCHES)
    out, ckpt, late = (os.path.join(scratch_dir, n) for n in ("out", "ckpt", "late"))
    N._run(N.start_event_dedupe(N.notification_stream(spark, src, 1), out, ckpt, late))
    rows = N.read_events_table(spark, out).collect()
    assert sorted(r.event_id for r in rows) == [1, 2, 3, 4, 5, 6]
    first_e1 = [r for r in rows if r.event_id == 1][0]
    assert first_e1.received_at.replace(tzinfo=None) == (T0 + dt.timedelta(minutes=1)).replace(tzinfo=None)
    assert [r.event_id for r in N.read_batches(spark, late, N.LATE_COLUMNS).collect()] == [3]
    # A restart from the checkpoint with one more file emits only the new event.
    write_batches(os.path.join(scratch_dir, "more"), [[ev(7, "e", "put", 500, 501, 50), ev(6, "d", "put", 400, 502, 40)]])
    os.replace(os.path.join(scratch_dir, "more", "part-000.parquet"), os.path.join(src, "part-100.parquet"))
    N._run(N.start_event_dedupe(N.notification_stream(spark, src, 1), out, ckpt, late))
    assert sorted(r.event_id for r in N.read_events_table(spark, out).collect()) == [1, 2, 3, 4, 5, 6, 7]


def test_event_with_two_dates_is_emitted_once(spark, scratch_dir):
    src = os.path.join(scratch_dir, "events")
    day = 24 * 60
    write_batches(src, [[ev(1, "a", "put", 0, 1, 10)], [ev(1, "a", "put", 2 * day, 2 * day + 1, 10), ev(2, "b", "put", day, 2 * day, 11)]])
    out = os.path.join(scratch_dir, "out")
    N._run(N.start_event_dedupe(N.notification_stream(spark, src, 1), out, os.path.join(scratch_dir, "ckpt")))
    assert sorted(r.event_id for r in N.read_events_table(spark, out).collect()) == [1, 2]


def test_live_inventory_keeps_greatest_sequencer(spark, scratch_dir):
    src = os.path.join(scratch_dir, "events")
    write_batches(src, BATCHES)
    live, ckpt = os.path.join(scratch_dir, "live"), os.path.join(scratch_dir, "ckpt")
    N._run(N.start_live_inventory(N.notification_stream(spark, src, 1), live, ckpt))
    got = {r.key: r.size for r in N.read_live_inventory(spark, live).collect()}
    # 'a' was deleted (sequencer 20); the late write with sequencer 15 does not bring it back.
    assert got == {"b": 10, "c": 7, "d": 10}


def test_hourly_arrivals_stream_matches_table(spark, scratch_dir):
    src = os.path.join(scratch_dir, "events")
    write_batches(src, BATCHES)
    from bucketry.operators.inventory import first_deliveries

    table = N.hourly_arrivals(first_deliveries(spark.read.parquet(src)))
    got = {(r.window_start.hour, r.created, r.removed, r.bytes) for r in table.collect()}
    # The two-day-late write is not counted; e1 and e2 count once.
    assert got == {(12, 2, 1, 20), (13, 1, 0, 7), (18, 1, 0, 10)}
    events, sink = os.path.join(scratch_dir, "first"), os.path.join(scratch_dir, "w")
    N._run(N.start_event_dedupe(N.notification_stream(spark, src, 1), events, os.path.join(scratch_dir, "c1")))
    N._run(N.start_hourly_arrivals(spark, events, sink, os.path.join(scratch_dir, "c2")))
    emitted = {(r.window_start.hour, r.created, r.removed, r.bytes) for r in spark.read.parquet(sink).collect()}
    # Windows are emitted only once final; whatever was emitted is exact.
    assert emitted <= got and (12, 2, 1, 20) in emitted


def test_committed_batches_are_not_redone(spark, scratch_dir):
    src = os.path.join(scratch_dir, "events")
    write_batches(src, BATCHES)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    N._run(N.start_event_dedupe(N.notification_stream(spark, src, 1), out, ckpt))
    before = sorted(os.listdir(os.path.join(out, "batch=0")))
    assert N.batch_committed(spark, out, 0) and not N.batch_committed(spark, out, 99)
    # A restart that loses the stream's own progress replays batch 0: its committed output stays as is.
    N._run(N.start_event_dedupe(N.notification_stream(spark, src, 1), out, os.path.join(scratch_dir, "fresh")))
    assert sorted(os.listdir(os.path.join(out, "batch=0"))) == before
    assert sorted(r.event_id for r in N.read_events_table(spark, out).collect()) == [1, 2, 3, 4, 5, 6]
