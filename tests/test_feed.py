"""Change-feed jobs against a record-by-record replay in Python, and the
streaming jobs across restarts against the batch jobs."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from tidyframe.operators.feed import FIELDS
from tidyframe.plans import feed as fd
from tidyframe.streaming import feed_stream as fs
from tests.oracle import assert_same_rows


def _replay(spark, data_dir):
    """Apply the feed to the orders one record at a time, as the rules read."""
    raw = spark.read.parquet(f"{data_dir}/order_feed.parquet").dropDuplicates(["feed_id"]).toPandas()
    parsed = fd.order_feed_clean(spark, data_dir).toPandas().set_index("feed_id")
    base = spark.read.parquet(f"{data_dir}/shop_orders.parquet").dropDuplicates(["order_id"]).toPandas()
    table = {r.order_id: {f: getattr(r, f) for f in FIELDS} for r in base.itertuples()}
    out = {}
    for oid, recs in raw.sort_values(["changed_at", "feed_id"]).groupby("order_id", sort=False):
        recs = recs.sort_values(["changed_at", "feed_id"])
        deletes = recs[recs["op"] == "delete"]
        if recs.iloc[-1]["op"] == "delete":
            out[oid] = None
            continue
        after = recs if deletes.empty else recs[
            (recs["changed_at"] > deletes.iloc[-1]["changed_at"])
            | ((recs["changed_at"] == deletes.iloc[-1]["changed_at"]) & (recs["feed_id"] > deletes.iloc[-1]["feed_id"]))
        ]
        row = {}
        for f in FIELDS:
            given = after[after[f].notna()]
            if not given.empty:
                row[f] = parsed.loc[given.iloc[-1]["feed_id"], f]
            elif deletes.empty and oid in table:
                row[f] = table[oid][f]
            else:
                row[f] = None
        out[oid] = row
    for oid, row in table.items():
        out.setdefault(oid, row)

    def norm(v):
        return None if v is None or (not isinstance(v, str) and pd.isna(v)) else (int(v) if isinstance(v, float) else v)

    return {oid: tuple(norm(row[f]) for f in FIELDS) for oid, row in out.items() if row is not None}


def test_upsert_matches_replay(spark, odd_dir, scratch):
    want = _replay(spark, odd_dir)
    got = {r["order_id"]: tuple(r[f] for f in FIELDS) for r in fd.order_feed_upsert(spark, odd_dir, out_dir=scratch).collect()}
    assert got == want


def test_forward_fill_matches_pandas(spark, odd_dir):
    clean = fd.order_feed_clean(spark, odd_dir).toPandas().sort_values(["order_id", "changed_at", "feed_id"])
    want = clean.copy()
    want[FIELDS] = clean.groupby("order_id")[FIELDS].ffill()
    got = fd.order_state_forward_fill(spark, odd_dir).toPandas().set_index("feed_id")
    want = want.set_index("feed_id")
    assert set(got.index) == set(want.index)
    for f in FIELDS:
        a, b = got[f].reindex(want.index), want[f]
        assert ((a == b) | (a.isna() & b.isna())).all(), f


def test_late_records_match_sql(spark, odd_dir):
    assert_same_rows(fd.late_feed_records(spark, odd_dir), fd.LATE_FEED_RECORDS_SQL, odd_dir)


def _split_feed(spark, data_dir, source_dir, parts=3):
    """Write the feed as arrival-ordered files, plus a file re-delivering some records."""
    feed = spark.read.parquet(f"{data_dir}/order_feed.parquet").toPandas().sort_values("received_at")
    chunks = [feed.iloc[i * len(feed) // parts:(i + 1) * len(feed) // parts] for i in range(parts)]
    chunks.append(feed.sample(frac=0.05, random_state=3))
    os.makedirs(source_dir, exist_ok=True)
    return chunks


def _drop(chunk, source_dir, i):
    chunk.to_parquet(os.path.join(source_dir, f"part-{i:03d}.parquet"), index=False, coerce_timestamps="us")


def test_streams_survive_restarts(spark, odd_dir, scratch):
    src = os.path.join(scratch, "source")
    chunks = _split_feed(spark, odd_dir, src)
    base = spark.read.parquet(f"{odd_dir}/shop_orders.parquet").dropDuplicates(["order_id"])
    clean_out, clean_ck = os.path.join(scratch, "clean"), os.path.join(scratch, "clean_ck")
    table, table_ck = os.path.join(scratch, "orders"), os.path.join(scratch, "orders_ck")
    daily, daily_ck = os.path.join(scratch, "daily"), os.path.join(scratch, "daily_ck")
    for i, chunk in enumerate(chunks):
        _drop(chunk, src, i)
        # Each run stops once caught up; the next run is a restart from the checkpoint.
        fs.stream_clean_feed(spark, src, clean_out, clean_ck)
        fs.stream_upsert_orders(spark, base, src, table, table_ck, max_files_per_trigger=1)
        fs.stream_daily_activity(spark, src, daily, daily_ck)

    batch_clean = sorted(map(tuple, fd.order_feed_clean(spark, odd_dir).collect()))
    assert sorted(map(tuple, spark.read.parquet(clean_out).collect())) == batch_clean

    batch_orders = sorted(map(tuple, fd.order_feed_upsert(spark, odd_dir, out_dir=os.path.join(scratch, "b")).collect()))
    streamed = fs.read_order_table(spark, table).select("order_id", *FIELDS)
    assert sorted(map(tuple, streamed.collect())) == batch_orders

    feed = spark.read.parquet(f"{odd_dir}/order_feed.parquet").dropDuplicates(["feed_id"]).toPandas()
    feed = feed[feed["op"].isin(["insert", "delete"])]
    feed["day"] = pd.to_datetime(feed["changed_at"]).dt.date
    want = {}
    for day, g in feed.groupby("day"):
        want[day] = (g[g["op"] == "insert"]["order_id"].nunique(), g[g["op"] == "delete"]["order_id"].nunique())
    got = {r["day"]: (r["inserted"], r["deleted"]) for r in spark.read.parquet(daily).collect()}
    assert got == want


def test_stream_upsert_restart_keeps_state_under_uri_paths(spark, odd_dir, scratch):
    src = os.path.join(scratch, "source")
    chunks = _split_feed(spark, odd_dir, src, parts=2)
    base = spark.read.parquet(f"{odd_dir}/shop_orders.parquet")
    table, ck = "file:" + os.path.join(scratch, "orders"), "file:" + os.path.join(scratch, "ck")
    _drop(chunks[0], src, 0)
    fs.stream_upsert_orders(spark, base, src, table, ck)
    first = fs.read_order_table(spark, table).count()
    _drop(chunks[1], src, 1)
    # The restart must continue from the merged state, not start again from the base table.
    fs.stream_upsert_orders(spark, base, src, table, ck)
    batch = fd.order_feed_upsert(spark, odd_dir, out_dir=os.path.join(scratch, "b"))
    streamed = fs.read_order_table(spark, table).select("order_id", *FIELDS)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    assert first > 0


def test_stream_upsert_survives_a_crash_before_publishing(spark, odd_dir, scratch, monkeypatch):
    src, table, ck = (os.path.join(scratch, d) for d in ("source", "orders", "ck"))
    chunks = _split_feed(spark, odd_dir, src, parts=2)
    base = spark.read.parquet(f"{odd_dir}/shop_orders.parquet")
    _drop(chunks[0], src, 0)
    fs.stream_upsert_orders(spark, base, src, table, ck)
    before = sorted(map(str, fs.read_order_table(spark, table).collect()))

    def crash(*args):
        raise RuntimeError("stopped between writing and publishing")

    _drop(chunks[1], src, 1)
    with monkeypatch.context() as patched:
        patched.setattr(fs, "_publish", crash)
        with pytest.raises(StreamingQueryException):
            fs.stream_upsert_orders(spark, base, src, table, ck)
    assert sorted(map(str, fs.read_order_table(spark, table).collect())) == before
    fs.stream_upsert_orders(spark, base, src, table, ck)
    batch = fd.order_feed_upsert(spark, odd_dir, out_dir=os.path.join(scratch, "b"))
    streamed = fs.read_order_table(spark, table).select("order_id", *FIELDS)
    assert sorted(map(str, streamed.collect())) == sorted(map(str, batch.collect()))


def test_stream_upsert_into_an_empty_table(spark, odd_dir, scratch):
    src, table = os.path.join(scratch, "source"), os.path.join(scratch, "orders")
    _drop(_split_feed(spark, odd_dir, src, parts=1)[0], src, 0)
    fs.stream_upsert_orders(spark, spark.read.parquet(f"{odd_dir}/shop_orders.parquet").where("false"), src, table, os.path.join(scratch, "ck"))
    assert fs.read_order_table(spark, table).count() > 0


def test_continuous_streams_pick_up_new_files(spark, odd_dir, scratch):
    src = os.path.join(scratch, "source")
    chunks = _split_feed(spark, odd_dir, src, parts=2)
    base = spark.read.parquet(f"{odd_dir}/shop_orders.parquet")
    _drop(chunks[0], src, 0)
    clean = fs.stream_clean_feed(spark, src, os.path.join(scratch, "clean"), os.path.join(scratch, "clean_ck"), available_now=False)
    upsert = fs.stream_upsert_orders(spark, base, src, os.path.join(scratch, "orders"), os.path.join(scratch, "orders_ck"), available_now=False)
    try:
        clean.processAllAvailable()
        upsert.processAllAvailable()
        # A file arriving while the queries run is picked up without a restart.
        _drop(chunks[1], src, 1)
        clean.processAllAvailable()
        upsert.processAllAvailable()
    finally:
        clean.stop()
        upsert.stop()
    batch_clean = sorted(map(tuple, fd.order_feed_clean(spark, odd_dir).collect()))
    assert sorted(map(tuple, spark.read.parquet(os.path.join(scratch, "clean")).collect())) == batch_clean
    batch = sorted(map(tuple, fd.order_feed_upsert(spark, odd_dir, out_dir=os.path.join(scratch, "b")).collect()))
    streamed = fs.read_order_table(spark, os.path.join(scratch, "orders")).select("order_id", *FIELDS)
    assert sorted(map(tuple, streamed.collect())) == batch


def test_history_replays_every_moment(spark, scratch):
    """Made-up orders and changes: ties, deletes, late, repeated and unreadable records."""
    import datetime as dt
    import random

    from tidyframe.operators.feed import apply_feed, forward_fill_ordered, state_history

    rng = random.Random(8)
    day = dt.datetime(2024, 11, 1)
    orders = spark.createDataFrame(
        [(i, i % 3 or None, 7, i, day.date()) for i in [*range(8), 3, 3]],
        "order_id long, customer_id long, product_id long, quantity int, order_date date",
    )
    changes = []
    for i in range(120):
        op = rng.choice(["insert", "update", "update", "delete"])
        order = 5 if i % 3 == 0 else rng.randrange(12)
        given = [rng.choice([None, "4", "x", " 9 "]) if op != "delete" else None for _ in range(3)]
        changes.append((i, order, op, *given, None, day + dt.timedelta(hours=rng.randrange(12)), day))
    schema = spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.001/order_feed.parquet").schema
    feed = spark.createDataFrame([*changes, changes[4], changes[9]], schema)
    got = state_history(orders, feed).collect()
    fields = ["order_id", *FIELDS]
    for hour in [None, *range(12)]:
        now = day + dt.timedelta(hours=hour) if hour is not None else None
        seen = feed.where(feed.changed_at <= now) if now else feed.limit(0)
        want = {tuple(r[f] for f in fields) for r in apply_feed(orders, seen).collect()}
        at = now or dt.datetime.min
        valid = [r for r in got if (r["valid_from"] or dt.datetime.min) <= at and (r["valid_to"] is None or at < r["valid_to"])]
        assert {tuple(r[f] for f in fields) for r in valid} == want and len(valid) == len(want)


def test_history_ends_in_the_current_table(spark, odd_dir, scratch):
    history = fd.order_history(spark, odd_dir)
    assert history.columns == ["order_id", "valid_from", "valid_to", *FIELDS]
    last = history.where("valid_to IS NULL").select("order_id", *FIELDS)
    table = fd.order_feed_upsert(spark, odd_dir, out_dir=scratch)
    assert last.exceptAll(table).count() == 0 and table.exceptAll(last).count() == 0


def test_changes_turn_the_old_export_into_the_new_one(spark, odd_dir, scratch):
    old = spark.read.parquet(f"{odd_dir}/shop_orders.parquet")
    new = fd.order_feed_upsert(spark, odd_dir, out_dir=scratch + "/new")
    changes = fd.order_export_changes(old, new, out_dir=scratch + "/changes")
    was = {r["order_id"]: tuple(r) for r in old.collect()}
    now = {r["order_id"]: tuple(r) for r in new.collect()}
    ops = {r["order_id"]: r for r in changes.collect()}
    assert set(ops) == {k for k in was.keys() | now.keys() if was.get(k) != now.get(k)}
    names = ["order_id", *FIELDS]
    for key, r in ops.items():
        assert r["op"] == ("insert" if key not in was else "delete" if key not in now else "update")
        if r["op"] == "delete":
            assert [r[f] for f in FIELDS] == [None] * 4
        else:
            assert tuple(r[f] for f in names) == now[key]
        changed = [f for f in sorted(FIELDS) if was[key][names.index(f)] != r[f]] if r["op"] == "update" else []
        assert r["changed"] == changed
    assert fd.order_export_changes(old, old, out_dir=scratch + "/same").count() == 0
