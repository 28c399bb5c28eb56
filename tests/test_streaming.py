"""Stream jobs: restart after new files resumes without loss or double counting."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sparklens.sources.schemas import RAW_SCHEMAS
from sparklens.streaming import daily, ledger_stream_daily_flow, run_upserting, session_stream_daily_active


def _land(spark, folder, name, rows, table):
    """Land one Parquet file in ``folder``, as an upstream writer would."""
    os.makedirs(folder, exist_ok=True)
    schema = RAW_SCHEMAS[table]
    cols = {f.name: [r[i] for r in rows] for i, f in enumerate(schema.fields)}
    types = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64(), "int": pa.int32()}
    arrow_schema = pa.schema([(f.name, types[f.dataType.simpleString()]) for f in schema.fields])
    pq.write_table(pa.table(cols, schema=arrow_schema), f"{folder}/{name}.parquet")


def test_ledger_stream_restart_and_repeats(spark, tmp_path):
    src, work = str(tmp_path / "ledger"), str(tmp_path / "work")
    first = [
        (1, 10, "2026-01-05 10:00:00", "daily_login", "source", 50),
        (2, 10, "2026-01-05 10:00:00", "repair", "sink", -20),
        (3, 11, "2026-01-06 09:00:00", "quest_reward", "source", 70),
    ]
    second = [
        (2, 10, "2026-01-05 10:00:00", "repair", "sink", -20),  # the same entry again, in another file
        (4, 12, "2026-01-06 23:59:59", "upgrade", "sink", -5),
    ]
    third = [
        (5, 13, "2026-01-04 08:00:00", "achievement", "source", 9),  # late: an earlier day
        (6, 13, "not a time", "achievement", "source", 1000),  # unparseable: left out
        (1, 10, "2026-01-05 10:00:00", "daily_login", "source", 50),
    ]
    _land(spark, src, "part-1", first, "coin_txns")
    _land(spark, src, "part-2", second, "coin_txns")
    ledger_stream_daily_flow(spark, src, work, max_files_per_trigger=1)
    _land(spark, src, "part-3", third, "coin_txns")
    out = {r["date"].isoformat(): r for r in ledger_stream_daily_flow(spark, src, work).collect()}

    want = defaultdict(lambda: [0, 0, 0, 0])
    seen = set()
    for txn, _, t, _, flow, amount in first + second + third:
        if txn in seen or not t[0].isdigit():
            continue
        seen.add(txn)
        w = want[t[:10]]
        w[0] += amount if flow == "source" else 0
        w[1] += amount if flow == "sink" else 0
        w[2] += amount
        w[3] += 1
    assert set(out) == set(want)
    for day, (f, s, n, e) in want.items():
        r = out[day]
        assert (r["faucet_coins"], r["sink_coins"], r["net_coins"], r["entries"]) == (f, s, n, e)


def test_session_stream_counts_each_player_once_per_day(spark, tmp_path):
    src, work = str(tmp_path / "sessions"), str(tmp_path / "work")
    a = [(1, 0, 10.0, "2026-01-05 10:00:00"), (1, 0, 5.0, "01/05/2026 11:30 PM"), (2, 0, 3.0, "2026-01-05 12:00:00")]
    b = [(1, 0, 10.0, "2026-01-05 10:00:00"), (3, 1, 1.0, "2026-01-04 01:00:00"), (4, 0, 2.0, "garbage")]
    _land(spark, src, "part-1", a, "sessions")
    session_stream_daily_active(spark, src, work)
    _land(spark, src, "part-2", b, "sessions")
    out = {r["date"].isoformat(): r["dau"] for r in session_stream_daily_active(spark, src, work).collect()}
    assert out == {"2026-01-05": 2, "2026-01-04": 1}


def test_a_batch_that_fails_after_landing_is_applied_once(spark, tmp_path):
    src, work = str(tmp_path / "sessions"), str(tmp_path / "work")
    _land(spark, src, "part-1", [(1, 0, 1.0, "2026-01-05 10:00:00"), (2, 0, 1.0, "2026-01-05 10:00:00")], "sessions")

    def broken(rows):
        raise RuntimeError("stopped between landing and recomputing")

    with pytest.raises(StreamingQueryException):
        run_upserting(daily.session_rows(daily._file_stream(spark, src, "sessions", None)), broken, work).awaitTermination()
    assert os.listdir(f"{work}/landed")
    _land(spark, src, "part-2", [(2, 0, 2.0, "2026-01-05 11:00:00"), (3, 0, 1.0, "2026-01-06 10:00:00")], "sessions")
    out = {r["date"].isoformat(): r["dau"] for r in session_stream_daily_active(spark, src, work).collect()}
    assert out == {"2026-01-05": 2, "2026-01-06": 1}


def test_files_without_a_valid_time_leave_no_day(spark, tmp_path):
    src = str(tmp_path / "sessions")
    _land(spark, src, "part-1", [(1, 0, 1.0, "no time"), (2, 0, 1.0, None)], "sessions")
    assert session_stream_daily_active(spark, src, str(tmp_path / "work")).collect() == []
