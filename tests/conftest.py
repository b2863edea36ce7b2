"""Shared fixtures: one local Spark session, the sample data folders, small tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from amity.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("amity-tests", master="local[*]", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; taken from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-")


_LINE_SCHEMA = pa.schema([("file_name", pa.string()), ("line_no", pa.int64()), ("line", pa.string())])
_REQUEST_SCHEMA = pa.schema([("request_id", pa.int64()), ("user_a", pa.int64()),
                             ("user_b", pa.int64()), ("requested_at", pa.timestamp("us", tz="UTC"))])
_EVENT_SCHEMA = pa.schema([("event_id", pa.int64()), ("user_id", pa.int64()), ("friend_id", pa.int64()),
                           ("action", pa.string()), ("event_time", pa.timestamp("us", tz="UTC")),
                           ("received_at", pa.timestamp("us", tz="UTC"))])
_SUGGESTION_SCHEMA = pa.schema([("suggestion_id", pa.int64()), ("user_id", pa.int64()),
                                ("candidate_id", pa.int64()), ("shown_at", pa.timestamp("us", tz="UTC")),
                                ("accepted", pa.bool_())])

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _lines(rows, file_name):
    return [{"file_name": file_name, "line_no": i + 1, "line": line} for i, line in enumerate(rows)]


def write_tables(folder: str, adjacency: list[str] = (), profiles: list[str] = (),
                 requests: list[tuple] = (), events: list[tuple] = (),
                 suggestions: list[tuple] = ()) -> str:
    """Write the five input tables of a small test graph into ``folder``.

    ``adjacency`` and ``profiles`` are text lines (one file each, or lists of
    ``(file_name, line_no, line)``); requests are ``(id, a, b, minutes)``,
    events ``(id, user, friend, action, minutes, arrival_minutes)`` and
    suggestions ``(id, user, candidate, minutes, accepted)``, with minutes
    counted from 2026-01-01.
    """
    def as_rows(lines, default_file):
        if lines and isinstance(lines[0], tuple):
            return [{"file_name": f, "line_no": n, "line": s} for f, n, s in lines]
        return _lines(list(lines), default_file)

    def m(minutes):
        return T0 + dt.timedelta(minutes=minutes)

    tables = {
        "adjacency_lines": pa.Table.from_pylist(as_rows(adjacency, "friends/part-0.txt"), _LINE_SCHEMA),
        "profile_lines": pa.Table.from_pylist(as_rows(profiles, "userdata/part-0.txt"), _LINE_SCHEMA),
        "pair_requests": pa.Table.from_pylist(
            [{"request_id": i, "user_a": a, "user_b": b, "requested_at": m(t)} for i, a, b, t in requests],
            _REQUEST_SCHEMA),
        "friend_events": pa.Table.from_pylist(
            [{"event_id": i, "user_id": u, "friend_id": f, "action": act, "event_time": m(t),
              "received_at": m(r)} for i, u, f, act, t, r in events], _EVENT_SCHEMA),
        "suggestion_outcomes": pa.Table.from_pylist(
            [{"suggestion_id": i, "user_id": u, "candidate_id": c, "shown_at": m(t), "accepted": acc}
             for i, u, c, t, acc in suggestions], _SUGGESTION_SCHEMA),
    }
    os.makedirs(folder, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, f"{folder}/{name}.parquet")
    return folder
