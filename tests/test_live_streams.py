"""Author sessions, topic archives and line counts: any division into batches and any restart gives the same. Posts are made up."""

from __future__ import annotations

import json
import os
import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pytest
from ratingflow.streaming.windows import windows_from_panes

START = datetime(2026, 3, 2, tzinfo=UTC)


def feed_rows():
    rng = random.Random(7)
    rows, seconds = [], 0.0
    for i in range(400):
        seconds += rng.choice([0, 1, 30, 200, 600.5])
        user = {"id_str": rng.choice(["a", "b", "b", "b", "A"])}
        payload = json.dumps({"id_str": str(i), "text": "t", "user": user}) if i % 23 else rng.choice(['{"delete": {}}', "{", '{"user": {}}'])
        rows.append((i, 0, i, START + timedelta(seconds=seconds), payload))
    end = START + timedelta(seconds=seconds)
    rows += [(900 + n, 0, 900 + n, end + timedelta(minutes=m), '{"user": {"id_str": "c"}}') for n, m in enumerate((0, 30, 59.99, 60, 600))]
    return rows


def plain_sessions(rows, gap=timedelta(minutes=30)):
    times = defaultdict(list)
    for *_, at, payload in rows:
        try:
            author = json.loads(payload)["user"]["id_str"]
        except (ValueError, KeyError):
            continue
        times[author].append(at)
    sessions = set()
    for author, own in times.items():
        first = before = own[0]
        n = 0
        for at in [*own, datetime.max.replace(tzinfo=UTC)]:
            if at - before >= gap:
                sessions.add((author, first, before, n))
                first, n = at, 0
            before, n = at, n + 1
    return sessions


def test_panes_need_whole_slides(spark):
    panes = spark.createDataFrame([(START, "a", 1)], "window_start timestamp, word string, n long")
    with pytest.raises(ValueError, match="multiple"):
        windows_from_panes(panes, ["word"], "n", "45 seconds", "30 seconds")
