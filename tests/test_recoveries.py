"""Failed payments and their recoveries, delivered in several runs, against a plain search over all events."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

from ledgerlake.session import new_run_dir
from ledgerlake.streaming.events import read_event_stream
from ledgerlake.streaming.recoveries import read_recoveries, update_recoveries

START, DAY = dt.datetime(2024, 1, 1), dt.timedelta(hours=24)


def plain_search(events: list[dict]) -> list[tuple]:
    first = {}
    for event in events:
        first.setdefault(event["event_id"], event)
    usable = []
    for event in first.values():
        try:
            usable.append((dt.datetime.fromisoformat(event["event_ts"]), event))
        except (TypeError, ValueError):
            continue
    found = []
    for at, event in usable:
        if event["status"].upper() != "FAILED" or event["customer_id"] is None:
            continue
        later = [
            (when, other["event_id"], other["channel"]) for when, other in usable
            if other["status"].upper() == "COMPLETED" and other["customer_id"] == event["customer_id"] and at < when <= at + DAY
        ]
        when, other, channel = min(later, default=(None, None, None))
        found.append((event["event_id"], event["customer_id"], at, event["channel"], other, when, channel))
    return sorted(found)


def test_recoveries_follow_the_feed_over_restarts(spark):
    """The events are made up: some are delivered days late, twice, or without a customer or time."""
    source, root, pick, events = new_run_dir(spark, "src"), new_run_dir(spark, "recoveries"), random.Random(8), []
    for batch in range(1, 5):
        some = []
        for i in range(60):
            at = START + dt.timedelta(hours=12 * batch + pick.choice([0, 0, 0, -60]) + pick.randrange(12))
            some.append({
                "event_id": f"E{batch}-{i}", "customer_id": pick.choice(["C1", "C2", "C3", "C4", "C5", "C6", "C7", None]),
                "status": pick.choice(["Failed", "Failed", "COMPLETED", "Pending"]), "channel": pick.choice(["ATM", "API"]),
                "event_ts": pick.choice([at.isoformat()] * 9 + ["not a time"]), "batch_num": batch,
            })
        some += [{**event, "batch_num": batch, "status": "Completed"} for event in events[::7]]
        events += some
        path = os.path.join(source, f"events_{batch:04d}.json")
        with open(path, "w", encoding="utf-8") as file:
            file.write("\n".join(map(json.dumps, some)) + "\n")
        os.utime(path, (1_000 * batch, 1_000 * batch))
        for _ in range(1 + batch % 2):
            update_recoveries(read_event_stream(spark, source), root)
        expected = plain_search(events)
        assert sorted(tuple(r) for r in read_recoveries(spark, root).collect()) == expected
    assert 10 < sum(row[4] is not None for row in expected) < len(expected)


def test_events_of_many_days_are_stored_in_few_files(spark):
    """The events are made up: one failed payment on each of 90 days."""
    source, root = new_run_dir(spark, "src"), new_run_dir(spark, "recoveries")
    days = [{
        "event_id": f"E{i}", "customer_id": f"C{i}", "status": "Failed", "channel": "ATM",
        "event_ts": (START + dt.timedelta(days=i)).isoformat(), "batch_num": 1,
    } for i in range(90)]
    with open(os.path.join(source, "events_0001.json"), "w", encoding="utf-8") as file:
        file.write("\n".join(map(json.dumps, days)) + "\n")
    update_recoveries(read_event_stream(spark, source), root)
    assert read_recoveries(spark, root).count() == 90
    for table in ("payments", "recoveries"):
        written = [name for _, _, names in os.walk(f"{root}/{table}") for name in names if name.startswith("part-")]
        assert len(written) == 3, table
