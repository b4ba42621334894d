"""Site visits against a plain version, on small clicks made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from flowtally.operators.visits import HOUR_MS, peak_visitors, site_visits, stays

COLUMNS = ("user_id STRING, channel_id STRING, source STRING, hits BIGINT, msg_partition INT, msg_offset BIGINT, "
           "entry_time BIGINT, leave_time BIGINT, event_time TIMESTAMP")
FIRST_HOUR = 480_000


def made_up_clicks() -> list[tuple]:
    chance, rows = random.Random(3), []
    for offset in range(400):
        start = FIRST_HOUR * HOUR_MS + chance.randrange(8 * HOUR_MS) // 400_000 * 400_000
        end = start + chance.choice([0, 1, 399_999, 400_000, 3 * HOUR_MS, -5])
        at = dt.datetime.fromtimestamp(start / 1000, dt.timezone.utc)
        rows.append((chance.choice(["crawler", "crawler", *"abcdefgh"]), chance.choice("xyz"), chance.choice(["ad", None]),
                     chance.randrange(1, 4), offset % 3, offset, chance.choice([start] * 9 + [None]), end, at))
    return rows


def spans(rows: list[tuple]) -> list[tuple]:
    found = []
    for user, channel, source, hits, part, offset, entry, leave, at in rows:
        if entry is None or leave < entry:
            entry = leave = int(at.timestamp() * 1000)
        found.append((entry, part, offset, leave, user, channel, source, hits))
    return sorted(found)


def test_overlapping_stays_join_across_hours(spark):
    rows, expected = made_up_clicks(), set()
    for user in {row[0] for row in rows}:
        groups = []
        for stay in (s for s in spans(rows) if s[4] == user):
            if not groups or stay[0] > max(s[3] for s in groups[-1]):
                groups.append([])
            groups[-1].append(stay)
        for group in groups:
            last = min(group, key=lambda s: (-s[3], s[1], s[2]))
            expected.add((user, group[0][0], last[3], sum(s[7] for s in group), len({s[5] for s in group}),
                          group[0][5], last[5], group[0][6]))
    visits = site_visits(stays(spark.createDataFrame(rows, COLUMNS))).collect()
    assert set(map(tuple, visits)) == expected and len(visits) == len(expected)


def test_peaks_count_everyone_present_in_a_millisecond(spark):
    rows = made_up_clicks()
    present = spans(rows)
    hours = {hour for s in present for hour in range(s[0] // HOUR_MS, s[3] // HOUR_MS + 1)}
    expected = {}
    for hour in hours:
        first = hour * HOUR_MS
        moments = {first, *(s[0] for s in present if s[0] // HOUR_MS == hour)}
        there = {ms: len({s[4] for s in present if s[0] <= ms <= s[3]}) for ms in moments}
        peak = max(there.values())
        expected[dt.datetime.fromtimestamp(first / 1000, dt.timezone.utc).strftime("%Y%m%d%H")] = (
            peak, min(ms for ms, n in there.items() if n == peak),
            len({s[4] for s in present if s[0] < first + HOUR_MS and s[3] >= first}))
    found = peak_visitors(site_visits(stays(spark.createDataFrame(rows, COLUMNS)))).collect()
    assert {row.hour: tuple(row[1:]) for row in found} == expected
    assert site_visits(stays(spark.createDataFrame([], COLUMNS))).count() == 0
