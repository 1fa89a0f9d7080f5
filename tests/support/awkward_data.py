"""Generate a small dataset with many edge cases.

All data is synthetic, including the deliberately corrupted files. Timestamps use a small set of
offsets, so that ties and gaps of exactly half an hour, a day or a week are common.
"""

import json
from datetime import date, timedelta
from pathlib import Path
from random import Random

from dripmeter.functions.actions import DELIVERED, FAILED, OPENED
from tests.support.rows import (
    day,
    make_event,
    to_json_array,
    make_listing,
    make_timestamp,
    write_tables,
)

LAST_DAY = 45
# The last two IDs sort differently by code point than by UTF-16 code unit.
EDGE_CASE_IDS = ["", " ", "é", "é", "ｚ", "\U0001f600"]
USERS = [f"u{i}" for i in range(14)] + ["U1", None, *EDGE_CASE_IDS]
CAMPAIGNS = [
    "a",
    "A",
    "b",
    "007",
    "retired",
    "stepless",
    "unlisted",
    None,
    "",
    *EDGE_CASE_IDS[4:],
]
ACTIONS = (
    [DELIVERED] * 9
    + [OPENED] * 8
    + [FAILED] * 4
    + [None, "", "message_opened", "CLICKED"]
)
SECONDS = [0, 0, 1, 59, 60, 1800, 1801, 3601, 9000, 86399]
TIMESTAMP_SUFFIXES = ["", "", ".5", ".0000", ".1234567", "Z", ".25-05:00", " late"]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2025-03-04",
    "2025-03-04 10:00:00",
    " 2025-03-04T10:00:00",
    "2025-3-4T10:00:00.00",
    "2025-02-30T10:00:00",
    "2025-03-04T24:00:00",
    "2025-03-04T10:00:60",
    "0000-01-01T00:00:00",
    "1741082400000",
    "1899-12-31T23:59:59",
    "1969-12-31T23:59:59",
    "1970-01-01T00:00:00",
    "2037-03-04T10:00:00",
]
NAMES = [
    None,
    "",
    " padded ",
    "shared",
    'a "b", \\ c',
    "two\nlines",
    "two\r\nlines",
    "\U0001f600",
]
SCHEDULES = [
    None,
    [],
    ["2025-03-05"],
    [None, "2025-04-01"],
    ["2025-04-01", "2025-03-05"],
    ["2025-3-5", "2025-02-30"],
    ["2025-03-05T00:00:00", "2025-04-01\n"],
    ["2025-03-05", "2025-04-01", "2025-05-01"],
]


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    rng = Random(seed)
    return write_tables(
        folder,
        engagement_events=_generate_event_log(rng),
        campaign_lists=[
            row
            for day_num in range(3, LAST_DAY + 1)
            for row in _generate_campaign_list(rng, day_num)
        ],
        carried_user_state=[_generate_carried_state(rng) for _ in range(70)],
        carried_snapshots=[_generate_carried_snapshot(rng) for _ in range(90)],
        engagement_files=_generate_engagement_files(rng),
        campaign_files=_generate_campaign_files(rng),
        erasure_requests=[
            (user, day(9))
            for user in ("flooded", "u1", "u1", None, *EDGE_CASE_IDS[::2])
        ],
        holdout_assignments=[_generate_holdout_assignment(rng) for _ in range(200)],
    )


def _generate_holdout_assignment(rng: Random) -> tuple:
    arm = rng.choice([False, False, False, True, True, None])
    return (
        rng.choice(USERS),
        rng.choice(CAMPAIGNS),
        arm,
        day(rng.randint(1, LAST_DAY)),
    )


def _generate_event(rng: Random, day_num: int) -> dict:
    user = rng.choice(["flooded", rng.choice(USERS), f"rare{rng.randrange(150)}"])
    action = (
        FAILED
        if user == "u0" or (user == "u1" and day_num > 30)
        else rng.choice(ACTIONS)
    )
    timestamp = make_timestamp(day_num, rng.choice(SECONDS)).isoformat() + rng.choice(
        TIMESTAMP_SUFFIXES
    )
    return make_event(
        action,
        user,
        rng.choice(CAMPAIGNS + CAMPAIGNS[:2] * 4),
        filed=min(
            max(day_num + rng.choice([0] * 12 + [-1, 1, 2, 7, 7, 8, 20]), 1), LAST_DAY
        ),
        eventTimestamp=(
            rng.choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.03 else timestamp
        ),
    )


def _generate_event_log(rng: Random) -> list[dict]:
    events = [_generate_event(rng, rng.randint(-1, LAST_DAY + 1)) for _ in range(3000)]
    for original in rng.choices(events[:200], k=300):
        resend_date = original["file_date"] + timedelta(
            days=rng.choice([0, 0, 1, 6, 16])
        )
        events.append({**original, "file_date": min(resend_date, day(LAST_DAY))})
    return [row for row in events if row["file_date"] not in (day(12), day(20))]


def _generate_campaign_list(rng: Random, day_num: int) -> list[dict]:
    if day_num in (12, 25):
        return []
    listed_ids = [
        cid
        for cid in CAMPAIGNS
        if cid != "unlisted" and (cid != "retired" or day_num < 10)
    ]
    rows = []
    for campaign in rng.sample(listed_ids, len(listed_ids) - 1) + rng.sample(
        listed_ids, 2
    ):
        steps = 2 + day_num // 9 if rng.random() < 0.85 else rng.choice([None, 0, 1])
        row = make_listing(
            campaign,
            0 if campaign == "stepless" else steps,
            day_num,
            rng.choice(NAMES) if rng.random() < 0.3 else "shared",
            (
                rng.choice(SCHEDULES)
                if rng.random() < 0.2
                else ["2025-03-05", "2025-04-14"]
            ),
        )
        corruption_draw = rng.random()
        if corruption_draw < 0.03 or campaign == "stepless":
            row["details"] = None
        elif corruption_draw < 0.15 and row["steps"]:
            row["steps"][0] = rng.choice(
                [None, {"templateId": None}, {"templateId": "other"}]
            )
        rows.append(row)
    return rows


def _generate_carried_state(rng: Random) -> tuple:
    last_date = rng.choice(
        [None, date(1899, 1, 1), date(1900, 1, 1), day(0), day(1), day(60)]
    )
    user = rng.choice([*USERS, *[f"old{i}" for i in range(8)]])
    return (user, rng.choice(CAMPAIGNS), rng.randint(0, 9), last_date)


def _generate_carried_snapshot(rng: Random) -> tuple:
    steps = rng.choice([None, 0, 2, 2, 9])
    name = rng.choice([None, "shared", "shared"])
    day_num = rng.choice([-1, 0, 0, 1, 3, LAST_DAY, 60])
    campaign = rng.choice(
        [cid for cid in CAMPAIGNS if cid not in ("unlisted", "retired")]
    )
    return (campaign, name, steps, day(1), rng.choice([None, day(9)]), day(day_num))


def _generate_engagement_files(rng: Random) -> list[tuple]:
    def make_batch(day_num: int, **json_kwargs) -> str:
        return to_json_array(
            *[_generate_event(rng, day_num - rng.randint(0, 1)) for _ in range(60)],
            **json_kwargs,
        )

    first_batch = make_batch(50, indent=2)
    second_batch = make_batch(52, ensure_ascii=False)
    jsonl = "\n".join(map(json.dumps, json.loads(make_batch(50))[:4]))
    malformed_jsonl = f"\n \r\n{jsonl}\r\n\n{jsonl[:50]}\n[]\n{{}}{{}}\n{{}}"
    schema_drift_json = (
        '[{"user_id": "u2", "campaign": 7, "eventTimestamp": 1741082400000, "action": true},'
        ' {"userId": {"id": [1]}, "extra": [], "q\\"\\\\": "{", "Action": null, "n": -1.5}, {}]'
    )
    files = [
        ("a_engagement_20250419.json", 50, first_batch),
        ("b_engagement_20250419.json", 52, first_batch),
        ("c engagement 20250419 +%20é[1].json", 50, f"\n {make_batch(50)}\r\n"),
        ("late_engagement_20250420.json", 52, make_batch(51)),
        ("again_engagement_20250421.json", 52, first_batch),
        ("campaign_engagement_20250421101010.json", 52, second_batch),
        ("20250421_engagement.json", 52, make_batch(52)),
        ("drift_engagement_20250421.json", 52, schema_drift_json),
        ("none_engagement_20250421.json", 52, "[ ]"),
        ("zero_engagement_20250419.json", 50, ""),
        ("zero_engagement_20250422.json", 52, ""),
        ("blank_engagement_20250419.json", 50, " \r\n\t"),
        ("cut_engagement_20250419.json", 50, first_batch[:900]),
        ("trailing_engagement_20250419.json", 50, second_batch + second_batch),
        ("null_engagement_20250419.json", 50, second_batch[:-1] + ", null]"),
        ("number_engagement_20250419.json", 50, second_batch[:-1] + ", 3]"),
        ("quotes_engagement_20250419.json", 50, "[{'userId': 'u2'}]"),
        ("error_engagement_20250419.json", 50, '{\n "status": 503\n}'),
        ("lines_engagement_20250419.json", 50, malformed_jsonl),
        ("a_engagement_20250419.json.tmp", 50, make_batch(50)),
        ("A_ENGAGEMENT_20250419.json", 50, make_batch(50)),
        ("engagement_20250230.json", 50, make_batch(50)),
        ("engagement.json", 50, make_batch(50)),
        ("_engagement_20250419.json", 50, make_batch(50)),
        (".engagement_20250419.json", 52, make_batch(50)),
        ("engagement_20250421T16:20:30.json", 52, make_batch(52)),
        ("junk_engagement_20250419.json", 50, second_batch + ",null]} junk"),
    ]
    return [
        (name, make_timestamp(day_num, 86399), body) for name, day_num, body in files
    ]


def _generate_campaign_files(rng: Random) -> list[tuple]:
    edge_case_listings = [
        make_listing(f"n{i}", 1, 50, name) for i, name in enumerate(NAMES)
    ]
    schema_drift_json = (
        '[{"id": "odd", "details": "text", "steps": {"n": 2}, "more": 1}, {"id": 417}]'
    )
    files = [
        (
            "a_campaign_20250419.json",
            50,
            to_json_array(*_generate_campaign_list(rng, 50), indent=4),
        ),
        ("b_campaign_20250419.json", 50, to_json_array(*edge_case_listings)),
        (
            "cut_campaign_20250420.json",
            51,
            to_json_array(*_generate_campaign_list(rng, 51))[:400],
        ),
        (
            "a_campaign_20250421.json",
            52,
            to_json_array(*_generate_campaign_list(rng, 54)),
        ),
        ("odd_campaign_20250421.json", 52, schema_drift_json),
    ]
    return [(name, make_timestamp(day_num), body) for name, day_num, body in files]
