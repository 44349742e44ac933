"""Edge-case rows appended to the sample tables to test every query against unusual input.

All data is synthetic, including the deliberately malformed JSON.
"""

import json
from datetime import timedelta

from tests.samples import (
    APRIL,
    EDGE_CASE_TEXTS,
    MAY,
    START,
    batch,
    campaign,
    image,
    offer,
    plain,
    progress,
    raw_batch,
    record,
    source,
    task,
)

INT32_MAX = 2**31 - 1

CAMPAIGNS = [
    campaign(
        "odd",
        [
            offer("t1"),
            offer("t1", 99, "2025-02-30T00:00:00Z"),
            None,
            offer(None),
            offer("t2", None, None),
        ],
    ),
    campaign("odd ", [offer("t1", INT32_MAX), offer("T1", -5, "")], title=None),
    campaign("odd-null", None),
    campaign("odd-empty", []),
]

DATED_ITEMS = [
    progress(
        "odd-texts",
        "odd",
        [task("t2", "FAILED", reason=text) for text in EDGE_CASE_TEXTS],
        MAY,
    ),
    progress(
        "odd-big",
        "odd ",
        [task(reward=INT32_MAX), task(reward=INT32_MAX), task("T1", reward=-7)],
        APRIL,
        total=INT32_MAX,
    ),
    progress(
        "odd-big",
        "odd",
        [None, task(None), task("t1", None, None, None, None)],
        MAY,
        None,
        None,
    ),
    progress("odd-big", "odd-null", [task()], "2025-02-30T00:00:00Z"),
    progress("odd-big", "nowhere", [task()], "2025-04-31"),
    progress("odd-null", "odd", None, state="CLAIMED"),
    progress("odd-empty", "odd", []),
    progress("odd-folder", "odd", created_at="2025-04/x=1 %3A #?*[a]"),
    progress("odd-blank", "odd", created_at=""),
    progress("", "odd", [task(validated_at="2025-03-02T24:00:00Z")]),
]
ITEMS = [*DATED_ITEMS, progress("odd-undated", "odd", created_at=None)]

_BASE_ITEM = progress("odd-feed", "odd", [task("t1", "PENDING", 0, ""), task("t2")])
_COMPLETED_ITEM = progress(
    "odd-feed",
    "odd",
    [task("t2"), task("t1", "FAILED"), task("t1")],
    APRIL,
    "COMPLETED",
    20,
)
_IMAGE_JSON = json.dumps(image(_BASE_ITEM))

_WELL_FORMED_RECORDS = [
    record(1, _BASE_ITEM, "INSERT"),
    record(3, _COMPLETED_ITEM, at=timedelta(days=7)),
    record(2, _BASE_ITEM, at=timedelta(minutes=30), arrival_no=4),
    record(5, _BASE_ITEM, "REMOVE", timedelta(days=14, seconds=1)),
    record(1, _BASE_ITEM, "INSERT", arrival_no=6),
    record(7, _BASE_ITEM, "REMOVE", user_id=None),
    record(
        8,
        progress("odd-feed", "odd ", [], APRIL),
        "INSERT",
        timedelta(minutes=60, seconds=1),
    ),
    record(
        9,
        progress(
            "odd-texts",
            "odd",
            [task("t2", reason=text) for text in EDGE_CASE_TEXTS],
            "",
        ),
        user_id=None,
    ),
    record(
        10,
        campaign("odd", [offer("t2", 5), offer("t2", 6), offer("t1")]),
        at=timedelta(days=7),
    ),
    record(11, campaign("odd "), "REMOVE", timedelta(days=40)),
    record(12, _BASE_ITEM, "insert"),
    record(13, _BASE_ITEM, source_arn=source("user_campaign")),
    record(14, _BASE_ITEM, source_arn="arn:test:kv"),
    record(15, _BASE_ITEM, new_image=None),
    record(16, progress(tasks=[task(reward="12")])),
    record(17, progress(total=INT32_MAX + 1)),
    record(18, progress(tasks=[None])),
]
_MALFORMED_IMAGES = [
    "",
    "null",
    "[]",
    "{}",
    _IMAGE_JSON[:-1],
    _IMAGE_JSON + "x",
    _IMAGE_JSON + "," + _IMAGE_JSON,
    _IMAGE_JSON.replace('"', "'"),
]
RECORDS = _WELL_FORMED_RECORDS + [
    record(20 + n, _BASE_ITEM, new_image=text)
    for n, text in enumerate(_MALFORMED_IMAGES)
]

_MALFORMED_PAYLOADS = [
    None,
    "",
    "[]",
    "{}",
    '{"Records": null}',
    '{"Records": 5}',
    '{"Records": [',
    '{"records": []}',
]
BATCHES = [
    batch(1, *_WELL_FORMED_RECORDS),
    batch(2, *_WELL_FORMED_RECORDS[:2]),
    batch(3),
    raw_batch(
        4,
        batch(0, _WELL_FORMED_RECORDS[0])["payload"].replace(
            "[{", "[7, null, {}, {", 1
        ),
    ),
    *[raw_batch(10 + n, text) for n, text in enumerate(_MALFORMED_PAYLOADS)],
]

_BODIES = [
    *[json.dumps(plain(item), indent=1) for item in ITEMS],
    json.dumps(
        plain(
            progress(
                "odd-typed",
                "odd",
                [task(reward="5"), task(reward=1.5), task(reason=7)],
                total=2**40,
            )
        )
    ),
    json.dumps(
        plain(_BASE_ITEM)
        | {"extra": {"deep": [[1, 2.5]], "none": None}, "mixed": {"a": 1}}
    ),
    json.dumps(plain(_BASE_ITEM) | {"mixed": [1]}),
    "",
    "[]",
    json.dumps(plain(_BASE_ITEM)) + " trailing",
]
OBJECTS = [
    {
        "object_key": f"raw_data/{folder}/odd-{n}.json",
        "modified_at": START,
        "body": body,
    }
    for folder, bodies in (
        ("user_campaign", _BODIES),
        ("campaign_info", [json.dumps(plain(item)) for item in CAMPAIGNS]),
        ("user_campaign_old", _BODIES[:1]),
    )
    for n, body in enumerate(bodies)
]


def _make_put_records(rows):
    numbered_rows = [{"put_no": n} | row for n, row in enumerate(rows)]
    return numbered_rows + numbered_rows[-2:]


EDGE_CASE_ROWS = {
    "user_campaign": DATED_ITEMS,
    "progress_items": ITEMS,
    "progress_backup": [
        progress("odd-null", "odd", []),
        progress("odd-gone", "odd"),
        *ITEMS[:3],
    ],
    "campaign_info": CAMPAIGNS,
    "change_records": RECORDS,
    "change_batches": BATCHES,
    "raw_objects": OBJECTS,
    "progress_puts": _make_put_records(
        [
            *ITEMS,
            _BASE_ITEM,
            _BASE_ITEM,
            _COMPLETED_ITEM,
            progress(" ", "odd"),
            progress(None, ""),
            progress("u", ""),
        ]
    ),
    "campaign_puts": _make_put_records(
        [*CAMPAIGNS, campaign("odd"), campaign(None), campaign("")]
    ),
}
