"""Small raw tables with a high concentration of edge cases that are rare in real feeds.

All names, texts and corrupted records are synthetic. The data is skewed: one business, one user and one
location each account for about a third of the corresponding rows.
"""

import datetime as dt
import json
import math
import random

from starmill.schemas import DICTIONARY_ATTRIBUTES, PLAIN_ATTRIBUTES, WEEKDAYS
from tests.support import make_line_records

# U+FF5E and U+1F600 sort differently by code point and by UTF-16 code unit.
BUSINESS_IDS = [
    "",
    "B",
    "b",
    "b ",
    "é",
    "～",
    "\U0001f600",
    "it's",
    "shared",
    *(f"b{n}" for n in range(70)),
]
USER_IDS = ["", "U", "u", "u ", "shared", *(f"u{n}" for n in range(25))]

CATEGORIES = [
    *[
        "Food",
        "Fast Food, Bars",
        "Food, Bars, Bars",
        "Food, ",
        "Café, Food, , Café",
        "Bars, Fast Food, Food",
    ]
    * 3,
    *[
        None,
        "",
        "Food Trucks",
        "Food,Bars",
        " Food",
        "FAST FOOD , Bars",
        "food\n",
        "Faſt Food",
        "Bars, Bars",
    ],
]
COORDINATES = [
    *[(45.0, -73.0)] * 9,
    *[
        (45.0002, -73.0),
        (45.0004, -73.0),
        (45.003, -73.001),
        (1.23455, -1.23455),
        (0.0, 0.0),
        (-0.0, 5.0),
        (0.0, 5.0),
    ],
    *[
        (10.0, 179.9999),
        (10.0, -179.9999),
        (10.0, 180.0),
        (90.0, 0.0),
        (89.9999, 120.0),
        (-90.0, -180.0),
    ],
    *[
        (math.nan, 5.0),
        (math.inf, 1e15),
        (None, 5.0),
        (91.0, None),
        (0.00005, 999999999999999.9),
    ],
]
STARS = [None, 0.5, 1.0, 3.5, 4.0, 4.5, 5.0, 45.0, 3.33333, -0.0]
ATTRIBUTE_VALUES = [
    None,
    None,
    "None",
    "True",
    "False",
    "u'free'",
    "'free'",
    "'None'",
    "''",
    "'",
    "u",
    " 'no'",
    "1",
    "2",
    "5",
]
DICTIONARY_ATTRIBUTE_VALUES = [
    None,
    "None",
    "",
    "{}",
    "{'lot': True, 'valet': None, 'casual': False, 'lunch': True}",
    "{u'garage': False, u'Lot': True, u'dinner': true}",
    '{"street": true, "lot": "true", "valet": 1, "divey": null, "lunch": false}',
    "{'lot': True, 'lot': False, 'trendy': True, 'trendy': None}",
    "{ 'lot' : TRUE ,'valet':True }",
    "{'lot': True, 'valet': Tr",
]
HOURS = [
    *["0:0-0:0", "7:30-22:0", "07:30-22:00", "18:0-2:0", "23:59-23:59"],
    *[None, "24:0-1:0", "9:60-10:0", "9:0-17:0\n", ""],
]
TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "Good.",
    "good. ",
    "a\r\nb\\n",
    'say "hi", ok',
    "\U0001f600" * 21,
    "x" * 20,
    "é" * 2001,
]
DATES = [
    None,
    dt.date(1999, 12, 31),
    *(dt.date(2023, 3, 1) + dt.timedelta(n) for n in (0, 1, 11, 42, 364, 365, 366)),
]
CHECKIN_TIMESTAMPS = [
    *[
        "2023-03-12 02:30:00",
        "2023-11-05 01:30:00",
        "2024-02-29 23:59:59",
        "2020-12-31 23:00:00",
    ],
    *[
        "2023-01-30 07:30:00",
        "2023-03-06 01:59:59",
        "2023-03-06 02:00:00",
        "2023-03-31 22:00:00",
    ],
    *["2023-04-01 00:00:00", "2023-03-01 12:00:00"],
    *[
        "",
        "soon",
        "2023-02-29 10:00:00",
        "2023-03-01",
        "2023-03-01T10:00:00",
        "2023-03-01 24:00:00",
        "2023-3-1 1:2:3",
    ],
    *["2023-03-01 23:59:60", " 2023-03-01 10:00:00", "2023-03-01 10:00:00\n"],
    "2023-03-01 10:00:00,2023-03-01 10:00:00",
]
EVENT_TIMESTAMPS = [
    dt.datetime(2025, 3, 9, 2, 30) + dt.timedelta(hours=hours)
    for hours in (-900, -1, 0, 1e-6, 0.25, 1, 30)
]

EXTRA_KEYS = [
    *[{}] * 2,
    {"tags": [1, {"a": 2}], "Name": True, "huge": -(10**40), "1": 1e40},
    {"attributes": "None", "empty": {}},
    {"geo": {"x": {"y": 1e-7}}},
]
MALFORMED_JSON_LINES = [
    *[
        "",
        "  \t",
        "null",
        "417",
        '"text"',
        "[]",
        '[{"business_id": "b1"}]',
        "{}",
        "export failed",
    ],
    *[
        '{"business_id": "b1"',
        '{"business_id": "b1"} x',
        '{"business_id": "b1"}{"business_id": "b2"}',
    ],
    *[
        '{"business_id": "b1"},{"business_id": "b2"}',
        '{"business_id": "b1"}]}',
        "{'business_id': 'b1'}",
    ],
    *[
        '{"business_id": ""}',
        '{"business_id": null}',
        '{"business_id": 7}',
        '{"Business_id": "b1"}',
    ],
]
TIP_RECORDS = [
    "business_id,compliment_count,date,text,user_id",
    "",
    "   ",
    ",,,,",
    '"","","","",""',
    'NULL,"NULL",NULL,"NULL",NULL',
    "b1,1,2023-03-01,Good.,u1",
    'b1,1,2023-03-01 10:00:00,"Good.",u1',
    '#b,-2147483648,2023-03-01,"two\nlines, ""quoted""\r\n\\", u1 ',
    'b2,0,2023-03-01,"\nbusiness_id,compliment_count,date,text,user_id\n",u2',
    "b2,2147483648,2023-03-01,too large,u2",
    "b2, 1,2023-02-30,both unreadable,u2",
    "b2,1,2023-03-01 24:00:00,no such hour,u2",
    "b2,1,2023-3-1,short date,u2",
    "b2,1.5",
    "b2,1,2023-03-01,one, too many,u2",
    "b2,1,2023-03-01,empty extra,u2,",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    pick = rng.choice

    def pick_skewed_key(ids: list[str], *orphan_ids: str | None) -> str | None:
        return ids[-1] if rng.random() < 1 / 3 else pick([*ids, *orphan_ids])

    def make_business(business_id: str) -> dict:
        latitude, longitude = pick(COORDINATES)
        attributes = {field: pick(ATTRIBUTE_VALUES) for field in PLAIN_ATTRIBUTES}
        attributes |= {
            field: pick(DICTIONARY_ATTRIBUTE_VALUES) for field in DICTIONARY_ATTRIBUTES
        }
        return {
            "business_id": business_id,
            "name": pick([None, "Ann's", "Zoë \U0001f600"]),
            "address": pick([None, "", *["1 Main St"] * 9]),
            "city": pick([None, "elm", "Elm ", *["Elm"] * 9]),
            "state": pick([None, "", *["ZZ"] * 9]),
            "postal_code": pick([None, "0042", *["42"] * 9]),
            "latitude": latitude,
            "longitude": longitude,
            "stars": (
                pick(STARS)
                if latitude == 45.0
                else pick([*STARS, math.nan, math.inf, -math.inf])
            ),
            "review_count": pick([None, -1, 0, 3, 2**63 - 1]),
            "attributes": pick([None, attributes, attributes, attributes]),
            "categories": pick(CATEGORIES),
            "hours": pick([None, *[{day: pick(HOURS) for day in WEEKDAYS}] * 3]),
        }

    def make_user(user_id: str) -> dict:
        stats = {
            "average_stars": pick([*STARS, math.nan]),
            "review_count": pick([None, 20]),
        }
        return {"user_id": user_id, "name": "Kim", **stats}

    def make_post_fields() -> dict:
        ids = {
            "business_id": pick_skewed_key(BUSINESS_IDS, None, "nowhere"),
            "user_id": pick_skewed_key(USER_IDS, None, "nobody"),
        }
        return {**ids, "date": pick(DATES), "text": pick(TEXTS)}

    def make_review(review_id: str) -> dict:
        return {
            "review_id": review_id,
            "stars": pick([None, 0, 1, 3, 4, 5]),
            "cool": pick([None, -1, 2]),
            **make_post_fields(),
        }

    def make_checkin() -> dict:
        timestamps = ", ".join(rng.choices(CHECKIN_TIMESTAMPS, k=rng.randrange(12)))
        return {
            "business_id": pick_skewed_key(BUSINESS_IDS, "nowhere"),
            "date": pick([None, *[timestamps] * 9]),
        }

    def make_change_log(
        id_column: str, ids: list[str], make_record, n_changes: int
    ) -> list[dict]:
        versions = {
            record_id: [make_record(record_id) for _ in range(2)] for record_id in ids
        }
        changes = []
        for change_id in range(n_changes):
            record_id, op, changed_at = (
                pick_skewed_key(ids),
                pick(["insert", "update", "update", "upsert", "delete"]),
                pick(EVENT_TIMESTAMPS),
            )
            delay = dt.timedelta(hours=pick([0, 24, 24.0001, 400]))
            values = (
                {id_column: record_id}
                if op == "delete" and change_id % 2
                else pick(versions[record_id])
            )
            change = {
                "change_id": change_id,
                "op": op,
                "changed_at": changed_at,
                "received_at": changed_at + delay,
                **values,
            }
            changes += [change] * pick([1, 2])
        return changes

    def make_json_line(record: dict) -> str:
        schema_drift = pick(
            [
                {},
                {},
                {"postal_code": 42},
                {"stars": "4.5"},
                {"stars": 4},
                {"review_count": 2.5},
                {"date": 7},
            ]
        )
        extra = pick(EXTRA_KEYS)
        fields = {
            k: v
            for k, v in (record | schema_drift | extra).items()
            if not isinstance(v, float) or math.isfinite(v)
        }
        return json.dumps(
            dict(rng.sample(sorted(fields.items()), len(fields))),
            ensure_ascii=pick([True, False]),
        )

    businesses = [make_business(business_id) for business_id in BUSINESS_IDS]
    businesses[-1] |= {
        "categories": "Food",
        "latitude": 45.0,
        "longitude": -73.0,
        "state": "ZZ",
        "city": "Elm",
    }
    businesses[-1] |= {"postal_code": "42", "address": "1 Main St", "stars": 4.0}
    review_ids = ["", "R", "r", "r ", "it's", *(f"r{n}" for n in range(900))]
    reviews = [make_review(review_id) for review_id in review_ids]
    reviews[7]["text"] = "long \U0001f600 " * 6000
    business_lines = [
        make_json_line(pick([record, make_business(record["business_id"])]))
        for record in rng.choices(businesses, k=60)
    ]
    return {
        "businesses": businesses,
        "site_users": [make_user(user_id) for user_id in [*USER_IDS, "silent"]],
        "reviews": reviews,
        "tips": [
            {
                "business_id": "b1",
                "compliment_count": 1,
                "date": dt.date(2023, 3, 1),
                "text": "Good.",
                "user_id": "u1",
            },
            *[{}] * 2,
            *[
                {"compliment_count": pick([None, 0, 1]), **make_post_fields()}
                for _ in range(150)
            ]
            * 2,
        ],
        "checkins": [make_checkin() for _ in range(100)] * 2,
        "business_lines": make_line_records(
            [
                *business_lines,
                *business_lines[:9],
                make_json_line(make_business("new")) + " \r",
                *MALFORMED_JSON_LINES,
            ]
        ),
        "checkin_lines": make_line_records(
            [
                *[make_json_line(make_checkin()) for _ in range(60)] * 2,
                *MALFORMED_JSON_LINES,
            ]
        ),
        "tip_lines": make_line_records(TIP_RECORDS * 2),
        "business_changes": make_change_log(
            "business_id", ["new", "nowhere", *BUSINESS_IDS[30:]], make_business, 200
        ),
        "review_changes": make_change_log(
            "review_id", ["new", "newer", *review_ids[800:]], make_review, 300
        ),
        "erasure_requests": [
            {
                "request_id": request_id,
                "user_id": user_id,
                "requested_at": pick(EVENT_TIMESTAMPS),
            }
            for request_id, user_id in enumerate(
                [None, "", "u", "u", "U3", "u4 ", "u24", "nobody", "silent", "stranger"]
            )
        ],
    }
