"""Small input tables for tests. All data is synthetic, including the malformed lines and API responses."""

import random
from datetime import date, datetime, timedelta, timezone

from liftgauge.functions.clickstream import DAY_MS, KEYWORDS, MINUTE_MS

HALF_HOUR_MS = 30 * MINUTE_MS


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def to_epoch_ms(text: str) -> int:
    return round(parse_utc(text).timestamp() * 1000)


def build_worked_example_tables() -> dict[str, list[tuple]]:
    """Build tables for four users over five days, small enough to verify every readout by hand.

    Users 6 and 9 are in control, 1 and 2 in treatment. The 13th is a Thursday, and Monday the 17th is a holiday.
    """
    actions = [
        ("13 10:00:00", 6, "view", 100, None),
        ("13 10:00:00", 6, "view", 100, None),
        ("14 10:00:00", 6, "view", 100, None),
        ("14 10:05:00", 6, "addtocart", 100, None),
        ("14 10:10:00", 6, "transaction", 100, 1),
        ("15 10:00:00", 6, "view", 100, None),
        ("15 10:30:00", 6, "view", 101, None),
        ("13 10:00:00", 9, "view", 100, None),
        ("14 10:00:00", 9, "addtocart", 100, None),
        ("17 10:00:00", 9, "view", 101, None),
        ("17 10:05:00", 9, "transaction", 101, 2),
        ("13 10:00:00", 1, "view", 100, None),
        ("15 10:00:00", 1, "view", 100, None),
        ("15 10:01:00", 1, "addtocart", 100, None),
        ("15 10:02:00", 1, "transaction", 100, 3),
        ("15 10:03:00", 1, "transaction", 101, 3),
        ("13 10:00:00", 2, "view", 100, None),
        ("14 10:00:00", 2, "addtocart", 101, None),
        ("14 10:01:00", 2, "transaction", 101, 4),
        ("14 10:31:00.001", 2, "view", 100, None),
    ]
    provinces = [f"Province {letter}" for letter in "ABCDEFGHIJKL"]
    return {
        "shop_actions": [
            (to_epoch_ms(f"2015-08-{time}"), *rest, date(2015, 8, 24))
            for time, *rest in actions
        ],
        "province_income": [(province, 0.6, 0.1) for province in provinces],
        "holiday_calendar": [("2015-08-17", "Fest", "Festival", "XQ", True, 2015)],
        "search_trends": [
            (name, keyword, 40, parse_utc("2015-08-01"))
            for name in provinces
            for keyword in KEYWORDS
        ],
    }


def generate_edge_case_actions(seed: int = 7) -> list[tuple]:
    """Generate ten weeks of actions that cover the jobs' boundary conditions.

    Gaps between events include 0 and values within a millisecond of the session timeout and of one week. Some
    sessions start just before midnight. One bot accounts for about a third of the rows. Rows may be duplicated,
    redelivered, weeks late, or timestamped after their delivery date.
    """
    rng = random.Random(seed)
    gaps = [
        0,
        0,
        1,
        999,
        59_999,
        MINUTE_MS,
        5 * MINUTE_MS,
        777_777,
        HALF_HOUR_MS - 1,
        HALF_HOUR_MS,
        HALF_HOUR_MS + 1,
    ]
    event_types = (
        ["view"] * 8 + ["addtocart"] * 5 + ["View", "", " addtocart", "aperçu"]
    )
    first_monday = date(2024, 1, 1)
    last_monday = date(2024, 3, 11)

    events = []
    for user in [*range(-6, 40), 52, 79, 116, 117, 124, 2**62]:
        is_bot = user == 2**62
        purchase_types = (
            [] if user in (52, 79, 116) or user % 7 == 0 else ["transaction"] * 3
        )
        for _ in range(6 if is_bot else rng.randint(1, 5)):
            day = rng.choice(
                [5, 12, 55] if user in (52, 79) else [*range(68), *range(58, 68)]
            )
            ts = (
                to_epoch_ms("2024-01-01")
                + day * DAY_MS
                + rng.choice([0, 12_345_678, DAY_MS - HALF_HOUR_MS, DAY_MS - 1])
            )
            for _ in range(75 if is_bot else rng.randint(1, 10)):
                event_type = rng.choice(event_types + purchase_types)
                item = rng.choice([9, 9, 10, 10, 100, -3, rng.randint(11, 60)])
                has_transaction_id = rng.random() < (
                    0.9 if event_type == "transaction" else 0.02
                )
                events.append(
                    (
                        ts,
                        user,
                        event_type,
                        item,
                        rng.randint(1, 999) if has_transaction_id else None,
                    )
                )
                if event_type == "transaction" and rng.random() < 0.2:
                    events.append((ts, user, event_type, item, rng.randint(1000, 1999)))
                if (
                    event_type == "addtocart"
                    and purchase_types
                    and day < 55
                    and rng.random() < 0.1
                ):
                    events.append(
                        (
                            ts + 7 * DAY_MS + rng.randint(0, 1),
                            user,
                            "transaction",
                            item,
                            2000,
                        )
                    )
                ts += rng.choice(gaps[:-1] if is_bot else gaps)

    actions = []
    for event in events:
        week = (event[0] - to_epoch_ms("2024-01-01")) // (7 * DAY_MS) + 1
        for _ in range(rng.choice([1] * 8 + [2, 3])):
            delay = rng.choice([0] * 14 + [1, 2, 3, 9, 9, -5])
            actions.append(
                (
                    *event,
                    max(
                        first_monday,
                        min(last_monday, first_monday + timedelta(weeks=week + delay)),
                    ),
                )
            )
    rng.shuffle(actions)
    return actions


def build_edge_case_lines() -> list[tuple]:
    files = {
        "usual.csv": [
            "timestamp,visitorid,event,itemid,transactionid",
            "1700000000000,1,view,5,",
            "1700000000000,1,view,5,",
            "1700000000001.0,-2,transaction,005,77.0",
            "9223372036854775807,3,view,-9223372036854775808,",
            "-9223372036854775808,3, ,5,",
            "9223372036854775808,1,view,5,",
            "2023-11-14T22:13:20,1,view,5,",
            "1700000000000,+1,view,5,",
            "1700000000000, 1,view,5,",
            "1700000000000,١,view,5,",
            "1700000000000,1,,5,",
            "1700000000000,1,view,5.00,",
            "1700000000000,1,view,5,1e3",
            "1700000000000,1,view,5",
            "1700000000000,1,view,5,,",
            "timestamp,visitorid,event,itemid,transactionid",
            "",
            None,
        ],
        "reordered é%.csv": [
            "itemid,event,note,event,visitorid,timestamp",
            "5,view,x,other,1,1700000000000",
        ],
        "misspelt.csv": [
            "timestamp,VisitorID,event,itemid",
            "1700000000000,1,view,5",
            "",
        ],
        "undecodable.csv": [None, "1700000000000,1,view,5,"],
        "header_only.csv": ["timestamp,visitorid,event,itemid"],
    }
    lines = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    return [
        *lines,
        ("headless.csv", 2, "timestamp,visitorid,event,itemid"),
        ("headless.csv", 3, "1,1,view,5"),
    ]


def build_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Build every input table with nulls, duplicates, cycles, misspellings and malformed JSON."""
    fetched_at = parse_utc("2024-01-08 02:00:00")
    holiday = '{"date": "2024-01-17", "localName": "F\\u00eate", "name": "Feast", "countryCode": "XQ", "global": true}'
    holiday_bodies = [
        f'[{holiday}, {holiday}, {{"date": "2024-03-05", "extra": [1]}}, {{}}]',
        " [ ] ",
        holiday,
        f"[{holiday}",
        f"[{holiday}] and more",
        f"[{holiday}, null]",
        f"[{holiday}, 3]",
        "[{'date': '2024-01-17'}]",
        "<html>Back soon</html>",
        None,
    ]
    country_bodies = [
        '[{"name": {"common": "A", "official": "The \\"A\\""}, "capital": ["B", "C"], "region": "R", "subregion": "S",'
        ' "population": 5000000000, "area": 12, "languages": {"z": "Zed", "a": "Ay"}, "latlng": [-1.25, 7]}, 4]',
        '[{"name": null, "capital": [], "languages": {}, "latlng": [3.5], "area": 0.1}, {"region": "other"}]',
        '\n [\n {"region": "", "capital": [null]}]',
        '["{}"]',
        "[null, {}]",
        "[]",
        '{"region": "R"}',
        '[{"region": "R"}, {"cut',
        None,
    ]
    return {
        "shop_actions": generate_edge_case_actions(seed),
        "action_lines": build_edge_case_lines(),
        "category_tree": [
            *[
                (1, None),
                (2, 1),
                (2, 1),
                (3, 1),
                (4, 2),
                (4, 3),
                (5, 4),
                (5, 1),
                (-7, 5),
                (8, 999),
                (None, 1),
            ],
            *[(10, 11), (11, 12), (12, 10), (13, 13), (14, 12)],
        ],
        "province_income": [
            ("alder", 0.75, 0.2),
            ("Brisk", None, 0.5),
            ("Öre", float("nan"), float("nan")),
            ("Zed", 0.4, 0.1),
            ("Untracked", 0.9, None),
        ],
        "holiday_calendar": [
            *[
                (f"2024-02-{day}", "Fest", name, "XQ", True, 2024)
                for day in range(26, 31)
                for name in ("b", "B", None)
            ],
            ("2024-01-09", None, None, None, None, 2024),
            *[
                (text, "Odd", "Odd", "XQ", False, 2026)
                for text in ("2024-3-4", " 2024-03-06", "2024-03-07T00", None)
            ],
            *[
                (f"{year}-01-01", "New", "New Year", "XQ", True, year)
                for year in range(2025, 2036)
            ],
        ],
        "search_trends": [
            *[
                (name, keyword, 50, fetched_at)
                for name in ("alder", "Öre", "untracked")
                for keyword in KEYWORDS
            ],
            *[
                ("Brisk", keyword, score, fetched_at)
                for keyword in KEYWORDS[:3]
                for score in (10, 49, None)
            ],
            *[("Zed", "gadget", None, fetched_at), ("Zed", "fashion", 100, fetched_at)],
        ],
        "holiday_replies": [
            *[
                (100 + i, 2024 + i, fetched_at, 200, body)
                for i, body in enumerate(holiday_bodies)
            ],
            (1, 2024, fetched_at, 503, None),
            (2, 2034, fetched_at, 429, f"[{holiday}]"),
            (999, 2034, parse_utc("2024-01-01"), 200, f"[{holiday}]"),
        ],
        "trend_replies": [
            (parse_utc("2024-01-06"), "alder", "A", 1, 2, 3, 4, 5),
            (parse_utc("2024-01-06 00:00:00.000001"), "Brisk", None, 6, None, 8, 9, 10),
            (parse_utc("2024-01-07"), "alder", "A", 11, None, 13, None, 15),
            (parse_utc("2024-02-20"), "alder", "A", 21, 22, None, None, 25),
            (parse_utc("2024-02-20"), "Elsewhere", "E", 31, None, None, 34, 35),
        ],
        "country_replies": [
            *[(i, fetched_at, 200, body) for i, body in enumerate(country_bodies)],
            *[
                (100, fetched_at, 500, country_bodies[0]),
                (101, fetched_at, None, country_bodies[0]),
            ],
        ],
    }
