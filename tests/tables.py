"""Input tables built for the tests. All users, campaigns and amounts in them are made up."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchledger import schemas
from touchledger.taxonomy import CHANNELS, FUNNEL_STAGES

TABLE_SCHEMAS = {
    "web_touch_logs": schemas.TOUCH_LOG,
    "late_touch_logs": schemas.TOUCH_LOG,
    "crm_conversions": schemas.CRM_ORDERS,
    "crm_changes": schemas.CRM_CHANGES,
    "ad_spend_summary": schemas.SPEND_SUMMARY,
    "ad_spend_daily": schemas.SPEND_REPORTS,
    "identity_links": schemas.IDENTITY_LINKS,
    "touch_csv_lines": schemas.CSV_LINES,
    "crm_csv_lines": schemas.CSV_LINES,
}

HOT_USER_ID = 0
NEW_YEAR = datetime(2025, 1, 1)

_USERS = [*range(1, 70), -5, 2**62, None, None]
_CHANNELS = [
    *CHANNELS,
    *CHANNELS,
    "email",
    "Email ",
    "",
    "(none)",
    "Email > Referral",
    "𝔸",
    None,
]
_CAMPAIGNS = [*FUNNEL_STAGES] * 3 + [
    "",
    " ",
    "NA",
    "unknown",
    'a,"b"\\',
    "x\r\ny",
    "￦",
    "𝔸",
    None,
]
_STATUSES = ["Completed"] * 8 + ["completed", "Completed ", "Refunded", None]
# Offsets that fall on, and just beside, the edges of sessions, hours, days and lookback windows.
_DAYS = [0, 0, 1, 7, 8, 30, 31, 37, 90, 91, 126, 127, 140]
_MINUTES = [0, 0, 30, 60, 90, 210, 240]
_MICROS = [0, 0, 0, 1]
_START = datetime(2024, 11, 3, 1, 30)


def to_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    """The rows as an Arrow table of the schema."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write every input table into the folder; those not given are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(rows.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_path_tables(
    folder: Path, paths: list[tuple[list, bool]], days_to_buy: int = 1
) -> str:
    """Tables in which each made-up user meets the given channels, and then perhaps buys."""
    touches, orders = [], []
    for user, (channels, buys) in enumerate(paths):
        for second, channel in enumerate(channels):
            touches.append(
                (len(touches), user, NEW_YEAR + timedelta(seconds=second), channel, "c")
            )
        if buys:
            orders.append(
                (
                    user,
                    user,
                    NEW_YEAR + timedelta(days_to_buy),
                    Decimal(10),
                    "Completed",
                )
            )
    return write_tables(folder, web_touch_logs=touches, crm_conversions=orders)


def _random_time(random: Random) -> datetime | None:
    days, minutes, micros = map(random.choice, (_DAYS, _MINUTES, _MICROS))
    moment = _START + timedelta(days=days, minutes=minutes, microseconds=micros)
    return None if random.random() < 0.05 else moment


def _random_amount(random: Random) -> Decimal | None:
    cents = random.choice([0, -1250, 5, *(random.randrange(50_000) for _ in range(9))])
    return None if random.random() < 0.1 else Decimal(cents) / 100


def _random_touch(random: Random, user: int | None, time: datetime | None) -> tuple:
    return user, time, random.choice(_CHANNELS), random.choice(_CAMPAIGNS)


def _random_touch_logs(random: Random) -> tuple[list[tuple], list[tuple]]:
    users = [HOT_USER_ID] * 420 + random.choices(_USERS, k=420)
    touches = [_random_touch(random, user, _random_time(random)) for user in users]
    touches += [
        _random_touch(random, 80, _START + timedelta(minutes=3 * i)) for i in range(21)
    ]
    touches += [
        _random_touch(random, 81, _START + timedelta(minutes=4 * i)) for i in range(21)
    ]
    # Histories that span decades, and two touches on either side of 2028-11-16.
    touches += [
        _random_touch(random, 82, datetime(year, 6, 1)) for year in (1960, 1985, 2024)
    ]
    touches += [_random_touch(random, 83, datetime(2028, 11, day)) for day in (5, 25)]
    ids = random.sample(range(0, 10_000, 2), len(touches))
    log = [(log_id, *touch) for log_id, touch in zip(ids, touches)]
    log += (
        random.choices(log, k=30)
        + [log[0]] * 120
        + [(10_002, None, None, None, None)] * 60
    )

    late = [
        (10_004 + i, *_random_touch(random, random.choice(users), _random_time(random)))
        for i in range(40)
    ]
    late += [(10_100, 90, _START, "Podcast", "Spring Sale")]
    again = random.sample(log[: len(touches)], 30)
    shifts = [0, -20_001, 20_001] * 10
    late += [
        (row[0] + shift, *row[1:4], "Sent Again") for row, shift in zip(again, shifts)
    ]
    random.shuffle(log)
    return log, late + late[:3]


def _random_order(random: Random) -> tuple:
    user = HOT_USER_ID if random.random() < 0.3 else random.choice([*_USERS, 95])
    return (
        random.randrange(150),
        user,
        _random_time(random),
        _random_amount(random),
        random.choice(_STATUSES),
    )


def _random_orders(random: Random) -> tuple[list[tuple], list[tuple]]:
    orders = [_random_order(random) for _ in range(170)]
    orders += [
        (200, 82, datetime(1961, 1, 1), Decimal("10.00"), "Completed"),
        (201, 82, datetime(2020, 1, 1), Decimal("20.00"), "Completed"),
        (202, 83, datetime(2028, 12, 1), Decimal("30.00"), "Completed"),
    ]
    changes = []
    for change_id in random.sample(range(1000), 120):
        changed_at = datetime(2025, 4, random.randint(1, 3))
        order = _random_order(random)
        deleted = random.random() < 0.25
        values = (order[0] + 20, *([None] * 4 if deleted else order[1:]))
        changes.append((*values, change_id, changed_at, deleted))
    return orders + orders[:10], changes + changes[:5]


def _random_spend_reports(random: Random) -> list[tuple]:
    reports = [
        (
            report_id,
            random.randrange(12),
            date(2024, 11, 3) + timedelta(days=random.choice(_DAYS)),
            random.choice(_CHANNELS),
            random.choice(_CAMPAIGNS),
            _random_amount(random),
            random.choice([None, 0, 3200, 999]),
            random.choice([None, 0, 1, 32]),
        )
        for report_id in random.sample(range(1000), 200)
    ]
    return reports + reports[:8]


def _random_identity_links(random: Random) -> list[tuple]:
    chain = [3, *random.sample(range(1000, 2000), 60), 4]
    pairs = [
        *zip(chain, chain[1:]),
        *((user, HOT_USER_ID) for user in range(3000, 3040)),
    ]
    pairs += [
        (HOT_USER_ID, 7),
        (8, 9),
        (9, 8),
        (9, 10),
        (10, 8),
        (11, 11),
        (12, None),
        (None, None),
    ]
    pairs += [(2**62, -5), *(random.choices(range(20, 60), k=2) for _ in range(15))]
    return [(link_id, *pair, None) for link_id, pair in enumerate(pairs)]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Tables in which one user holds a third of both touches and orders, and ties abound."""
    random = Random(seed)
    log, late = _random_touch_logs(random)
    orders, changes = _random_orders(random)
    return {
        "web_touch_logs": log,
        "late_touch_logs": late,
        "crm_conversions": orders,
        "crm_changes": changes,
        "ad_spend_summary": [
            ("Email", Decimal("100.01"), 3200, 200),
            ("Search Ads", Decimal("100.01"), 3200, 1),
            ("Social Media", Decimal("9000.00"), None, 40),
            ("Referral", Decimal("0.00"), 0, 0),
            ("Display Ads", None, 10, None),
            ("Billboards", Decimal("-0.01"), 7, 200),
            ("", Decimal("700.00"), 1, 0),
        ],
        "ad_spend_daily": _random_spend_reports(random),
        "identity_links": _random_identity_links(random),
    }
