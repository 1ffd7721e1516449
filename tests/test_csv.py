"""Tests for strict and lenient CSV reading. All malformed lines are synthetic."""

import csv
import re
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import as_utc, assert_same_rows, run_sql, collect_tuples
from tests.tables import write_tables
from touchledger import schemas
from touchledger.errors import InputError
from touchledger.operators.cleaning import clean_touches, dedupe_touches, order_touches
from touchledger.plans.clean import read_clean, write_clean_data
from touchledger.plans.load_exports import load_export
from touchledger.queries import attribution_sql, ingestion
from touchledger.session import settings
from touchledger.sources.csv_files import (
    MAX_PLAIN_CSV_ROWS,
    ExportFormat,
    read_csv,
    read_export,
    write_csv,
)
from touchledger.sources.csv_lines import read_lines
from touchledger.sources.layouts import CRM_EXPORT, TOUCH_EXPORT
from touchledger.sources.tables import MarketingData
from touchledger.sources.warehouse import write_data_set

TOUCH_HEADER = "log_id,User ID,Timestamp,Channel,Campaign"
NOON = "2025-01-31 12:00:00"
ISO_TIME = r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?"
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

IDS = [
    "007",
    '"8"',
    "-1",
    "+1",
    " 1",
    "1.0",
    "١",
    "9223372036854775807",
    "9223372036854775808",
]
TIMES = [
    f"{NOON}.5",
    f"{NOON}.1234567",
    f"{NOON}Z",
    f"{NOON}.",
    f"{NOON}\n",
    "2025-03-09T02:30:00",
]
TIMES += [
    "2025-02-29 00:00:00",
    "2025-01-01 24:00:00",
    "2025-01-01 23:59:60",
    "2025-1-1 1:00:00",
]
TEXTS = [
    '"a,b"',
    '"a""b"',
    '""',
    '""""',
    'a"b',
    '"a"b',
    '"a',
    ' "a"',
    " ",
    "\\",
    '"NA"',
    "na",
]
TEXTS += ["😀\u2028", '"😀"', '"' + 'x""' * 20_000 + '"', "a,b", "Email"]
AMOUNTS = [
    "-0.5",
    "12",
    "1.234",
    "1.",
    ".5",
    "1e3",
    "$5",
    "9" * 16 + ".99",
    "1" + "0" * 16,
    "nan",
]

TOUCH_FILES = [
    [
        "\ufeff" + TOUCH_HEADER,
        *(f"{text},1,{NOON},Email,a" for text in [*IDS, "0" * 30 + "5", *NULL_TOKENS]),
        *(f"1,2,{text},Email,a" for text in TIMES),
        *(f",3,{NOON},{text},{text}" for text in TEXTS),
        *(TOUCH_HEADER, "", None, " ", ",,,,", "1,2", f"1,1,{NOON},Email,a,"),
    ],
    [
        '"Campaign",x,x,Channel,Timestamp,"User ID",log_id',
        f"Sale,,?,Referral,{NOON},1,0",
    ],
    [TOUCH_HEADER + ",Channel", f"1,1,{NOON},Email,a,Email"],
    [TOUCH_HEADER.lower(), f"1,1,{NOON},Email,a", '"'],
    [TOUCH_HEADER + ',"x', f"1,1,{NOON},Email,a,x"],
    [None, f"1,1,{NOON},Email,a"],
    [TOUCH_HEADER],
]
ORDER_FILES = [
    [
        "status,revenue,conversion_id,User ID,conversion_timestamp",
        *(f"Pending,{text},1,1,{NOON}" for text in AMOUNTS),
        *(
            f"Completed,10.01,{order},{user},{NOON}"
            for order in ("", 5)
            for user in (1, 3)
        ),
        "Completed,7,,2,2025-04-01 00:00:00",
    ]
]


def to_line_rows(files):
    return [
        (i, line_no, text)
        for i, lines in enumerate(files)
        for line_no, text in enumerate(lines, 1)
    ]


@pytest.fixture(scope="module")
def dirty_dir(tmp_path_factory):
    headerless_row = (99, 2, f"1,1,{NOON},Email,a")
    return write_tables(
        tmp_path_factory.mktemp("dirty"),
        touch_csv_lines=[*to_line_rows(TOUCH_FILES), headerless_row],
        crm_csv_lines=to_line_rows(ORDER_FILES),
    )


def reference_split_record(line):
    """Split a CSV record into fields character by character; return None on malformed quoting."""
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' * (state == "closed")
            state = "closed" if state == "quoted" else "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "plain" if state == "start" else state
    return None if state == "quoted" else fields


def reference_parse_value(column, text):
    if text in NULL_TOKENS:
        return None
    if column.endswith("_id") and re.fullmatch("[0-9]+", text) and int(text) < 2**63:
        return int(text)
    if column.endswith("timestamp") and re.fullmatch(ISO_TIME, text):
        return datetime.fromisoformat(text)
    if column == "revenue" and re.fullmatch(r"-?[0-9]{1,16}(\.[0-9]{1,2})?", text):
        return Decimal(text)
    if column in ("channel", "campaign", "status"):
        return text
    raise ValueError(text)


def reference_load_table(data_dir, table, layout):
    lines = collect_tuples(run_sql(data_dir, f"FROM {table}"))
    first_lines = {
        file_id: text or "" for file_id, line_no, text in lines if line_no == 1
    }
    headers = {
        i: reference_split_record(text.removeprefix("\ufeff"))
        for i, text in first_lines.items()
    }
    for file_id, line_no, text in lines:
        if line_no == 1 or not text:
            continue
        header, fields = headers.get(file_id) or [], reference_split_record(text)
        values, reject_reason = [None] * 5, None
        if any(header.count(name) != 1 for name in layout.headers.values()):
            reject_reason = "bad_header"
        elif fields is None or len(fields) != len(header):
            reject_reason = "bad_record"
        else:
            record = dict(zip(header, fields))
            try:
                values = [
                    reference_parse_value(n, record[h])
                    for n, h in layout.headers.items()
                ]
            except ValueError:
                reject_reason = "bad_value"
        yield (file_id, line_no, *values, reject_reason)


@pytest.mark.parametrize("data", ["dirty_dir", "medium_dir", "empty_dir"])
def test_lenient_load_and_attribution_match_reference(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    touches = list(reference_load_table(data_dir, "touch_csv_lines", TOUCH_EXPORT))
    orders = list(reference_load_table(data_dir, "crm_csv_lines", CRM_EXPORT))
    assert sorted(
        collect_tuples(ingestion.load_touch_files(spark, data_dir))
    ) == sorted(touches)
    assert sorted(
        collect_tuples(ingestion.load_conversion_files(spark, data_dir))
    ) == sorted(
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in orders
    )
    accepted_dir = write_tables(
        tmp_path,
        web_touch_logs=[row[2:7] for row in touches if not row[7]],
        crm_conversions=[row[2:7] for row in orders if not row[7]],
    )
    expected = run_sql(accepted_dir, attribution_sql.ATTRIBUTION_MODELS)
    assert_same_rows(ingestion.attribute_raw_files(spark, data_dir), expected)


def test_numbers_lines_across_file_splits_and_quarantines_bad_lines(spark, tmp_path):
    lines = [
        TOUCH_HEADER,
        *(f"{line_no},1,{NOON},Email,a" for line_no in range(2, 500)),
        "500,cut off",
    ]
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "export.csv").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        result = load_export(
            read_lines(spark, str(tmp_path / "raw")), TOUCH_EXPORT, str(tmp_path)
        )
    assert result.line_counts == {"accepted": 498, "rejected": 1}
    assert result.accepted.where("log_id != line_no").isEmpty()
    assert collect_tuples(result.rejected.drop("file_id")) == [
        (500, "bad_record", "500,cut off")
    ]


@pytest.mark.parametrize("zone", [None, "Asia/Kolkata", "America/New_York"])
def test_csv_round_trip_preserves_values(spark, awkward_dir, tmp_path, zone):
    log_df = MarketingData(spark, awkward_dir).log
    write_csv(log_df, str(tmp_path), zone)
    reloaded_df = read_csv(
        spark, str(tmp_path), schemas.TOUCH_LOG, with_offsets=bool(zone)
    )
    assert Counter(collect_tuples(reloaded_df)) == Counter(collect_tuples(log_df))


def test_large_datasets_are_compressed_and_round_trip(spark, awkward_dir, tmp_path):
    data = MarketingData(spark, awkward_dir)
    write_csv(
        data.log.withColumnsRenamed(TOUCH_EXPORT.headers), f"{tmp_path}/raw", gzip=True
    )
    log_df = read_export(spark, f"{tmp_path}/raw", TOUCH_EXPORT)
    with settings(spark, {MAX_PLAIN_CSV_ROWS: "50"}):
        write_clean_data(log_df, data.orders, data.spend, str(tmp_path))
    stored_df = write_data_set(
        read_clean(spark, str(tmp_path), "touchpoints"), f"{tmp_path}/stored"
    )
    assert Counter(collect_tuples(stored_df)) == Counter(
        collect_tuples(clean_touches(data.log))
    )
    extensions = {
        part.parent.name: part.name.partition(".")[2]
        for part in tmp_path.glob("*/part-*")
    }
    expected = {"touchpoints": "csv.gz", "ad_spend": "csv", "stored": "zstd.parquet"}
    assert expected.items() <= extensions.items()


def test_export_round_trip_preserves_edge_case_rows(spark, awkward_dir, tmp_path):
    log_df = MarketingData(spark, awkward_dir).log
    write_csv(log_df.withColumnsRenamed(TOUCH_EXPORT.headers), str(tmp_path))
    assert Counter(
        collect_tuples(read_export(spark, str(tmp_path), TOUCH_EXPORT))
    ) == Counter(collect_tuples(log_df))


def test_strict_read_resolves_columns_by_name_and_ignores_file_extension(
    spark, tmp_path
):
    export_path = tmp_path / "log.xls"
    header = "\ufeffCampaign,Device,Channel,Timestamp,User ID,log_id"
    export_path.write_text(f"{header}\r\nNA,x,Email,{NOON},,1")
    df = read_export(
        spark, str(export_path), TOUCH_EXPORT, ExportFormat(missing_tokens=["NA"])
    )
    assert collect_tuples(df) == [(1, None, datetime(2025, 1, 31, 12), "Email", None)]


@pytest.mark.parametrize(
    ("files", "complaint"),
    [
        (
            ["log_id,Visitor,Timestamp,Channel,Campaign"],
            r"lacks the column\(s\) \['User ID'\]",
        ),
        ([""], "lacks the column"),
        ([], "is missing"),
        (
            [f"{TOUCH_HEADER}\n1,1,31/01/2025,Email,a"],
            "unreadable Timestamp '31/01/2025'",
        ),
        ([f"{TOUCH_HEADER}\n1,1,{NOON},Email"], "broken record"),
        (
            [f"{TOUCH_HEADER}\n1,1,{NOON},a,a", "User ID,log_id\n1,1"],
            "different headers",
        ),
    ],
)
def test_strict_read_raises_descriptive_errors(spark, tmp_path, files, complaint):
    for i, text in enumerate(files):
        (tmp_path / f"{i}.csv").write_text(text)
    with pytest.raises(InputError, match=complaint):
        read_export(spark, str(tmp_path), TOUCH_EXPORT)


def test_write_csv_refuses_to_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(InputError, match="holds other files, such as notes.txt"):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_ordered_export_is_globally_sorted_across_part_files(
    spark, small_dir, tmp_path
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_csv(
            order_touches(dedupe_touches(MarketingData(spark, small_dir).log)),
            str(tmp_path),
        )
    parts = sorted(tmp_path.glob("*.csv"))
    positions = []
    for part in parts:
        with part.open(newline="") as file:
            positions += [int(row["export_position"]) for row in csv.DictReader(file)]
    assert len(parts) > 1
    assert positions == list(range(1, len(positions) + 1))


def test_localizes_each_touch_timestamp_once_for_both_time_zones(spark, awkward_dir):
    touch_times = run_sql(
        awkward_dir, "SELECT DISTINCT log_id, touch_timestamp FROM web_touch_logs"
    )
    assert sorted(
        collect_tuples(ingestion.localize_touch_times(spark, awkward_dir))
    ) == [
        (
            log_id,
            local_time,
            as_utc(local_time, "Asia/Kolkata"),
            as_utc(local_time, "America/New_York"),
        )
        for log_id, local_time in sorted(collect_tuples(touch_times))
    ]
