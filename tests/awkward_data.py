"""Generate a small dataset in which nearly every row is an edge case. All values, including corrupt ones, are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from watchmart.sources.schemas import TABLES, VIEW_TABLES

WHITESPACE_CHARS = [
    " ",
    "\t",
    "\xa0",
    "\N{IDEOGRAPHIC SPACE}",
    "\N{EM SPACE}",
    "\n",
    "\x85",
]
PLACEHOLDER_IDS = [None, "", " ", "NULL", " NULL\t", "null", "Null", "0", " 0"]
KEYWORDS = [
    *(
        "zorba",
        "Zorba ",
        "ZORBA",
        "zorba  tale",
        "zorba tale",
        "đêm dài",
        "ĐÊM DÀI",
        "0042",
        "NULL",
        "null",
    ),
    *(
        "de\N{COMBINING CIRCUMFLEX ACCENT}m",
        'say "hi"; now',
        "a|b",
        "two\nlines",
        "cr\r\nlf",
        "back\\slash\\",
    ),
    *(
        "\N{CLAPPER BOARD}",
        "\N{FULLWIDTH TILDE}",
        "#tag",
        "",
        " ",
        "\N{IDEOGRAPHIC SPACE}",
        "long " * 900,
        None,
    ),
]
TITLES = [
    "Alpha",
    "alpha",
    " Alpha ",
    'Be, "ta"',
    "Ga-mma",
    "Đêm\nhai",
    "ends\\",
    "NULL",
    "",
    " ",
    "#1",
    None,
]
PLATFORMS = ["android", "Android", "ios", "web", "smart-tv", "Set Top Box", "", None]
APPS = [
    "CHANNEL",
    "KPlus",
    "kplus",
    "VOD",
    " VOD",
    "DANET",
    "SPORT",
    "CHILD",
    "RELAX",
    "TEST",
    "nULL",
    "",
    None,
]
AMOUNTS = [
    None,
    None,
    -600,
    -1,
    0,
    1,
    599,
    600,
    600,
    3599,
    3600,
    14399,
    14400,
    86399,
    86400,
    2**40,
]
FILE_NAMES = [
    *(f"202204{day:02d}.json" for day in (1, 2, 9, 15, 21, 22, 23, 24, 27, 30, 31)),
    *(
        "20220331.json",
        "20220501.json",
        "20220731.json",
        "recovered.json",
        "resend_20220502_0230.json",
    ),
    *("2022040.json", "202204051.json", "v2 20220406+1.json", "x 202204.json"),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "unknown",
        "2022",
        "18:59:58",
        "01/06/2022 19:52:45",
        "2022-06-31 10:00:00",
        "2022-06-01 24:00:00",
    ),
    *(
        "2022-06-01 10:00:60",
        "2022-06-01 10:00",
        " 2022-06-01",
        "2022-06-01\n",
        "2022-06-01 10:00:00.",
        "٢٠٢٢-٠٦-٠١",
    ),
    *(
        "2022-06-30T23:30:00-02",
        "2022-07-01 03:00:00+07",
        "2022-07-01T00:00:00Z",
        "2022-07-01 03:00:00+07:00",
    ),
    *(
        "2022-07-01T03:00:00.123+07:00",
        "2022-6-1 8:3:5.123456789",
        "2022-7-25",
        "2001-06-03 21:46:29.920",
    ),
    *(
        "2031-07-31 23:59:59.999",
        "2022-03-28 10:00:00",
        "2022-05-31 23:59:59",
        "1969-12-31 23:59:59.5",
    ),
]
EDGE_CASE_SIGNUP_DATES = [
    None,
    "",
    "NULL",
    "2021-02-30",
    "01/03/2021",
    "2021-03-01 10:00",
    "2021-3-1",
    " 2021-03-01",
]
URLS = [
    *(
        None,
        "",
        "example.com",
        "example.com?utm_source=a",
        "http://example.com:80/a/b?x=1#f",
        "https://example.com/",
    ),
    *(
        "android-app://com.example/p?utm_medium=m&utm_medium=n",
        "example.com?next=https://example.org/p?q",
    ),
    *(
        "HTTP://example.com/ơ?xutm_source=1&utm_source=&utm_medium=a%20b#top",
        "/only\n/path?UTM_SOURCE=z",
    ),
]
PROPS = [
    *(
        None,
        "",
        "null",
        "[]",
        "{}",
        '{"bitrate":"1',
        '{"bitrate":"1"} and more',
        "{'bitrate':'1'}",
        '[{"bitrate":1}]',
    ),
    '{"bitrate":"+007","autoplay":"TRUE","trial_end":"2022-02-28","stalls":["1",null,"?"," 2",3,4.0]}',
    '{"bitrate":1200,"autoplay":false,"trial_end":"2022-02-30","stalls":[]}',
    '{"stalls":"5","bitrate":"9223372036854775807","autoplay":"yes","trial_end":"2022-2-3"}',
    '{"stalls":{"a":1},"bitrate":"9223372036854775808","autoplay":0,"trial_end":"2022-02-03 "}',
    '{"bitrate":"12.0","autoplay":" true","Bitrate":"5","stalls":[[1],{"a":2},true,"-9"]}',
]
MALFORMED_LINES = [
    *(
        "",
        " \t",
        "\xa0",
        "collector restarted",
        "null",
        "17",
        "{",
        '{"_id":"cut","_source":{"Contract":"c1"}',
    ),
    *(
        '{"_id":"a"} trailing',
        '{"_id":"a"}}',
        '[{"_id":"in a list"}]',
        "{'_id':'single'}",
        "{}",
        '{"_id":"only"}',
    ),
    '{"_id":"","_source":{"Contract":0,"Mac":"","AppName":" ","TotalDuration":"12"}}',
    '{"_source":{"TotalDuration":9223372036854775808,"contract":"lower","Mac":"m"},"_id":12345678901234567890}',
    ' {"_id":"f","_source":{"TotalDuration":2.5,"AppName":"VOD","Extra":{"Mac":[1]}}} ',
    '{"_source":5,"_id":"scalar"}',
]
COORDINATES = [
    None,
    0.0,
    0.0,
    10.5,
    -33.25,
    179.5,
    -179.5,
    90.0,
    float("nan"),
    float("inf"),
]
JUNE_START = datetime(2022, 6, 1, tzinfo=timezone.utc)


class _RowGenerator(random.Random):
    def dirty(self, prefix: str, cardinality: int) -> str | None:
        """Generate an ID skewed toward one hot key; it may be padded, uppercased or missing."""
        if self.random() < 0.12:
            return self.choice(PLACEHOLDER_IDS)
        clean_id = (
            f"{prefix}{0 if self.random() < 0.3 else self.randrange(cardinality)}"
        )
        return self.choice(
            [clean_id] * 6
            + [
                self.choice(WHITESPACE_CHARS) + clean_id,
                clean_id + self.choice(WHITESPACE_CHARS),
                clean_id.upper(),
            ]
        )

    def moment(self) -> datetime | None:
        if self.random() < 0.1:
            return None
        return JUNE_START + timedelta(
            days=self.choice([-1, 0, 3, 4, 28, 29, 29, 30, 60]),
            minutes=self.choice([0, 1, 1439]),
        )

    def source(self) -> tuple:
        return (
            self.dirty("c", 40),
            self.dirty("m", 400),
            self.choice(APPS),
            self.choice(AMOUNTS),
        )

    def content(self) -> tuple:
        return (
            self.dirty("r", 900),
            None if self.random() < 0.03 else self.source(),
            self.choice(FILE_NAMES),
        )

    def search(self) -> tuple:
        event_time = JUNE_START + timedelta(
            days=self.randrange(61), hours=self.choice([0, 1, 23])
        )
        raw_timestamp = (
            self.choice(EDGE_CASE_TIMESTAMPS)
            if self.random() < 0.3
            else f"{event_time:%Y-%m-%d %H:%M:%S}.500"
        )
        plans = self.choice(
            [
                None,
                [],
                [None],
                ["A:b", None, "", "A:b"],
                ["::"],
                ["ơ\N{CLAPPER BOARD}:x:y", "solo"],
            ]
        )
        details = (
            self.choice(["voice", "submit", None]),
            self.choice(["isp", None]),
            self.choice(PLATFORMS),
            self.choice(["wifi", "WIFI", "unknown", "", None]),
            self.choice(["search", "debug", "Test", None]),
        )
        arrival_date = date(2022, 6, 1) + timedelta(
            days=self.choice([0, 10, 29, 30, 43, 44, 60, 66])
        )
        return (
            self.dirty("e", 1500),
            raw_timestamp,
            self.dirty("u", 60),
            self.choice(KEYWORDS),
            *details,
            plans,
            arrival_date,
        )

    def view(self) -> tuple:
        return (
            self.dirty("u", 90),
            self.choice(TITLES),
            self.choice(["Home", "home", "", None]),
            self.choice(AMOUNTS),
        )

    def contract(self) -> tuple:
        return self.dirty("c", 50), self.dirty("u", 120), self.dirty("m", 400)

    def registration(self) -> tuple:
        signup_date = self.choice(
            [*EDGE_CASE_SIGNUP_DATES, *(f"2022-0{month}-15" for month in range(1, 9))]
        )
        return (
            self.choice([None, 7, 7, -1, 2**62, *range(40)]),
            self.dirty("u", 150),
            signup_date,
        )

    def label(self) -> tuple:
        return self.choice(KEYWORDS), self.choice(
            ["Drama", "drama", "Music", "Other", "Drama; Music", "", None]
        )

    def line(self) -> str:
        if self.random() < 0.5:
            return self.choice(MALFORMED_LINES)
        source = dict(
            zip(("Contract", "Mac", "AppName", "TotalDuration"), self.source())
        )
        return json.dumps({"_id": self.dirty("r", 900), "_source": source})

    def export(self, contract_id: int, month: int) -> tuple:
        attributes = (
            self.choice(["u1", "u1", "u2", None]),
            self.choice(["m1", "NULL", None]),
            self.choice(["A", "A", None]),
        )
        return (
            f"c{contract_id}",
            *attributes,
            self.moment(),
            JUNE_START.replace(month=month, hour=2),
        )

    def session(self, session_id: int) -> tuple:
        user_and_platform = self.choice(
            [None, "u0", "u0", "u0", *(f"u{user}" for user in range(6))]
        ), self.choice(PLATFORMS)
        timestamps = self.moment(), self.moment(), self.moment() or JUNE_START
        return (
            session_id,
            *user_and_platform,
            *timestamps,
            self.choice(URLS),
            *self.choices(COORDINATES, k=4),
            self.choice(PROPS),
        )


def write_edge_case_tables(output_dir: Path, size: int, seed: int = 7) -> str:
    """Write every table with a row count proportional to `size`, duplicating 10% of rows where duplicates are allowed."""
    generator = _RowGenerator(seed)
    tables = {
        "log_content": [generator.content() for _ in range(2 * size)],
        "log_search": [generator.search() for _ in range(4 * size)],
        **{
            table: [generator.view() for _ in range(size // 2)]
            for table in VIEW_TABLES.values()
        },
        "user_contracts": [generator.contract() for _ in range(size // 3)],
        "user_registrations": [generator.registration() for _ in range(size // 3)],
        "keyword_mapping": [generator.label() for _ in range(size // 8)],
        "contract_exports": [
            generator.export(contract_id, month)
            for contract_id in range(size // 10)
            for month in range(4, 9)
            if generator.random() < 0.7
        ],
        "app_sessions": [generator.session(session_id) for session_id in range(size)],
    }
    for name, rows in tables.items():
        if rows and name in (
            "user_contracts",
            "user_registrations",
            "keyword_mapping",
            *VIEW_TABLES.values(),
        ):
            rows.append((None,) * len(TABLES[name]))
        rows.extend(generator.sample(rows, len(rows) // 10))
    tables["content_lines"] = [
        (line_number, generator.choice(FILE_NAMES), generator.line())
        for line_number in range(size)
    ]

    for name, rows in tables.items():
        records = [dict(zip(TABLES[name].names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(TABLES[name])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
