"""Generate small test tables covering the edge cases that the table schemas allow.

All names, phone numbers and malformed responses are synthetic.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

from wardlake.datasets import API_CURSOR_COL, CURSOR_COL, INITIAL_CURSOR, YEAR_COL

ZIPS = ["19500"] * 6 + [
    "20001",
    " 20001-4417",
    "ZX 20002",
    "20003",
    "20004",
    "20005",
    "00000",
    "123",
]
ZIPS += ["", "N/A", "２０００１"]
YEARS = [
    "2022",
    "2023",
    "2023",
    "2025",
    "2025",
    "2026",
    "2026",
    " 2025",
    "n/a",
    "",
    "_x.y",
]
BAD_TIMES = [
    "",
    "2024",
    "03/05/2024",
    "2023-02-30",
    "2024-03-10T24:00:00",
    "2024-03-10T02:30",
    "2024-03-10T02:30:00Z",
]
BAD_NUMBERS = [
    "",
    "n/a",
    "NaN",
    "Infinity",
    "1d",
    "0x1F",
    "1e999",
    "1,200",
    "$900",
    "４",
]
NAMES = [
    "Corner Café",
    " corner  CAFÉ",
    "CORNER CAFÉS",
    "Corner\tCafé LLC",
    "商店 😀 ONE",
    "商店 😀 ONES",
    "AB",
    "",
    " ",
]
COMPLAINT_TYPES = (
    ["Noise"] * 4 + ["Heat"] * 3 + ["Leak"] * 2 + ["NOISE", "Noise ", "", "Émission"]
)

# A city block, the antimeridian, the North Pole, and the intersection of the equator and the prime meridian.
COORDINATES = [(40.5, -74.2)] * 5 + [(-16.8, 180.0), (90.0, 0.0), (0.0, 0.0)]

NON_NULLABLE_COLUMNS = {
    YEAR_COL,
    CURSOR_COL,
    "feed_id",
    "received_at",
    "run_year",
    "last_cursor",
}
NON_NULLABLE_COLUMNS |= {"response_id", "dataset", "page_id", "attempt", "fetched_at"}

MALFORMED_BODIES = [
    None,
    "",
    "null",
    '{"error": true}',
    "<html>busy</html>",
    '[{"bbl": "1"}, {"bbl": "2"',
    '[{"bbl": "1"}] trailing',
    '[{"bbl": "1"}]]',
    '[{"bbl": "1"}],[{"bbl": "2"}]',
    '[{"bbl": "1"}, null]',
    '[{"bbl": "1"}, 5]',
    "[{'bbl': '1'}]",
]


class _RowGenerator(Random):
    def time(self) -> str:
        if self.random() < 0.1:
            return self.choice([*BAD_TIMES, "1900-01-01", "1969-12-31T23:59:59.5"])
        # Several of these start dates fall just before a daylight saving time transition.
        start = datetime(
            *self.choice([(2022, 11, 1), (2023, 3, 10), (2023, 12, 20), (2024, 3, 3)])
        )
        hours = self.choice([0, 0, 168, 169, 336, self.randrange(900)])
        timestamp = start + timedelta(hours=hours, minutes=self.choice([0, 150]))
        return timestamp.strftime(
            self.choice(
                ["%Y-%m-%dT%H:%M:%S.000"] * 3 + ["%Y-%m-%d", " %Y-%m-%d %H:%M:%S\t"]
            )
        )

    def cursor(self) -> str:
        return self.choice(
            [INITIAL_CURSOR]
            + [
                f"2025-0{month}-01T0{hour}:00:00.000"
                for month in "159"
                for hour in "12"
            ]
        )

    def number(self, *candidates: str) -> str:
        return self.choice(BAD_NUMBERS if self.random() < 0.12 else candidates)

    def point(self) -> dict:
        latitude, longitude = self.choice(COORDINATES)
        if latitude == 90:
            latitude = 90 - self.uniform(0.0001, 0.002)
            longitude = self.uniform(-180, 180)
        elif self.random() < 0.8:
            latitude += self.uniform(-0.003, 0.003)
            longitude = (longitude + self.uniform(-0.003, 0.003) + 180) % 360 - 180
        return {
            "latitude": self.number(*[f"{latitude:.6f}"] * 20, "95"),
            "longitude": self.number(f" {longitude:.6f}"),
        }

    def lot_id(self) -> str:
        return self.choice(["1000"] * 30 + [""] + [str(1000 + i) for i in range(60)])

    def request(self) -> dict:
        return self.point() | {
            "unique_key": self.choice(
                ["7"] * 100 + ["", " 7"] + [str(i) for i in range(300)]
            ),
            "created_date": self.choice(
                [self.time()] * 5
                + ["2026-01-01", "2026-12-31T23:59:59.999", "2027-01-01"]
            ),
            "closed_date": self.choice([self.time(), self.time(), None]),
            "agency": self.choice(["A", "B", "a"]),
            "agency_name": self.choice(["Office", ""]),
            "complaint_type": self.choice(COMPLAINT_TYPES),
            "descriptor": self.choice(["x", "y", "￿", "😀"]),
            "incident_zip": self.choice(ZIPS),
            "borough": self.choice(["BRONX", "QUEENS", "Not given", "unknown"]),
            "status": self.choice(["Open", "Closed", "CLOSED", "closed "]),
            "bbl": self.choice([self.lot_id()] * 5 + ["9"]),
            "incident_address": self.choice(
                ["1 MAIN ST", " 1  main st", "2 Elm\nRoad", "3 Oak", " "]
            ),
            "resolution_description": self.choice(['He said "no".\n\\', "", "done"]),
        }

    def license(self) -> dict:
        return self.point() | {
            "license_nbr": f"L{self.randrange(50)}",
            "business_unique_id": self.choice(
                ["B0"] * 20 + [""] + [f"B{i}" for i in range(70)]
            ),
            "business_name": self.choice(
                [*NAMES, *(f"Firm {self.random()}" for _ in range(12))]
            ),
            "dba_trade_name": self.choice(["", " ", "Trade"]),
            "business_category": self.choice(["Shop", "shop", "Stall"]),
            "license_type": "Fixed Site",
            "license_status": self.choice(
                ["Active"] * 6 + ["active", "Active ", "Expired"]
            ),
            "license_creation_date": self.choice(
                [self.time(), "2020-02-29", "2023-03-01"]
            ),
            "lic_expir_dd": self.choice([self.time(), "9999-12-31", "2024-03-01"]),
            "address_building": self.choice(["1", " 2", "", "1 main"]),
            "address_street_name": self.choice(["Main  St", "ELM ROAD", "st"]),
            "address_city": "Town",
            "address_state": None,
            "address_zip": self.choice([*ZIPS, "00704"]),
            "address_borough": self.choice(["Bronx", "BRONX", "Queens"]),
            "contact_phone": self.choice(
                [
                    "555-000-0001",
                    "12",
                    *(f"(555) 000-{self.randrange(900):04d}" for _ in range(30)),
                ]
            ),
        }

    def lot(self) -> dict:
        return self.point() | {
            "bbl": self.lot_id(),
            "zipcode": self.choice([*ZIPS, "30000"]),
            "borough": self.choice(["BX", "bx", " QN", "SI", "xx"]),
            "yearbuilt": self.number("0", "1920", " 1931 ", "+2001", "-7", "1920.0"),
            "landuse": self.choice(["1", "2", "01"]),
            "bldgclass": self.choice(["A", "B"]),
            "numfloors": self.number("2", "2.5", ".5", "3."),
            "unitstotal": self.number("1", "12", "4.0", "2147483648"),
            "unitsres": self.number("0", "8", "2147483647", "-2147483648"),
            "assessland": self.number("100", "1.25E5"),
            "assesstot": self.number(
                "0", "-5", "500", "500", "1.25E5", str(self.randrange(10**6))
            ),
            "zonedist1": self.choice(["R1", "C2", ""]),
            "appbbl": self.choice([self.lot_id(), self.lot_id(), "9", None]),
            "appdate": self.time(),
        }

    def with_gaps(self, row: dict) -> dict:
        return {
            name: None if self.random() < 0.07 else value for name, value in row.items()
        }

    def table(self, row_factory, count: int, years: list[str]) -> list[dict]:
        rows = [
            self.with_gaps(row_factory())
            | {CURSOR_COL: self.cursor(), YEAR_COL: self.choice(years)}
            for _ in range(count)
        ]
        return rows + self.choices(rows, k=count // 8)

    def body(self, dataset: str) -> str:
        row_factory = {"licenses": self.license, "requests": self.request}.get(
            dataset, self.lot
        )
        extra_fields = [
            {},
            {},
            {"flag": True},
            {"tags": ["a", 1]},
            {"where": {"x": None}},
            {"BBL": 5},
            {"a.b c": 1.5},
        ]
        records = []
        for _ in range(self.choice([0, 1, 4, 9])):
            record = (
                row_factory()
                | self.choice(extra_fields)
                | ({API_CURSOR_COL: self.cursor()} if dataset == "requests" else {})
            )
            records.append(
                {
                    key: value
                    for key, value in self.with_gaps(record).items()
                    if self.random() > 0.05
                }
            )
            records[-1].pop("appdate", None)
        return json.dumps(
            records, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )

    def responses(self) -> list[dict]:
        rows = [
            {
                "dataset": dataset,
                "page_id": page * 3,
                "attempt": attempt,
                "fetched_at": datetime(2026, 1, 1),
                "http_status": self.choice([200] * 8 + [400, 429, 500, None]),
                "body": (
                    self.body(dataset)
                    if self.random() < 0.6
                    else self.choice(MALFORMED_BODIES)
                ),
            }
            for dataset in ("licenses", "requests", "lots", "street trees")
            for page in range(14)
            for attempt in range(self.choice([1, 1, 2, 3, 8]))
        ]
        return [
            row | {"response_id": response_id}
            for row, response_id in zip(rows, self.sample(range(999), len(rows)))
        ]

    def feed(self, count: int) -> list[dict]:
        start_time = datetime(2026, 1, 20)
        return [
            row
            | {
                "feed_id": feed_id,
                "received_at": start_time + timedelta(hours=self.randrange(2000)),
            }
            for row, feed_id in zip(
                self.table(self.request, count, YEARS),
                self.sample(range(-50, 9999), 2 * count),
            )
        ]


def generate_null_tables(seed: int) -> dict[str, list[dict]]:
    """Generate up to 40 rows per table, leaving every nullable column null."""
    return {
        table: [
            {name: value for name, value in row.items() if name in NON_NULLABLE_COLUMNS}
            for row in rows[:40]
        ]
        for table, rows in generate_edge_case_tables(seed).items()
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables with skewed and null keys, duplicates, ties, unparseable years and values, and malformed pages."""
    generator = _RowGenerator(seed)
    resume_tokens = [
        ("requests", "2026", "2025-05-01T01:00:00.000"),
        ("lots", "2026", INITIAL_CURSOR),
        ("lots", "2019", ""),
    ]
    return {
        "raw_licenses": generator.table(generator.license, 200, YEARS),
        "raw_requests": generator.table(generator.request, 700, YEARS),
        "raw_lots": generator.table(generator.lot, 220, YEARS),
        "api_pages": generator.responses(),
        "request_feed": generator.feed(300),
        "resume_tokens": [
            dict(zip(("dataset", "run_year", "last_cursor"), token))
            for token in resume_tokens
        ],
    }
