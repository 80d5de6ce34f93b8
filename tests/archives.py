"""Small synthetic archives with far more edge cases than real data.

A few trains and stations share a coarse time grid around a DST transition, so ties, boundary
values and revisions are common. The malformed responses are also synthetic.
"""

import json
import random
from datetime import timedelta, timezone

import pyarrow.parquet as pq

from railtally import schemas
from tests.making import make_arrow_table, parse_instant, make_response_body

TABLE_SCHEMAS = {
    "announcement_log": schemas.ANNOUNCEMENT_LOG,
    "train_announcements": schemas.RAW_ANNOUNCEMENTS,
    **{
        f"train_announcements__{name}": schema
        for name, schema in schemas.RAW_CHILDREN.items()
    },
    "train_stations": schemas.RAW_STATIONS,
    "load_runs": schemas.LOAD_RUNS,
    "announcement_responses": schemas.RESPONSES,
    "evolved_responses": schemas.RESPONSES,
    "station_responses": schemas.RESPONSES,
}

TRAINS = [
    "412",
    "412",
    "412",
    "0412",
    "9",
    "",
    "Å1",
    "ａ",
    "🚂",
    "77",
    "78",
    "79",
    "80",
]
STATIONS = [
    "Srp",
    "Srp",
    "Srp",
    "Lmm",
    "Lmm",
    "Sea",
    "SRP",
    "Srp ",
    "Y",
    "Hb",
    "Årö",
    "",
    "Twin",
]
ACTIVITIES = ["Ankomst", "Avgang"] * 6 + ["avgang", "Passage"]
PRODUCTS = ["PÅGATÅG Express", "Öresundståg", "Pågatåg", "Natt", "", None]
OPERATORS = ["Alfa", "alfa", "Demo CARGO", "", None, None, None]
FIRST_EVENINGS = ["2026-10-17", "2026-10-18", "2026-10-24", "2026-10-25", "2026-10-27"]


def write_archive(folder, tables):
    """Write an archive; tables that aren't given are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_archive(folder, seed):
    generator = _ArchiveGenerator(seed)
    return write_archive(
        folder,
        {
            "announcement_log": generator.log(),
            **generator.line(),
            **generator.stations(),
        },
    )


class _ArchiveGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def key(self):
        base_time = parse_instant(f"{self.pick(FIRST_EVENINGS)} 19:00+00:00")
        minutes = 5 * self.random.randrange(14) + 60 * self.pick(
            [0, 2, 2, 3, 6, 10, 10]
        )
        jitter = timedelta(microseconds=self.pick([0] * 12 + [1, -1, 30_500_000]))
        advertised_time = base_time + timedelta(minutes=minutes) + jitter
        return (
            self.pick(TRAINS),
            self.pick(STATIONS),
            self.pick(ACTIVITIES),
            advertised_time,
        )

    def announcement(self, key):
        def make_optional_time(probability):
            seconds = self.pick(
                [-61, -0.5, 0, 0, 59.9, 120, 300, 359, 360, 600, 660, 900, 1200, 3600]
            )
            return (
                key[3] + timedelta(seconds=seconds)
                if self.random.random() < probability
                else None
            )

        def make_list(factory):
            length = self.pick([None, None, 0, 1, 1, 1, 3])
            return (
                None
                if length is None
                else [self.pick([factory(), factory(), None]) for _ in range(length)]
            )

        def make_location():
            code = self.pick(["Y", "Si", "Hb", "Kg", "Xx", None])
            return {
                "location_name": code,
                "priority": self.pick([1, 2, None]),
                "order_no": 0,
            }

        has_metadata = key[0] not in ("9", "80")
        return {
            **dict(zip(schemas.MERGE_KEY, key)),
            "estimated_time_at_location": make_optional_time(0.4),
            "time_at_location": make_optional_time(0.7),
            "track_at_location": self.pick(["1", "1", "1", "01", "", None]),
            "canceled": self.pick([False] * 5 + [True, None]),
            "advertised": self.pick([True] * 5 + [False, None]),
            "operator": self.pick(OPERATORS) if has_metadata else None,
            "train_owner": self.pick(["Ägare", "Zon", None]),
            "from_location": make_list(make_location),
            "to_location": make_list(make_location),
            "product_information": (
                make_list(lambda: {"description": self.pick(PRODUCTS)})
                if has_metadata
                else None
            ),
            "type_of_traffic": make_list(
                lambda: {"description": self.pick(["Tåg"] * 30 + ["GODS"])}
            ),
        }

    def log(self):
        keys = [self.key() for _ in range(900)]
        start = parse_instant("2026-10-24 10:00+00:00")
        # Poll times generally increase with load_seq, but some are out of order.
        poll_times = {
            3 * index
            - 50: start
            + timedelta(minutes=20 * (index + self.pick([0, 0, 0, 4])))
            for index in range(125)
        }
        records = []
        for key in keys + keys[:1] * 150:
            state = self.announcement(key)
            for _ in range(self.pick([1, 1, 2, 4])):
                state = self.pick(
                    [
                        state,
                        state,
                        self.announcement(key),
                        {**state, "train_owner": "Ny"},
                    ]
                )
                load_seq = self.pick(list(poll_times))
                provenance = {
                    "load_seq": load_seq,
                    "record_seq": len(records),
                    "fetched_at": poll_times[load_seq],
                }
                records.append(provenance | state)
        records += self.random.sample(records, 100) + records[:1] * 50
        self.random.shuffle(records)
        return records

    def line(self):
        keys = list(dict.fromkeys(self.key() for _ in range(160)))
        tables = {
            name: [] for name in TABLE_SCHEMAS if name.startswith("train_announcements")
        }
        for index, key in enumerate(keys[:100]):
            parent = self.announcement(key)
            if index:
                tables["train_announcements"].append({"row_id": f"id{index}", **parent})
            for name in schemas.LIST_COLUMNS:
                for position, element in enumerate(
                    parent[name] or (), self.pick([0] * 9 + [1])
                ):
                    child = {
                        "parent_id": f"id{index}",
                        "list_idx": position,
                        **(element or {}),
                    }
                    tables[f"train_announcements__{name}"].append(child)

        runs, responses = [], []
        for load_seq in range(90):
            started_at = parse_instant("2026-10-23 21:00+00:00") + timedelta(
                hours=load_seq
            )
            runs.append(
                {"load_seq": load_seq, "started_at": started_at, **self.arguments()}
            )
            records = [
                self.sent(self.pick(keys[40:])) for _ in range(self.pick([0, 3, 12]))
            ]
            responses += self.saved(load_seq, started_at, make_response_body(records))
        return tables | {"load_runs": runs, "announcement_responses": responses}

    def arguments(self):
        days = ["2026-10-18", "2026-10-24", "2026-10-25", "2026-10-28"] * 3 + [
            *(
                "2026-03-29",
                "2026-02-30",
                "2026-10-5",
                " 2026-10-25",
                "0000-01-01",
                "9999-12-31",
            ),
            *("", None),
        ]
        date_range = {"from_date": self.pick(days), "to_date": self.pick(days)}
        lookback = {"days_back": self.pick([0, 2, 7, -1, -5, 2_000_000_000])}
        feeds = self.pick(
            [None, None, "announcements", "stations", "all", "all", "All", ""]
        )
        return {"feeds": feeds} | self.pick(
            [{}, {}, date_range, date_range, lookback, date_range | lookback]
        )

    def sent(self, key):
        def to_json_value(name, value):
            if isinstance(value, list):
                return [
                    item and dict(to_json_field(*field) for field in item.items())
                    for item in value
                ]
            if "time" in name and value:
                return value.astimezone(
                    timezone(timedelta(hours=self.pick([0, 1, 2])))
                ).isoformat()
            return value

        def to_json_field(name, value):
            return name.removesuffix("_no").title().replace("_", ""), to_json_value(
                name, value
            )

        record = dict(to_json_field(*field) for field in self.announcement(key).items())
        overrides = [
            {"LocationSignature": None},
            {"AdvertisedTimeAtLocation": "okänd"},
            {"TimeAtLocation": ""},
            {"Zone": self.pick(["A", 1, 1.5, True])},
            {
                "WGS84Set": {
                    "ATPLevel": [[{"Deep": {"Deeper": [1, None, "x"]}}], []],
                    "Void": {},
                }
            },
        ]
        return record | self.pick([{}] * 8 + overrides)

    def saved(self, load_seq, fetched_at, body):
        variants = [
            json.dumps(json.loads(body), indent=1),
            body[:-3] + ',{"TrainAnnouncement":[{"Zone":"second result"}]}]}}',
            body[:-2],
            body + " and more",
            '{"RESPONSE":{"RESULT":[]}}',
            '{"RESPONSE":{"RESULT":[{}]}}',
            "<html></html>",
            None,
        ]
        row = {
            "load_seq": load_seq,
            "fetched_at": fetched_at,
            "http_status": self.pick([200] * 9 + [399, 400]),
            "body": self.pick([body] * 20 + variants),
        }
        return [row] * self.pick([1] * 8 + [0, 2])

    def stations(self):
        codes = [
            *dict.fromkeys(STATIONS),
            "Si",
            "Kg",
            *(f"N{index}" for index in range(25)),
        ]

        def make_station(code):
            lon = self.pick([13.5, 13.50001, 14, -179.9, 179.9, 200])
            lat = self.pick([55.4, 56, -90])
            point = f"POINT ({lon} {lat})"
            is_home = code in ("Srp", "Twin")
            return (
                code,
                "Skurup" if is_home else self.pick(["SKURUP", f"{code}by", None]),
                self.pick(
                    [point] * 9
                    + ["POINT(13.5 55.4)", "POINT (1.2.3 -)", "POINT EMPTY", None]
                ),
                self.pick([True, True, True, False, None]),
                False if is_home else self.pick([False] * 6 + [True, None]),
            )

        def make_api_record(code):
            code, name, point, advertised, deleted = make_station(code)
            return {
                "LocationSignature": self.pick([code] * 9 + [None]),
                "AdvertisedLocationName": name,
                "Geometry": self.pick([{"WGS84": point}] * 9 + [None]),
                "Advertised": advertised,
                "Deleted": deleted,
            } | self.pick(
                [
                    {},
                    *({"CountyNo": value} for value in ([12], [1, 12], [10], [], None)),
                ]
            )

        responses = []
        for load_seq in range(0, 90, 2):
            records = [
                make_api_record(self.pick([*codes[:20], "New"])) for _ in range(3)
            ]
            responses += self.saved(
                load_seq,
                parse_instant("2026-10-24 12:00+00:00"),
                make_response_body(records, "TrainStation"),
            )
        station_rows = [
            dict(zip(schemas.STATION_COLUMNS, make_station(code))) for code in codes
        ]
        return {"train_stations": station_rows, "station_responses": responses}
