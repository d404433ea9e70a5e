"""Small synthetic tables of edge-case rows, skewed so that one hot key holds about a third of the rows."""

from __future__ import annotations

import json
import random
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from brookmill.sources.dataset import SCHEMAS
from tests import wire
from tests.support import arrow_table, message

ABSENT = object()
START = datetime(2024, 2, 28, 22, 30, tzinfo=UTC)
START_MILLIS = int(START.timestamp()) * 1000
TEXTS = ["a", "A", "a ", "", 'say "hi" \\', "Ωμέγα", "\U0001f600", "～"]

# Synthetic payloads that are deliberately malformed.
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"17",
    b"null",
    b'[{"userid": "a", "id": 1}]',
    b'{"userid": "a", "client_id": "a", "id": 1',
    b'{"userid": "a", "client_id": "a", "id": 1} trailing',
    b'{"userid": "a", "id": 1}{"userid": "b"}',
    b"{'userid': 'a', 'id': 1}",
    b'{"userid": "\xff\xfe", "id": 1}',
    b"\x1f\x8b\x08\x00\xc3\x28",
]

USER_SCHEMAS = {
    1: [("name", "string"), ("age", "int")],
    2: [("name", "string"), ("age", "int"), ("email", ["null", "string"])],
    3: [
        ("country", "string"),
        ("email", ["null", "string"]),
        ("age", "int"),
        ("name", "string"),
    ],
    4: [("name", "string"), ("age", "string")],
    7: [("full_name", "string"), ("age", "int")],
}


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    builder = _EdgeCaseBuilder(seed)
    for table, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(getattr(builder, table)(), schema),
            output_dir / f"{table}.parquet",
        )


class _EdgeCaseBuilder(random.Random):
    def mostly(self, default: object, *edge_cases: object) -> object:
        return self.choice(edge_cases) if self.random() < 0.15 else default

    def skewed(self, hot_key: object, other_keys: Sequence) -> object:
        return hot_key if self.random() < 0.4 else self.choice(other_keys)

    def number(self, low: int, high: int) -> object:
        return self.mostly(
            self.randint(low, high),
            None,
            ABSENT,
            "7",
            7.5,
            True,
            2**31,
            -(2**31),
            low - 1,
            high + 1,
        )

    def text(self) -> object:
        return self.mostly(self.choice(TEXTS), None, ABSENT, 12, False)

    def record(self, **fields: object) -> dict:
        return {name: value for name, value in fields.items() if value is not ABSENT}

    def topic(
        self, name: str, make_payload: Callable[[], object], count: int, hours: int = 6
    ) -> list[tuple]:
        payloads = [make_payload() for _ in range(count)]
        payloads += self.sample(payloads, count // 10) + MALFORMED_PAYLOADS
        self.shuffle(payloads)
        offsets = {0: 0, 1: 5, 2: 2**33}
        rows = []
        for payload in payloads:
            partition = self.skewed(0, [0, 1, 2])
            offsets[partition] += self.mostly(1, 2, 10)
            key = self.skewed(
                b"rig", [None, b"", b"\xff", *(b"k%d" % i for i in range(25))]
            )
            sent_at = START + timedelta(milliseconds=self.randrange(hours * 3_600_000))
            rows.append(
                message(
                    offsets[partition],
                    payload,
                    partition=partition,
                    topic=name,
                    key=key,
                    sent=sent_at,
                )
            )
        return rows

    def viewing_messages(self) -> list[tuple]:
        def make_event() -> dict:
            time = (START + timedelta(minutes=15 * self.randrange(150))).strftime(
                "%Y-%m-%dT%H:%M:%S"
            )
            edge_times = [
                "2024-02-30T10:00:00",
                "2024-03-01T24:00:00",
                "1969-12-31T23:59:59.5",
                "",
                None,
                ABSENT,
            ]
            return self.record(
                userid=self.skewed("guest", [*TEXTS, None, ABSENT]),
                user_location=self.mostly("north", "North", None, ""),
                channelid=self.number(1, 3),
                genre=self.mostly("drama", "", None),
                lastactive=self.mostly(
                    time + self.choice(["", "", ".000001"]),
                    f" {time}",
                    f"{time}Z",
                    *edge_times,
                ),
                title=self.text(),
                watchfrequency=self.number(2, 11),
                etags=self.text(),
                UserId=self.mostly(ABSENT, "other"),
            )

        return self.topic(
            "viewing",
            lambda: self.mostly(make_event(), {}, {"player": {"muted": True}}),
            400,
        )

    def sensor_messages(self) -> list[tuple]:
        def make_reading() -> dict:
            event_time = START + timedelta(
                minutes=5 * self.randrange(90), seconds=self.mostly(0, 1)
            )
            time = event_time.strftime("%Y-%m-%d %H:%M:%S")
            return self.record(
                client_id=self.skewed("node-default", [*TEXTS, None, ABSENT, 5]),
                timestamp=self.mostly(
                    time,
                    f"{time}.5",
                    f"{time}\n",
                    "1970-01-01 00:00:07",
                    17,
                    None,
                    ABSENT,
                ),
                humidity=self.number(0, 120),
                temperature=self.number(0, 60),
                pressure=self.number(0, 1600),
                pitch=self.text(),
                roll="1.5",
                yaw="2.5",
                count=self.number(0, 9),
            )

        return self.topic("sensor", make_reading, 500)

    def telemetry_messages(self) -> list[tuple]:
        def make_sample() -> dict:
            speed = self.choice(["0", "0.0", str(self.randrange(1, 2600) / 10)])
            return self.record(
                value=self.mostly(
                    speed,
                    "260",
                    "260.1",
                    "-3",
                    "NaN",
                    "12,5",
                    "1e3",
                    "5.",
                    " 5",
                    "true",
                    "",
                    8,
                    None,
                ),
                time=self.mostly(
                    START_MILLIS + 60_000 * self.randrange(400),
                    -1,
                    "5",
                    None,
                    ABSENT,
                    START_MILLIS + 1,
                ),
                dataType=self.mostly("DOUBLE", "INT32", "BOOLEAN", "double", ABSENT),
            )

        def make_upload() -> dict:
            names = [
                "Vehicle.Speed",
                "Vehicle.Battery.Charge",
                "Vehicle.Gear",
                "Vehicle.Door.Open",
                "vehicle.speed",
            ]
            signals = {
                name: self.mostly(
                    [
                        self.mostly(make_sample(), None)
                        for _ in range(self.randint(1, 3))
                    ],
                    None,
                    [],
                )
                for name in self.sample(names, 3)
            }
            index = self.skewed(99, range(40))
            # Consecutive vehicles share a unit ID, forming chains of ten; one unit ID variant matches a vehicle name.
            unit_id = self.mostly(
                f"u{index // 10}-{index + self.randint(0, 1)}",
                "",
                None,
                ABSENT,
                f"v{index + 1}",
            )
            dimensions = {
                "TestVehicle.virtualId": unit_id,
                "TestVehicle.tenantId": self.mostly("t", "T", None, ABSENT),
            }
            return self.record(
                campaignName=self.text(),
                vehicleName=self.mostly(f"v{index}", "", None, ABSENT),
                eventId=self.mostly(str(self.randrange(5)), None),
                collectionEventTime=self.mostly(
                    START_MILLIS + self.randrange(12) * 1_200_123, -5, "5", 1.5, ABSENT
                ),
                dimensions=self.mostly(self.record(**dimensions), None, ABSENT),
                signals=self.mostly(signals, None, {}, ABSENT),
            )

        rows = self.topic("vehicle_telemetry", make_upload, 600)
        return rows + self.sample(rows, 40) + rows[:1] * 200

    def person_messages(self) -> list[tuple]:
        def make_person() -> dict:
            return {
                "id": self.skewed(7, [None, 0, -1, 2**31 - 1, *range(1, 20)]),
                "firstname": self.choice([*TEXTS, None]),
                "middlename": self.mostly("", None, "x" * 300),
                "lastname": self.choice(TEXTS),
                "dob_year": self.mostly(1990, None, 0, -(2**31)),
                "dob_month": self.randint(0, 12),
                "gender": self.choice(["F", "M", None]),
                "salary": self.mostly(self.randrange(99_999), None, 0, -5),
            }

        def make_json_payload() -> dict:
            salary = self.choice([1000, 10.25, -0.0, 2**32, "5", "NaN", ABSENT])
            overrides = {"salary": salary, "dob_month": self.number(1, 12)}
            return self.record(**{**make_person(), **overrides})

        return [
            *self.topic("person_json", make_json_payload, 80, hours=1),
            *self.topic(
                "person_avro",
                lambda: self.damaged(
                    wire.encode_avro_record(wire.PERSON_AVRO, make_person())
                ),
                80,
            ),
            *self.topic(
                "person_protobuf",
                lambda: self.damaged(wire.protobuf_person(make_person())),
                80,
            ),
            *self.topic("person_other", make_json_payload, 5),
        ]

    def damaged(self, payload: bytes) -> bytes:
        return self.mostly(
            payload,
            payload[: self.randint(0, len(payload))],
            payload + b"\x78\x01",
            b"\x07" + payload,
        )

    def user_messages(self) -> list[tuple]:
        def make_json_payload() -> dict:
            version = self.choice([1, 2, 5, 9])
            return self.record(
                schemaVersion=self.mostly(version, "1", 1.5, None, ABSENT),
                id=self.mostly(
                    self.randrange(99), 3.0, 3.5, "3", True, [3], None, ABSENT
                ),
                name=self.text() if version < 9 else ABSENT,
                Name=self.mostly(ABSENT, {"first": "a"}),
                age=str(self.randrange(99)) if version == 5 else self.number(0, 99),
                email=self.choice([None, ABSENT]) if version > 1 else ABSENT,
                country=self.mostly("far", None) if version > 2 else ABSENT,
            )

        def make_avro_payload() -> bytes:
            version = self.choice(list(USER_SCHEMAS))
            name = self.choice(TEXTS)
            age = self.randint(-1, 200)
            user = {
                "name": name,
                "full_name": name,
                "age": str(age) if version == 4 else age,
                "country": "far",
            }
            body = wire.encode_avro_record(
                USER_SCHEMAS[version],
                {**user, "email": self.choice([None, "", "mail"])},
            )
            return self.damaged(
                b"\0" + self.mostly(version, 0, 6, 2**32 - 1).to_bytes(4) + body
            )

        return self.topic("user_json", make_json_payload, 200) + self.topic(
            "user_avro", make_avro_payload, 200
        )

    def user_schemas(self) -> list[tuple]:
        return [
            (version, wire.avro_schema(fields))
            for version, fields in USER_SCHEMAS.items()
        ]

    def signal_catalog(self) -> list[tuple]:
        return [
            ("Vehicle.Speed", "DOUBLE", "km/h", 0.0, 260.0),
            ("Vehicle.Battery.Charge", "DOUBLE", None, None, 100.0),
            ("Vehicle.Door.Open", "BOOLEAN", None, None, None),
            ("Vehicle.Range", "INT32", "km", 0.0, None),
        ]

    def landing_lines(self) -> list[tuple]:
        def make_zipcode_line() -> str:
            record = self.record(
                RecordNumber=self.number(1, 99),
                Zipcode=self.randrange(999),
                City=self.text(),
                Lat=self.choice(
                    [
                        17.96,
                        -0.0000005,
                        1.2345675,
                        3,
                        0,
                        10_000,
                        "17.96",
                        True,
                        None,
                        ABSENT,
                    ]
                ),
                Decommisioned=self.mostly(False, True, "true", 1, None),
                Area=self.choice([1, 2.5, ABSENT]),
                Closed=self.choice([None, ABSENT]),
                Tags=self.choice([[], [1], None]),
                Owner=self.choice([{}, {"a": 1}]),
            )
            invalid_lines = ["", "  ", '{"City": "cu', "[]", '[{"Zipcode": 1}]']
            return self.mostly(json.dumps(record, ensure_ascii=False), *invalid_lines)

        def make_staff_line() -> str:
            number = self.mostly("12", "", "+3", "-4", " 5", "1.5", "n/a", "2147483648")
            fields = [
                number,
                self.choice(TEXTS),
                "",
                ' "b" ',
                "1990",
                number,
                "F",
                "100",
                "surplus",
            ]
            return self.mostly(
                "\t".join(fields[: self.mostly(8, 1, 7, 9)]), "", "\t\t", "  "
            )

        people = [
            "a,1",
            '"b, c",2',
            '"d \\"e\\"",3',
            " f , 4",
            ",5",
            "g,",
            "h",
            "i,6,7",
            ",",
            "",
        ]
        line_factories = {
            "people": lambda: self.choice(people),
            "zipcodes": make_zipcode_line,
            "staff": make_staff_line,
            "words": lambda: " ".join(
                self.skewed("the", [*TEXTS, "a\tb", "a b"])
                for _ in range(self.randrange(6))
            ),
        }
        rows = []
        for folder, make_line in line_factories.items():
            for file_no in range(3):
                lines = (["", "name,age"] if folder == "people" else []) + [
                    make_line() for _ in range(40)
                ]
                rows += [
                    (f"{folder}/{file_no}", line_no, folder, line)
                    for line_no, line in enumerate(lines, 1)
                ]
        self.shuffle(rows)
        return rows

    def documents(self) -> list[tuple]:
        words = [*TEXTS, "a\nb", "a\rb", *(f"w{i}" for i in range(30))]
        return [
            (doc_id, self.mostly(" ".join(self.choices(words, k=6)), None, "", "\n"))
            for doc_id in range(40)
        ]

    def record_updates(self) -> list[tuple]:
        return [
            (
                self.skewed("hot", ["1", "01", "2", "3", " ", "", None]),
                self.choice(["2024-03-01", "2024-03-02", "01", "a/b=c%20 d", "", None]),
                self.mostly(
                    f"2024-03-0{self.randint(1, 4)}T00:00:00.000000Z", None, ""
                ),
                self.choice([*TEXTS, None]),
                self.choice([1, 2, 10]),
            )
            for _ in range(200)
        ] + [(None, "2024-03-01", None, None, 4)]

    def record_changes(self) -> list[tuple]:
        # Use a separate RNG so the rows generated for the other tables are unaffected.
        rng = _EdgeCaseBuilder(2)
        rows = [
            (
                i,
                key if i % 3 else f"new{i % 12}",
                *values,
                rng.choice([True, False, None]),
                batch + 8,
            )
            for i, (key, *values, batch) in enumerate(rng.record_updates()[:90])
        ]
        return rows + rows[:5]

    def employees(self) -> list[tuple]:
        return [
            (
                employee_id,
                self.choice([*TEXTS, None]),
                self.choice(
                    ["Architect", "Architect", "architect", "Architect ", "", None]
                ),
                self.choice(["p", "P", None]),
                self.mostly({"city": self.choice(["c", None]), "country": "far"}, None),
                self.choice([49_999, 50_000, 2**31 - 1, None]),
            )
            for employee_id in [*range(-4, 30), 2**40]
        ]

    def employee_commits(self) -> list[tuple]:
        rows = [
            (
                commit_id,
                self.skewed(1, [None, None, 999, 2**40, *range(-2, 15)]),
                self.choice(["p", "P", "", None]),
                datetime(2024, self.choice([1, 7, 12]), 1, tzinfo=UTC)
                - timedelta(seconds=self.randint(0, 1)),
                self.mostly(self.randrange(50), None, 2**31 - 1),
                self.choice([*TEXTS, None]),
            )
            for commit_id in range(600)
        ]
        return rows + self.sample(rows, 30) + rows[:1] * 200

    def purchases(self) -> list[tuple]:
        def make_purchase(purchase_id: int) -> tuple:
            start_date = self.choice(
                [date(2023, 12, 25), date(2024, 2, 25), date(2024, 10, 20)]
            )
            day = start_date + timedelta(self.randrange(14))
            return (
                purchase_id,
                self.skewed(1, [None, *range(2, 150)]),
                self.skewed("north", ["North", "north ", "a/b", "100%", "", None]),
                self.mostly(day, None),
                self.mostly(
                    Decimal(self.choice(["0.00", "9.99", "-9.99", "20.01"])),
                    None,
                    Decimal("9999999999.99"),
                ),
                datetime(day.year, day.month, day.day, tzinfo=UTC),
            )

        return [
            make_purchase(purchase_id)
            for purchase_id in self.sample(range(2**33, 2**33 + 5000), 500)
        ]
