"""Helpers for building small test datasets. All names, addresses and malformed payloads are synthetic."""

import json
import random
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from swapmeet.schemas import MATCH, OFFER
from swapmeet.sources.dataset import TABLE_SCHEMAS

NOON = datetime(2024, 3, 14, 12, tzinfo=UTC)
# Start offsets and change IDs just below a block boundary used by the running aggregates.
_FIRST_ID = 65_500


def minutes_after_noon(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def payload(**fields) -> bytes:
    return json.dumps(fields, ensure_ascii=False).encode()


def offer(guid, user_id, give, take) -> bytes:
    return payload(offerGuid=guid, userId=user_id, give=give, take=take)


def make_topic_rows(*payloads: bytes | None, first_offset: int = 0) -> list[tuple]:
    """Build records for a single partition, with consecutive offsets and timestamps one minute apart."""
    return [
        (0, offset, minutes_after_noon(offset), value)
        for offset, value in enumerate(payloads, first_offset)
    ]


def add_rows(folder: Path, **tables: list[tuple]) -> str:
    """Append one Parquet file to each given table and return the dataset path."""
    for name, rows in tables.items():
        table_dir, schema = folder / f"{name}.parquet", to_arrow_schema(
            TABLE_SCHEMAS[name]
        )
        table_dir.mkdir(parents=True, exist_ok=True)
        staging_path = table_dir / "_incoming"
        pq.write_table(
            pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            ),
            staging_path,
        )
        staging_path.rename(
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(folder)


def read_rows(folder: Path | str, name: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/{name}.parquet", columns=TABLE_SCHEMAS[name].names)
    return [tuple(row.values()) for row in table.to_pylist()]


def make_low_cardinality_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate low-cardinality tables so that ties, duplicates, nulls, hot keys and boundary values are common."""
    generator = _LowCardinalityGenerator(seed)
    return {
        "stored_offers": [generator.stored_offer(index) for index in range(240)],
        "stored_users": [generator.stored_user(index) for index in range(40)],
        "offer_topic": generator.topic(240, generator.offer_message),
        "match_topic": generator.topic(240, generator.match_message),
        "archive_lines": generator.archive(80),
        "user_changes": generator.redelivered(
            [generator.user_change(index) for index in range(330)]
        ),
        "mail_attempts": generator.redelivered(
            [generator.mail_attempt(index) for index in range(300)]
        ),
        "legacy_docs": [generator.legacy_document(index) for index in range(120)],
        "events": [
            (1, None),
            (1, None),
            (2**63 - 1, generator.time()),
            (-1, generator.time()),
        ],
    }


class _LowCardinalityGenerator:
    GOODS = [
        f"{brand} {noun}"
        for brand in ("acme", "zeta", "éclat", "Acme")
        for noun in ("saw", "tent", "kettle")
    ]
    BROKEN_PAYLOADS = [
        None,
        b"",
        b"[]",
        b"{}",
        b"12",
        b'{"give":"a',
        b'{"give":"\xff"}',
        b'{"take":"saw"} junk',
    ]

    def __init__(self, seed: int):
        self.chance = random.Random(seed)
        self.pick = self.chance.choice

    def time(self):
        day = self.pick([-45, -29, -14, -1, 0, 0, 0, 0, 1, 8, 16, 17])
        minute = self.pick([0, 0, 0, 0, 5, 10, 30, 60, 90, 720])
        return minutes_after_noon(day * 1440 + minute) + timedelta(
            microseconds=self.pick([0, 0, 0, 1, -1])
        )

    def guid(self):
        return self.pick(
            [None, "", "é", "😀", "￿", "hot", "hot", "hot"]
            + [f"g{self.chance.randrange(60)}"] * 16
        )

    def user(self):
        return self.pick(
            [None, 0, -1, 1 << 40] + [7] * 8 + [self.chance.randrange(1, 30)] * 12
        )

    def give(self):
        return self.pick(
            [None, "", " acme\t saw ", "ÉCLAT TENT", 'say "hi"\\\x01']
            + ["voucher"] * 8
            + self.GOODS
        )

    def take(self):
        edge_cases = [
            None,
            "",
            "(bad",
            "^ acme",
            "^acme saw$",
            "(?i)ACME",
            r"^\w+$",
            "acne saw",
            "zeta tnt",
            "vouchers",
        ]
        return self.pick(
            edge_cases
            + self.GOODS
            + [f"{self.pick(self.GOODS)}|voucher", "zeta (saw|tent)", "kettle"]
        )

    def contact(self):
        edge_cases = [None, "", " ", "no-at", " A@X.test ", "a@x.test", "a@b@Y.test"]
        email = self.pick(edge_cases + [f"u{self.chance.randrange(20)}@x.test"] * 4)
        return email, self.pick([None, "", "Zoë"]), self.pick([None, "100%s"])

    def offer(self):
        return self.guid(), self.user(), self.give(), self.take()

    def stored_offer(self, index):
        return (
            index * 3 - 40,
            *self.offer(),
            self.pick([None, self.time(), self.time()]),
        )

    def stored_user(self, index):
        return (
            index,
            self.pick([self.user(), index]),
            *self.contact(),
            self.pick([None, self.time()]),
        )

    def message(self, names, values):
        if self.chance.random() < 0.06:
            return self.pick(self.BROKEN_PAYLOADS)
        fields = {
            name: value
            for name, value in zip(names, values)
            if value is not None or self.chance.random() < 0.5
        }
        if self.chance.random() < 0.1:
            fields[self.pick([*names, "extra", "Give"])] = self.pick(
                ["12", 1.5, 10**20, True, [1], {"k": "v"}]
            )
        return payload(**fields)

    def offer_message(self):
        return self.message(OFFER.names, self.offer())

    def match_message(self):
        return self.message(
            MATCH.names, self.offer() + self.offer() + self.contact() + self.contact()
        )

    def redelivered(self, rows):
        rows = rows + self.chance.choices(rows, k=len(rows) // 5)
        return self.chance.sample(rows, len(rows))

    def topic(self, size: int, make_message: Callable[[], bytes | None]):
        positions = [
            (partition, _FIRST_ID + offset)
            for partition in range(3)
            for offset in range(size // 2)
        ]
        return self.redelivered(
            [
                (*pos, self.time(), make_message())
                for pos in self.chance.sample(positions, size)
            ]
        )

    def archive(self, size):
        lines = self.redelivered([self.match_message() for _ in range(size)])
        return [
            (f"f{index % 7}", index, self.time(), _decode_message(line))
            for index, line in enumerate(lines)
        ]

    def mail_attempt(self, index):
        message_key = (
            self.chance.randrange(3),
            _FIRST_ID + self.chance.randrange(25),
            self.pick(["stream", "db"]),
        )
        smtp_codes = [None, 250, 421, 499, 500, 550, 599, 600]
        return (
            index,
            *message_key,
            self.contact()[0],
            self.time(),
            self.chance.random() < 0.2,
            self.pick(smtp_codes),
        )

    def user_change(self, index):
        operation = self.pick(["upsert", "upsert", "delete"])
        return (
            _FIRST_ID + index,
            operation,
            self.chance.randrange(50),
            self.user(),
            *self.contact(),
            self.time(),
        )

    def legacy_document(self, index):
        doc_type = self.pick(["offer", "offer", "user", "other"])
        names = [
            "offerGuid",
            "userId",
            "offer_guid",
            "user_id",
            "give",
            "take",
            "email",
            "fname",
            "lname",
        ]
        new_schema_ids = self.pick(
            [None, self.guid(), f"new{self.chance.randrange(9)}"]
        ), self.pick([None, self.user()])
        return (
            index,
            doc_type,
            _decode_message(
                self.message(names, new_schema_ids + self.offer() + self.contact())
            ),
        )


def _decode_message(message: bytes | None) -> str:
    return (message or b"").decode(errors="replace")
