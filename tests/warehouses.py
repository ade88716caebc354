"""Small test warehouses. All rows, including the malformed lines, are synthetic."""

from __future__ import annotations

import random
from datetime import timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from basketweave.sources.warehouse import SCHEMAS, table_path
from tests.helpers import utc_timestamp

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "decimal(10,2)": pa.decimal128(10, 2),
}

PLAIN_ITEMS = [f"item{n}" for n in range(150)]
EDGE_CASE_ITEMS = [
    *(
        "",
        " ",
        "Item5",
        " item5",
        "item5 ",
        "item005",
        "item1000",
        "gift card",
        "a\tb",
        "a\vb",
        "a\fb",
    ),
    *("café", "café", "no break", "next\u0085line", "￮", "\U0001f34b", "item٣"),
    *('"quoted"', "back\\slash", "nul\x00", "x" * 300),
]
UNWRITABLE_ITEMS = [None, "a|b", "item5\n", "c\r"]
# Timestamps at and 1 microsecond either side of day, week, month, half-life and counting window boundaries.
BOUNDARY_TIMESTAMPS = [
    utc_timestamp(date_str) + timedelta(microseconds=offset)
    for date_str in (
        "2025-03-03",
        "2025-03-10",
        "2025-03-31",
        "2025-04-01",
        "2025-04-07",
        "2025-04-17",
        "2025-05-01",
    )
    for offset in (-1, 0, 1)
]
DELAYS = [
    *(
        timedelta(minutes=minutes)
        for minutes in (0, 0, 0, 1, 5, 20, 30, 60, -90, 1500, 2880, 9000)
    ),
    timedelta(minutes=30, microseconds=1),
    timedelta(minutes=60, microseconds=1),
]


def write_warehouse(folder, tables):
    for name, rows in tables.items():
        columns = [column.split(" ") for column in SCHEMAS[name].split(", ")]
        schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(str(folder), name)
        )
    return str(folder)


def empty_tables():
    return {name: [] for name in SCHEMAS}


def edge_case_tables(seed):
    generator = EdgeCaseGenerator(seed)
    return {name: getattr(generator, name)() for name in SCHEMAS}


def sparse_tables(seed):
    """Return edge-case tables with downsampled facts, so recommendation lists are short and many items are unsold."""
    tables = edge_case_tables(seed)
    rng = random.Random(seed)
    dimension_tables = ("products", "stores", "part")
    return {
        name: rows if name in dimension_tables else rng.sample(rows, len(rows) // 8)
        for name, rows in tables.items()
    }


class EdgeCaseGenerator(random.Random):
    """Generate random tables with many nulls, ties, duplicates, boundary timestamps and edge-case names."""

    def maybe(self, value):
        return None if self.random() < 0.07 else value

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows

    def instant(self):
        if self.random() < 0.3:
            return self.choice(BOUNDARY_TIMESTAMPS)
        return utc_timestamp("2025-02-20") + timedelta(hours=self.randrange(75 * 24))

    def item(self):
        return self.choice(
            self.choice(
                [PLAIN_ITEMS[:8]] * 3
                + [PLAIN_ITEMS[:60], EDGE_CASE_ITEMS + UNWRITABLE_ITEMS]
            )
        )

    def items(self):
        """Return nearby items from a circular range, to produce item clusters and substitutes, plus random items."""
        start = self.randrange(40)
        related_items = [
            PLAIN_ITEMS[10 + (start + offset) % 40]
            for offset in self.sample(range(6), self.randrange(6))
        ]
        items = related_items + [self.item() for _ in range(self.randrange(4))]
        self.shuffle(items)
        return items

    def shopper(self):
        return self.maybe(
            self.choice(
                [1, 1, self.randrange(25), self.randrange(25), self.randrange(25)]
            )
        )

    def baskets(self):
        item_lists = [self.maybe(self.items()) for _ in range(400)]
        item_lists += [
            PLAIN_ITEMS,
            PLAIN_ITEMS[5:] + ["item5"],
            ["item5", "item1", None] * 70,
            ["g", "g"],
            [None, None],
        ]
        item_lists += [items + [self.item()] for items in item_lists[:80] if items]
        rows = []
        for basket_id, items in enumerate(item_lists):
            ordered_at = self.instant()
            store_id = self.maybe(self.choice([1, 1, 2, 3, 4, 999]))
            shopper_id = self.shopper()
            timestamps = (self.maybe(ordered_at), ordered_at + self.choice(DELAYS))
            rows.append((basket_id - 3, shopper_id, store_id, *timestamps, items))
        return rows

    def basket_lines(self):
        lines = [
            "",
            "   ",
            "|||",
            "0",
            "1|a|",
            "7|a||",
            "3||c",
            "|d|e",
            " 5|f|f ",
            "\t6|g|g\v",
            "8;a;b",
            "9|a|A",
        ]
        lines.append("|".join(["long", *PLAIN_ITEMS, "item7"]))
        for _ in range(250):
            items = [item for item in self.items() if item not in UNWRITABLE_ITEMS]
            lines.append(
                "|".join([str(self.randrange(200)), *items])
                + self.choice(["", "", "", "|", "||", " "])
            )
        file_names = ["big.txt", "big.txt", "big.txt1", "007", "a b=c%20[d].txt"]
        return [
            (1000 - n, self.choice(file_names), n + 1, self.instant(), line)
            for n, line in enumerate(self.with_copies(lines))
        ]

    def count_lines(self):
        edge_case_counts = [
            "0",
            "-4",
            "+6",
            "007",
            "3",
            "1x",
            "1.0",
            "1e3",
            "٣",
            str(2**63),
            str(-(2**63)),
            str(2**53 + 1),
        ]
        rows = []
        for _ in range(250):
            a, b = (self.choice([self.item(), self.choice(PLAIN_ITEMS)]) for _ in "ab")
            if a in UNWRITABLE_ITEMS or b in UNWRITABLE_ITEMS:
                continue
            a = self.choice([a, a, "item5"])
            base_cnt = self.randrange(1, 5)
            for folder, cnt in (
                ("pairs", 2 * base_cnt + self.choice([0, 0, 2])),
                ("stripes", base_cnt),
                ("old 1", base_cnt),
            ):
                line = self.choice(
                    [f"{a} {b}\t{cnt}"] * 8
                    + [
                        f" {b}\v{a}  {cnt}\f",
                        f"{a} {b}\t{self.choice(edge_case_counts)}",
                        f"{a} {a}\t2",
                        a,
                        "",
                        " \t",
                    ]
                )
                file_name = self.choice(
                    ["part-r-00000"] * 4
                    + ["part-r-00001", "part-r-00000.copy", "Part-1", "notes"]
                )
                rows.append((folder, file_name, line))
        rows += [
            ("pairs", "part-9", f"huge one\t{2**63 - 2}"),
            ("stripes", "part-9", f"huge one\t{2**63 - 1}"),
        ]
        return [
            (n, folder, file_name, n + 1, line)
            for n, (folder, file_name, line) in enumerate(self.with_copies(rows))
        ]

    def order_entries(self):
        rows = []
        for order_id, items in enumerate(
            [self.items() for _ in range(350)] + [PLAIN_ITEMS, ["item0", "item1"] * 90]
        ):
            shopper_id = self.shopper()
            ordered_at = self.instant()
            for item in items:
                quantity = self.maybe(self.choice([1, 1, 1, 2, 3, 0, -1, 50_000]))
                timestamps = self.maybe(
                    ordered_at + self.choice(DELAYS)
                ), ordered_at + self.choice(DELAYS)
                rows.append(
                    (
                        len(rows),
                        self.maybe(order_id),
                        shopper_id,
                        1,
                        item,
                        quantity,
                        *timestamps,
                    )
                )
        return self.with_copies(rows)

    def basket_changes(self):
        rows = []
        for change_id in range(150):
            change_kind = self.choice(
                ["upsert", "upsert", "upsert", "delete", "delete", "comment", "DELETE"]
            )
            basket_id = self.choice(
                [self.randrange(40), self.randrange(9000, 9010), 400, 402]
            )
            items = self.maybe(self.items()) if change_kind == "upsert" else None
            rows.append(
                (
                    change_id,
                    basket_id,
                    change_kind,
                    self.choice(BOUNDARY_TIMESTAMPS[:6]),
                    self.instant(),
                    items,
                )
            )
        return self.with_copies(rows)

    def advice_requests(self):
        rows = []
        for request_id in range(400):
            item = self.choice(
                [self.item()] * 9
                + ["item999", "item" + "0" * 30 + "5", "item" + "9" * 24, "item-1"]
            )
            requested_at = self.choice(
                [self.instant(), self.choice(BOUNDARY_TIMESTAMPS)]
            ) + self.choice(DELAYS)
            shopper_id = self.shopper()
            picked_item = self.maybe(self.item())
            rows.append(
                (
                    request_id,
                    shopper_id,
                    item,
                    picked_item,
                    self.maybe(requested_at),
                    self.instant(),
                )
            )
        return self.with_copies(rows)

    def erasure_requests(self):
        return [(shopper_id,) for shopper_id in (1, 3, 3, 7, None, 9999)]

    def open_carts(self):
        item_lists = [self.maybe(self.items()) for _ in range(40)] + [PLAIN_ITEMS[3:]]
        return [
            (cart_id, self.shopper(), items) for cart_id, items in enumerate(item_lists)
        ]

    def products(self):
        successors = {f"item{n}": f"item{n + 1}" for n in range(20, 31)}
        successors |= {
            "item1": "item2",
            "item2": "item1",
            "item3": "item1",
            "item4": "item4",
        }
        successors |= {"item6": "gone", "": "item7"}
        return [
            (
                item,
                self.maybe(f"product {n % 50}"),
                self.maybe(["bread", "Bread", "", "dairy", "fruit"][n // 12 % 5]),
                self.maybe(f"brand {n % 3}"),
                self.maybe(
                    self.choice(
                        [
                            Decimal("0"),
                            Decimal("1.99"),
                            Decimal("-0.01"),
                            Decimal("99999999.99"),
                        ]
                    )
                ),
                self.maybe(self.random() < 0.85),
                successors.get(item),
            )
            for n, item in enumerate(
                PLAIN_ITEMS[:70]
                + EDGE_CASE_ITEMS[::2]
                + ["unsold 1", "unsold 2", "unsold 3"]
            )
        ] + [("alone", None, "rarities", None, None, True, None)]

    def stores(self):
        return [
            (1, "one", "north", "web"),
            (2, None, "north", None),
            (3, "three", None, "depot"),
            (4, "", "unknown", ""),
        ]

    def lineitem(self):
        return self.with_copies(
            [(self.randrange(60), self.maybe(self.randrange(22))) for _ in range(400)]
        )

    def part(self):
        return [(key, self.maybe(f"Brand#{key % 11}")) for key in range(20)]

    def events(self):
        return [
            (
                self.shopper(),
                self.maybe(self.choice(["view", "view", "click", "View", ""])),
            )
            for _ in range(600)
        ]
