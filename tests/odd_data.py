"""Small synthetic datasets covering edge cases, including deliberately corrupted text.

Rows are sampled from a few keys, timestamps and fragments, so ties and key collisions are common.
"""

from __future__ import annotations

import gzip
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from cellmill.sources.datasets import SCHEMAS, dataset_path
from tests.helpers import make_arrow_table

LONGEST_KEY = "é" * 16383 + "k"
KEYS = [
    *("", "a", "A", " a", "a\n", "a.", "#a", "b", "k::1", "hot", "hot", "hot", "NULL"),
    *("é", "e\u0301", "ｚ", "😀", "ΟΔΟΣ", "οδος", "İ", "i\u0307", "a\x00"),
]
FRAGMENTS = [
    *(
        "",
        "x",
        "y",
        "Zż",
        "😀",
        " ",
        "A; b;A",
        '"',
        "\\",
        "\\E",
        "T::",
        ":",
        "%%",
        "\u2028",
    ),
    *("\r", "\n", "\t", ".", "..", "#", "##", "$", "$$", "|", ","),
]
TIMESTAMPS = [
    *(-(2**62), -1, 0, 5, 1_706_745_599_999, 1_706_745_600_000, 1_707_868_800_000),
    *(1_709_251_200_000, 1_709_769_600_000, 2**63 - 1),
]
COLUMNS = [
    *(
        ("m", "title"),
        ("m", "Title"),
        ("m", "year"),
        ("m", "authors"),
        ("c", "summary"),
    ),
    *(
        ("c", ""),
        ("cf", "cqA"),
        ("cf", "cqB"),
        ("h", "site"),
        ("007", "form"),
        ("new", "x"),
    ),
]
TITLES = ["A", "a", "Ż", "😀", "ｚ", "Alone", "category:x", "Category:"]

FEEDS = [
    (
        "catalog",
        "library",
        "HBASE_ROW_KEY,m:title,m:year,m:authors,c:summary",
        *[None] * 4,
    ),
    ("pairs", "library", "HBASE_ROW_KEY,cf:cq", "#", ".", None, True),
    ("notes", "library", "HBASE_ROW_KEY,cf:cqA,cf:cqB", "###", "...", None, None),
    (
        "holdings",
        "library",
        "h:a, h:b,HBASE_ROW_KEY,c ,m:x:y,h:b",
        "###",
        "$$$",
        None,
        True,
    ),
    (
        "tagged",
        "library",
        "HBASE_ROW_KEY,m:title,m:lang,m:year",
        "\n%%\n",
        "|",
        "::",
        None,
    ),
    ("loans", "circulation", "HBASE_ROW_KEY,l:site,l:event", "\n", ",", None, False),
    ("returns", "circulation", "HBASE_ROW_KEY,l:site,l:event", None, ",", None, False),
    ("syntax", "archive", "007:a,007,HBASE_ROW_KEY", "\\E[", "😀", "ż", None),
    ("idle", "archive", "HBASE_ROW_KEY,007:form", "\r\n", ";", None, None),
    ("no spec", "library", "", None, None, None, None),
    ("two keys", "library", "HBASE_ROW_KEY,HBASE_ROW_KEY,m", None, None, None, None),
    ("key only", "library", " HBASE_ROW_KEY ", "", None, None, None),
    ("blank entry", "library", "HBASE_ROW_KEY,", None, None, None, None),
    ("no marker", "library", "HBASE_ROW_KEY,m", None, None, "", None),
    ("lost", "Library", "HBASE_ROW_KEY,m", None, None, None, None),
]
FAMILIES = [
    *(
        ("library", "m", 5, None),
        ("library", "c", 1, None),
        ("library", "cf", None, None),
    ),
    *(
        ("library", "h", 0, 90),
        ("library", "007", None, 30),
        ("circulation", "l", 10, 365),
    ),
    ("archive", "007", 1, None),
]


def write_datasets(folder: str, rows: dict[str, list[tuple]]) -> str:
    """Write each dataset to ``folder`` as Parquet. Datasets missing from ``rows`` are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows.get(name, []), schema), dataset_path(folder, name)
        )
    return folder


def edge_case_datasets(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every dataset, keyed by dataset name."""
    generator = _DataGenerator(seed)
    return {
        "feeds": FEEDS,
        "table_families": FAMILIES,
        "table_regions": [
            (key, None) for key in ("a", "a.", "hot", "unused", "é", "ｚ")
        ],
        "drop_files": generator.drop_files(),
        "byte_files": generator.byte_files(),
        "upload_blocks": generator.upload_blocks(),
        "queue_records": generator.queue_records(),
        "revision_dumps": generator.revision_dumps(),
        "stored_cells": generator.writes(900)
        + [("hot", "r", f"q{n}", 5, "", 1) for n in range(2100)],
        "replica_cells": generator.writes(500),
        "read_requests": generator.read_requests(),
        "large_files": [(*file[:3], *file[4:]) for file in generator.drop_files()],
        "orders": [
            (-1, 7, "", 1.0, datetime(2024, 3, 10, 2, 30), " 1-HIGH "),
            (2, None, None, None, None, None),
            (3, None, "F", 2.0, datetime(1995, 12, 31, 23, 59), None),
        ],
    }


class _DataGenerator(random.Random):
    def arrival(self) -> datetime:
        return datetime(2024, 3, 9, 23, 30) + timedelta(hours=3 * self.randrange(12))

    def key(self) -> str:
        use_long_key = self.random() < 0.02
        return self.choice([LONGEST_KEY, LONGEST_KEY + "k"] if use_long_key else KEYS)

    def value(self) -> str:
        return "".join(self.choices(FRAGMENTS, k=self.randrange(3)))

    def record(self, field_sep: str, num_columns: int, key_position: int = 0) -> str:
        num_fields = self.choice([num_columns] * 6 + list(range(num_columns + 3)))
        return field_sep.join(
            self.key() if position == key_position else self.value()
            for position in range(num_fields)
        )

    def content(
        self, record_sep: str, field_sep: str, num_columns: int, key_position: int = 0
    ) -> str:
        records = [
            self.record(field_sep, num_columns, key_position)
            for _ in range(self.randrange(25))
        ]
        return record_sep.join(records) + record_sep * self.randrange(3)

    def drop_files(self) -> list[tuple]:
        files = [(None, "a\tb"), ("Catalog", "a\tb"), ("catalog", None), ("notes", "")]
        files += [("loans", "a,1,ż\n,2\na,,\n"), ("loans", "a,3")]
        for feed, _, spec, record_sep, field_sep, *_ in FEEDS:
            entries = spec.split(",")
            key_position = (
                entries.index("HBASE_ROW_KEY") if "HBASE_ROW_KEY" in entries else 0
            )
            layout = record_sep or "\n", field_sep or "\t", len(entries), key_position
            if feed not in ("loans", "idle"):
                files += [(feed, self.content(*layout)) for _ in range(9)]
        files += [files[0], *self.choices(files, k=25)]
        self.shuffle(files)
        return [
            (
                file_id,
                feed,
                "../same.gz",
                self.arrival(),
                self.choice(TIMESTAMPS[1:8:3]),
                content,
            )
            for file_id, (feed, content) in enumerate(files, -20)
        ]

    def byte_files(self) -> list[tuple]:
        files = [
            ("lines", "a.gz", None),
            ("lines", "b.gz", b""),
            ("legacy", "c.bin", b""),
        ]
        files += [("lines", "mark.txt", "\ufeff".encode()), ("other", "d.txt", b"k$v")]
        for _ in range(12):
            lines = (
                self.record("$", 2) + self.choice(["\n", "\r\n", "\r"])
                for _ in range(12)
            )
            text = self.choice(["", "\ufeff"]) + "".join(lines) + self.record("$", 2)
            plain = ("x.gz.txt", text.encode())
            compressed = ("_x.gz", gzip.compress(text.encode()))
            files.append(("lines", *self.choice([plain, compressed])))
            raw = bytes(self.choices(b"##$$\x00\xfe\xff\xc3a\n", k=60))
            files.append(
                ("legacy", "y.gz", self.choice([b"", b"\xef\xbb\xbf$1#"]) + raw)
            )
        return [
            (blob_id, kind, name, self.choice(TIMESTAMPS[:2]), payload)
            for blob_id, (kind, name, payload) in enumerate(files, -3)
        ]

    def upload_blocks(self) -> list[tuple]:
        texts = [
            self.content("###", "...", 3) + "#" * self.randrange(400) for _ in range(6)
        ]
        uploads = [
            "".join(texts[:5]) + "z...last",
            texts[5],
            "a...1###",
            "",
            "a...no separator",
        ]
        blocks = [(8, 0, b"g...1###h..."), (8, 2, b"2###"), (9, 1, b"late...start###")]
        for upload_id, text in enumerate(uploads):
            data, block_no = text.encode(), 0
            while data or not block_no:
                size = self.choice([0, 1, 1, 2, 3, 40] if b"#" in data[:900] else [900])
                blocks.append((upload_id, block_no, data[:size]))
                data, block_no = data[size:], block_no + 1
        rows = [
            (upload, number, self.arrival() + timedelta(hours=number), payload)
            for upload, number, payload in blocks
        ]
        return self.with_repeats(rows)

    def queue_records(self) -> list[tuple]:
        rows = [
            (
                record_id,
                self.choice([None, "", "desk", "Desk"]),
                self.arrival(),
                self.choice(TIMESTAMPS[:-1]),
                self.record("$$$", 5, 2) if self.random() < 0.95 else None,
            )
            for record_id in range(-10, 300)
        ]
        return self.with_repeats(rows)

    def revision(
        self, page_id: int, rev_id: int, title: str, categories: str, links: str
    ) -> str:
        timestamp = self.choice(
            ["2023-03-12T02:30:00Z", "1969-12-31T23:59:59Z", "2024-02-29T00:00:00Z"]
        )
        editor = self.choice(
            ["Ann 1", "ip:1 ip:1", "XBot 007", "Ż 1\r", "B " + "9" * 19]
        )
        lines = [
            f"REVISION {page_id} {rev_id} {title} {timestamp} {editor}",
            *(
                f"CATEGORY {categories}",
                "IMAGE",
                f"MAIN {links}",
                "TALK",
                "USER x",
                "USER_TALK",
            ),
            *(
                "OTHER",
                "EXTERNAL",
                "TEMPLATE",
                self.choice(["COMMENT", "COMMENT  a\rb\u2028"]),
            ),
            self.choice(["MINOR 0", "MINOR 1", "MINOR", "MINOR 1 ", "MINOR 01"]),
            self.choice(
                ["TEXTDATA 12", "TEXTDATA", "TEXTDATA ٣", "TEXTDATA -1", "TEXTDATA 5\r"]
            ),
        ]
        return "\n".join(lines)

    def revision_dumps(self) -> list[tuple]:
        corruptions = [
            *(("\nIMAGE", ""), ("\nIMAGE", "\nIMAGE\n"), ("REVISION", "\nREVISION")),
            *(
                ("\nTALK", "\ntalk"),
                ("\nUSER ", "\nUSER"),
                ("\nOTHER", "\nOTHER\nOTHER"),
            ),
            *(
                ("2024-02", "2023-02"),
                (":59Z", ":60Z"),
                ("T00", "T24"),
                ("Z ", "Z  "),
                ("Z ", " "),
            ),
            *(("REVISION ", "REVISION 00"), ("REVISION ", "REVISION " + "1" * 18)),
        ]
        records = []
        for _ in range(200):
            links = " ".join(
                self.choices([*TITLES[:5], "", "Dead"], k=self.randrange(5))
            )
            ids = self.choice([1, 1, 1, 2, 3]), self.randrange(120)
            record = self.revision(*ids, self.choice(TITLES), "c3  c3", links)
            records.append(
                record.replace(*self.choice(corruptions))
                if self.random() < 0.4
                else record
            )
        # A long path of linked pages, and a long chain of categories that ends in a cycle.
        path = [f"P{n}" for n in self.sample(range(40), 40)]
        for n in range(39):
            records.append(self.revision(100 + n, 1000 + n, path[n], "", path[n + 1]))
        for n in range(11):
            parents = f"c{n + 1} c{n}" if n < 10 else "c7 root"
            records.append(
                self.revision(200 + n, 2000 + n, f"Category:c{n}", parents, "")
            )
        contents = [
            "\n\n".join(records[n : n + 25]) + "\n\n"
            for n in range(0, len(records), 25)
        ]
        contents += [None, "", records[0] + "\n"]
        return [
            (dump_id, self.arrival(), self.choice(TIMESTAMPS[:3]), content)
            for dump_id, content in enumerate(contents, -2)
        ]

    def writes(self, count: int) -> list[tuple]:
        rows = [
            (
                self.key(),
                *self.choice(COLUMNS),
                self.choice(TIMESTAMPS),
                self.value(),
                load_id,
            )
            for load_id in self.choices([-1, 1, 2, 7], k=count)
        ]
        versions = [
            ("hot", "m", "lang", ts, self.choice("aaab"), 2) for ts in range(count // 2)
        ]
        return self.with_repeats(rows + versions)

    def read_requests(self) -> list[tuple]:
        keys = [*KEYS, None, "unknown"]
        timestamps = [*TIMESTAMPS, None, 100, 300, -(2**63)]
        return [
            (
                n,
                self.choice(["get", "scan"]),
                *self.choices(keys, k=2),
                self.choice(timestamps),
            )
            for n in range(-5, 300)
        ]

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows
