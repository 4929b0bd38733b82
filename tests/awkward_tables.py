"""Small edge-case tables for tests. All names, texts and malformed lines are synthetic."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pairlink import schemas

SCHEMAS = {
    "papers": schemas.PAPERS,
    "train_pairs": schemas.LABELLED_PAIRS,
    "test_pairs": schemas.LABELLED_PAIRS,
    "candidate_pairs": schemas.PAIRS,
    "citations": schemas.PAIRS,
    "paper_updates": schemas.PAPER_UPDATES,
    "submissions": schemas.SUBMISSIONS,
    "submission_citations": schemas.SUBMISSION_CITATIONS,
    "paper_lines": schemas.PAPER_LINES,
    "pair_lines": schemas.PAIR_LINES,
    "stop_words": schemas.STOP_WORDS,
}
ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

HUB_PAPER_ID = 7
UNKNOWN_PAPER_ID = 999_999

TOPICS = (
    ("gauge", "field", "lattice", "quark", "é-mode"),
    ("string", "brane", "dual", "bulk", "λ"),
    ("star", "halo", "dust", "orbit", "x2"),
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\t\n",
    "  gauge  field  ",
    "Gauge\tFIELD\vstring\fstar",
    "two\nlines\r\nand\rmore",
    'a "quoted"; title',
    '"',
    "back\\slash\\",
    '\\"; \\\\"',
    "no\u00a0break the",
    "#hash, it’s (not) clean",
    "gauge " * 50_000,
)

AUTHORS = (
    None,
    "",
    " , ",
    "A. One",
    "a. one , B. Two,A. ONE",
    "É. Three,\tB. Two",
    "é. three",
)
JOURNALS = (None, "", " ", "J.Alpha", "j.alpha ", "J.Beta", "\tJ.Beta")

RAW_ABSTRACTS = (
    None,
    "",
    "The of A.",
    "The gauge--field isn't the-lattice; a QUARK—string -dual- $x2=½$\n star's",
    "Cafe\u0301 É-MODE the\u00a0halo_dust",
)

PAPER_LINES = (
    None,
    "",
    "id;year;title;authors;journal;abstract",
    "1;1995;Title;A. One;J;text",
    "1;1995;Title;A. One;J;text",
    "0000000000000000000000007;;;;;",
    '"2";"";"a;b";"say \\"hi\\"";"back\\\\";"keep \\n \\x; this"',
    '3;1999; spaced ;mid"quote; "late;end"',
    '4;1999;"two\nlines";;;plain\nbreak\n',
    '5;1999;"unclosed;a;b;c',
    '5;1999;a;b;c;"ends escaped\\"',
    '5;1999;"closed"after;a;b;c',
    '5;1999;"doubled""quote";a;b;c',
    "5;1999;a;b;c",
    "5;1999;a;b;c;d;",
    ";;;;;",
    " 6;1999;a;b;c;d",
    "6\n;1999;a;b;c;d",
    "-6;1999;a;b;c;d",
    "٦;1999;a;b;c;d",
    "9223372036854775807;2147483647;a;b;c;d",
    "9223372036854775808;1999;a;b;c;d",
    "6;2147483648;a;b;c;d",
    "6;19 99;a;b;c;d",
    '8;2000;a;b;c;"' + 'long; \\" ' * 20_000 + '"',
)

PAIR_LINES = (
    None,
    "",
    ",",
    ",,",
    "# 1\t2",
    "source,target,label",
    "1,2",
    " 01 , 2 ",
    "1,2,",
    "1,2,1",
    " 1 ,002, 0.0 ",
    "1,2,1.00",
    "1,2,NaN",
    "1,2,1\n",
    "1,2,1,1",
    "1;2;1",
    "+1,2,1",
    "1,\t2,1",
    "1,9223372036854775808,1",
    "1\t2",
    " 001 \t 2 ",
    "2\t1",
    "3\t3",
    "1\t2\t",
    "1 2",
)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        fields = (column.split() for column in ddl.split(", "))
        schema = pa.schema(
            [(field, ARROW_TYPES[sql_type]) for field, sql_type in fields]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Build a three-topic dataset with a citation hub, duplicates, nulls and malformed values."""
    rng = random.Random(0)
    ids = [*range(-10, 85), 2**62]
    topic_by_id = {paper_id: TOPICS[paper_id % 5 % 3] for paper_id in ids}
    non_null_timestamps = (
        datetime(2004, 1, 1),
        datetime(2004, 1, 1, 23, 59, 59),
        datetime(2004, 3, 28, 2, 30),
    )
    timestamps = (None, *non_null_timestamps)

    def make_text(words: tuple[str, ...], length: int) -> str:
        # The last two terms always tie on frequency, and UTF-16 would sort them in reverse order.
        return rng.choice(["", " "]) + " ".join(
            [*rng.choices(words, k=length), "ｚ", "𝒵"]
        )

    def make_paper_fields(words: tuple[str, ...]) -> tuple:
        year = (
            None
            if rng.random() < 0.08
            else 1992 + 4 * TOPICS.index(words) + rng.randrange(5)
        )
        title = make_text(words, 3).title()
        authors = rng.choice(AUTHORS)
        journal = rng.choice(JOURNALS)
        return year, title, authors, journal, make_text(words, 12)

    def make_pairs(n: int) -> list[tuple]:
        rows = [(12, HUB_PAPER_ID, 1.0)] * (n // 3)
        while len(rows) < n:
            source, target = rng.choices(
                [*ids, *[HUB_PAPER_ID] * 25, *[None, UNKNOWN_PAPER_ID] * 4], k=2
            )
            target = source if rng.random() < 0.03 else target
            label = float(
                rng.random()
                < (0.8 if topic_by_id.get(source) == topic_by_id.get(target) else 0.03)
            )
            invalid_label = rng.choice([None, -1.0, 0.5, 2.0, float("nan")])
            rows.append(
                (source, target, invalid_label if rng.random() < 0.05 else label)
            )
        return [
            *rows,
            (None, None, None),
            (HUB_PAPER_ID, 12, 1.0),
            (12, HUB_PAPER_ID, 0.0),
        ]

    papers = [(paper_id, *make_paper_fields(topic_by_id[paper_id])) for paper_id in ids]
    for index, edge_case_text in enumerate(EDGE_CASE_TEXTS, start=30):
        papers[index] = (
            ids[index],
            2001,
            EDGE_CASE_TEXTS[index % 13],
            "A. One",
            None,
            edge_case_text,
        )
    for paper_id in (HUB_PAPER_ID, 12):
        papers[ids.index(paper_id)] = (
            paper_id,
            2002,
            *make_paper_fields(topic_by_id[paper_id])[1:],
        )
    papers.append((500, 1999, "In no pair", None, None, "unlisted words only"))

    updated_ids = [HUB_PAPER_ID, HUB_PAPER_ID, 1, 2, 3, UNKNOWN_PAPER_ID, 600, None]
    updates = [
        (
            n,
            rng.choice(updated_ids),
            rng.choice(timestamps),
            *make_paper_fields(TOPICS[0]),
        )
        for n in range(40)
    ]
    updates += [*updates[:5], (40, 4, None, None, None, None, None, None)]

    abstracts = [
        *RAW_ABSTRACTS,
        *(f"The {make_text(words, 12)}." for words in TOPICS * 2),
    ]
    abstracts += abstracts[-1:] * 5

    train_pairs = make_pairs(600)
    file_kinds = ("labelled", "candidate", "network", "Labelled")
    lines = [(kind, line) for kind in file_kinds for line in PAIR_LINES]
    lines += [
        ("labelled", f"{row[0]},{row[1]},{rng.choice('01')}")
        for row in train_pairs[::7]
    ]

    return {
        "papers": papers,
        "train_pairs": train_pairs,
        "test_pairs": make_pairs(200),
        "candidate_pairs": [row[:2] for row in make_pairs(400)],
        "citations": [
            row[:2] for row in make_pairs(4000) + train_pairs[::2] if row[2] == 1
        ],
        "paper_updates": updates,
        "submissions": [
            (n, (2003, 1998, None)[n % 3], "On Gauge", None, None, abstract)
            for n, abstract in enumerate(abstracts)
        ],
        "submission_citations": [
            (rng.choice([*range(12), None, UNKNOWN_PAPER_ID]), row[1])
            for row in make_pairs(600)
        ],
        "paper_lines": list(enumerate(PAPER_LINES)),
        "pair_lines": [
            (n, kind, rng.choice(timestamps), line)
            for n, (kind, line) in enumerate(lines)
        ],
        "stop_words": [("the",), ("of",), ("a",), ("dust",), ("",)],
    }
