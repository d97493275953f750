"""CSV exports against Python's csv module, with files cut into many small splits."""

from __future__ import annotations

import csv
import io
import os
import random

import pytest

from folio.sources.exports import read_export_csv, rejected_exports


@pytest.fixture()
def small_splits(spark):
    """Files are read in pieces of 40 bytes, so that records and quotes cross them."""
    keys = {"spark.sql.files.maxPartitionBytes": "40", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def write(folder: str, name: str, text: str) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(text.encode("latin-1"))


def records(text: str) -> list[tuple[int, list[str], str]]:
    """First line, fields and text of every record that is no empty line."""
    lines = text.split("\n")
    taken: list[str] = []

    def feed():
        for line in lines:
            taken.append(line)
            yield line + "\n"

    found, at = [], 1
    for fields in csv.reader(feed()):
        raw = "\n".join(taken).removesuffix("\r")
        if raw:
            found.append((at, fields, raw))
        at += len(taken)
        taken.clear()
    return found


def random_export(draw: random.Random, columns: list[str]) -> str:
    pieces = ["a", "é", " ", 'x" y', "12", ""]
    quoted = ["a", ",", "\n", '""', "é,", "\n\n", '"",""', ""]

    def field() -> str:
        if draw.random() < 0.4:
            return '"' + "".join(draw.choices(quoted, k=draw.randint(0, 5))) + '"'
        return draw.choice(pieces)

    rows = [",".join(field() for _ in range(draw.choice([1, 2, 3, 3, 3, 3, 4, 6]))) for _ in range(40)]
    return "\n".join([",".join(columns), *rows, ""])


def test_rows_and_rejects_are_all_records(spark, scratch, small_splits):
    draw = random.Random(4)
    kept, rejected = [], []
    for i in range(6):
        columns = ["k", "Title", "n"]
        draw.shuffle(columns)
        text = random_export(draw, columns)
        name = f"in/part {i}+%.csv"
        write(scratch, name, text)
        (_, header, _), *rows = records(text)
        for line, fields, raw in rows:
            if len(fields) > len(header):
                rejected.append((name[3:], line, len(header), len(fields), raw))
            else:
                value = dict(zip(header, fields, strict=False))
                kept.append(tuple(value.get(c) or None for c in ("k", "Title", "n")))
    read = read_export_csv(spark, f"{scratch}/in").select("k", "Title", "n")
    assert sorted(map(tuple, read.collect()), key=repr) == sorted(kept, key=repr)
    assert sorted(map(tuple, rejected_exports(spark, f"{scratch}/in").collect())) == sorted(rejected)
    assert len(rejected) > 20 and any("\n" in r[4] for r in rejected)


def test_quotes_inside_a_field_protect_no_comma(spark, scratch):
    write(scratch, "in/a.csv", 'a,b,c\r\n5" x,1,2,3,4" y\r\n\r\n1,"2\r\n,",3\r\n')
    write(scratch, "in/b.csv", "b,a\n2,1\n2,1,\n")
    assert sorted(map(tuple, read_export_csv(spark, f"{scratch}/in").collect())) == [("1", "2", None), ("1", "2\r\n,", "3")]
    assert sorted(map(tuple, rejected_exports(spark, f"{scratch}/in").collect())) == [
        ("a.csv", 2, 3, 5, '5" x,1,2,3,4" y'),
        ("b.csv", 3, 2, 3, "2,1,"),
    ]


def test_a_quote_left_open_ends_with_its_file(spark, scratch):
    write(scratch, "in/a.csv", 'a,b\n1,"open\n2,x\n')
    write(scratch, "in/b.csv", "a,b\n3,4")
    rows = sorted(map(tuple, read_export_csv(spark, f"{scratch}/in").collect()))
    assert [(a, b.rstrip("\n")) for a, b in rows] == [("1", "open\n2,x"), ("3", "4")]


def test_very_long_quoted_fields(spark, scratch):
    write(scratch, "in/a.csv", "a,b\n1,\"" + 'x""y,' * 50_000 + '"\n')
    row = read_export_csv(spark, f"{scratch}/in").first()
    assert row.b == 'x"y,' * 50_000
