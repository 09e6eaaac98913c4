"""Test CSV reading and validation against a character-by-character reference parser.

The malformed lines are synthetic.
"""

from __future__ import annotations

import random
from collections import Counter
from contextlib import suppress
from datetime import date

import pytest

from shelfcast.plans.quarantine import quarantine_bad_lines
from shelfcast.schemas import SALES
from shelfcast.sources.csv_files import read_records, read_sales
from tests.odd_tables import HEADER


def split_fields(line: str) -> list[str]:
    fields, in_quotes = [""], False
    for char in line:
        in_quotes ^= char == '"'
        if char == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += char
    return [f[1:-1] if f[:1] == f[-1:] == '"' else f for f in fields]


def parse_day(text: str) -> date | None:
    with suppress(ValueError):
        if str(date.fromisoformat(text)) == text:
            return date.fromisoformat(text)
    return None


def parse_number(text: str, bits: int) -> int | None:
    digits = text[1:] if text[:1] in "+-" else text
    limit = 2 ** (bits - 1)
    is_valid = digits.isascii() and digits.isdigit() and -limit <= int(text) < limit
    return int(text) if is_valid else None


def parse_line(line: str) -> tuple:
    sale_date, store, item, units = (split_fields(line) + [""] * 3)[:4]
    return (
        parse_day(sale_date),
        parse_number(store, 64),
        parse_number(item, 64),
        parse_number(units, 32),
    )


@pytest.fixture
def damaged_lines(tmp_path, configure) -> list[str]:
    """Write a multi-split CSV with malformed and blank lines and mixed line endings."""
    rng, lines = random.Random(0), ["", " ", HEADER]
    for _ in range(5000):
        line = list(
            rng.choice(["2016-02-29,12,345,214748364", '"2017-12-31","1",2,"-3"', ""])
        )
        for _ in range(rng.choice([0, 1, 1, 3])):
            pos = rng.randint(0, len(line))
            line[pos : pos + rng.randint(0, 1)] = rng.choice(
                ['"', "", *",0189+- .e\\'#٣\0"]
            )
        lines.append("".join(line))
    (tmp_path / "in").mkdir()
    text = "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)
    (tmp_path / "in/sales.csv").write_bytes(text.encode())
    configure({"spark.sql.files.maxPartitionBytes": 7000})
    return lines


def test_reads_all_records_in_order_across_splits(spark, tmp_path, damaged_lines):
    records = read_records(spark, str(tmp_path / "in"), SALES)
    assert records.rdd.getNumPartitions() > 10
    expected = [parse_line(line) for line in damaged_lines[3:] if line.strip(" ")]
    assert records.orderBy("place").select(*SALES.names).collect() == expected


def test_quarantine_preserves_line_numbers_across_splits(
    spark, tmp_path, damaged_lines
):
    records = [
        (n, line)
        for n, line in enumerate(damaged_lines, 1)
        if n > 3 and line.strip(" ")
    ]
    quarantine = quarantine_bad_lines(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    invalid_lines = [(n, line) for n, line in records if None in parse_line(line)]
    assert sorted(quarantine.select("line_no", "line").collect()) == invalid_lines

    accepted = read_sales(spark, str(tmp_path / "out/sales"), "parquet").collect()
    valid_rows = [
        parse_line(line) for _, line in records if None not in parse_line(line)
    ]
    assert Counter(map(tuple, accepted)) == Counter(valid_rows)


@pytest.mark.parametrize("split_bytes", [2**27, 7000, 13_999, 14_000, 14_001])
def test_skips_header_after_blank_lines_at_any_split_size(
    spark, tmp_path, configure, split_bytes
):
    # The header starts at byte 14,000 and is identical to the data rows.
    (tmp_path / "a b%.csv").write_bytes(
        b"  \r\n\n" * 2800 + b"2017-01-01,1,2,3\n" * 1001
    )
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    assert (
        read_sales(spark, str(tmp_path)).collect()
        == [(date(2017, 1, 1), 1, 2, 3)] * 1000
    )


def test_rejects_unknown_sales_format(spark, tmp_path):
    with pytest.raises(ValueError, match="json"):
        read_sales(spark, str(tmp_path), "json")
