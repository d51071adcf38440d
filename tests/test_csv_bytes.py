"""Test the CSV byte scanner against Python's csv module, using synthetic input."""

import csv
import io
import random
import tracemalloc

from parcelval.sources.csv_bytes import CsvScan


def test_consecutive_quote_parsing_matches_csv_module():
    rng = random.Random(0)
    for _ in range(300):
        tokens = rng.choices(
            ['"', '""', '"' * 65, ",", "\n", "a", "é"], k=rng.randint(1, 90)
        )
        text = "".join(tokens) + 'a"\n'
        records = [*filter(None, csv.reader(io.StringIO(text)))]
        columns = CsvScan(text.encode(), False).columns(range(max(map(len, records))))
        rows = zip(*(column.to_pylist() for column in columns))
        assert [
            [field for field in row if field is not None] for row in rows
        ] == records


def test_scan_peak_memory_is_bounded_for_heavily_quoted_input():
    text = (
        b'"10000250001","land","173.3","8.25","33","Son Tra","3","a ""fine"" plot"\n'
        * 10_000
    )
    tracemalloc.start()
    try:
        CsvScan(text, False)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 10 * len(text)
