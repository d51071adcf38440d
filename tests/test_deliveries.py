"""Test ingestion of raw file deliveries. The corrupted bytes are synthetic."""

import random
from codecs import BOM_UTF8

import pytest

from parcelval import cli
from parcelval.plans.deliveries import load_deliveries
from parcelval.sources import csv_files
from parcelval.sources.sinks import Table
from parcelval.sources.tables import create_local_dataframe
from tests import brute_force
from tests.building import make_csv_content, make_listing

DDL = "path string, content binary"
VALID_CSV = make_csv_content(
    [make_listing(1, district='Cẩm\n"Lệ"'), make_listing(2, area_m2="NA")] * 3
).encode()


def make_corrupted_files(count: int) -> dict[str, bytes]:
    rng = random.Random(0)
    contents = [b"", BOM_UTF8, BOM_UTF8 + b'"area', BOM_UTF8[:2], VALID_CSV]
    for _ in range(count):
        content = rng.choice([b"", BOM_UTF8]) + VALID_CSV
        offset = rng.randrange(len(content))
        inserted = rng.choice(
            [b'"', b',"', b"\r", b'\r"', b"\xc3", b"\xed\xa0\x80", b",", b""]
        )
        contents.append(
            content[:offset] + inserted + rng.choice([content[offset:], b""])
        )
    return {f"inbox/{i}.csv": content for i, content in enumerate(contents)}


@pytest.mark.parametrize("stretch_bytes", [2**20, 30])
def test_each_file_is_fully_accepted_or_quarantined(
    spark, folder, monkeypatch, stretch_bytes
):
    monkeypatch.setattr(csv_files, "STRETCH_BYTES", stretch_bytes)
    contents = make_corrupted_files(300)
    expected = {
        path: brute_force.validate_delivery(content)
        for path, content in contents.items()
    }
    assert len({status for status, _, _ in expected.values()}) == 5
    status_df = load_deliveries(
        create_local_dataframe(spark, contents.items(), DDL), folder.path
    )
    assert {row.path: row[1:] for row in status_df.collect()} == expected

    assert sorted(Table(folder / "quarantine").read().collect()) == sorted(
        (path, contents[path], status, offset)
        for path, (status, offset, _) in expected.items()
        if status != "ok"
    )
    listings_df = Table(folder / "listings").read().select("path", "row_no", "district")
    assert sorted(listings_df.collect()) == sorted(
        (path, row_no, fields[3] or None if fields[3:] else None)
        for path, (status, _, _) in expected.items()
        if status == "ok"
        for row_no, fields in enumerate(
            brute_force.parse_csv_records(contents[path])[0][1:], 1
        )
    )


def test_incremental_load_quarantines_corrupt_file_and_keeps_existing_rows(
    spark, tmp_path, folder
):
    inbox, out = tmp_path / "inbox", folder / "out"
    inbox.mkdir()
    for name, content in {
        "first.csv": VALID_CSV,
        "second.csv": VALID_CSV + b'"',
    }.items():
        (inbox / name).write_bytes(content)
        assert cli.main(["load", str(inbox), out.path]) == 0
    areas = Table(out / "listings").read().orderBy("row_no").select("area_m2").collect()
    assert areas == [("100",), (None,)] * 3
    assert [
        row.damage_offset for row in Table(out / "quarantine").read().collect()
    ] == [len(VALID_CSV)]
