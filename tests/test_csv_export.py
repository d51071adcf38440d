"""Test the CSV export reader. The malformed fields are synthetic."""

import gzip
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from parcelval.errors import MalformedFileError, MissingColumnsError, TooFewRowsError
from parcelval.operators.cleaning import in_range_listings
from parcelval.plans.listings import clean_export
from parcelval.plans.statistics import dataset_summary, district_report
from parcelval.schema import REQUIRED_COLUMNS
from parcelval.sources import csv_files
from parcelval.sources.csv_bytes import CsvScan
from parcelval.sources.csv_export import read_listing_export, write_listing_export
from parcelval.sources.sinks import Table
from parcelval.sources.tables import read_listings
from tests import brute_force
from tests.building import (
    make_csv_content,
    make_dataframe,
    make_listing,
    make_varied_listings,
)
from tests.comparing import assert_same_rows, index_by_key

SPECIAL_CHARS = [
    '"',
    '"',
    ",",
    "\n",
    "\r",
    "\r\n",
    " ",
    "\t",
    "\\",
    "#",
    "\0",
    "\ufeff",
    "ệ",
    "😀",
    "a",
]
COLUMNS = ("listing_id", *REQUIRED_COLUMNS, "description")


def test_round_trip_preserves_special_characters(spark, folder):
    rng = random.Random(2)
    rows = [
        row
        | {
            name: "".join(rng.choices(SPECIAL_CHARS, k=4))
            for name in ("area_m2", "district", "ward")
        }
        for row in make_varied_listings(2000)
    ]
    rows.append(make_listing(0, description='line, "one"\r\n' * 3000))
    listings_df = make_dataframe(spark, "listings", rows)
    write_listing_export(
        listings_df.select(sorted(listings_df.columns)), folder / "export"
    )
    assert_same_rows(
        read_listing_export(folder / "export").select(listings_df.columns), listings_df
    )


def test_each_file_is_parsed_with_its_own_header(tmp_path, folder):
    wide_header = ("District", "x" * 3000, "odd,\nname", "", *COLUMNS, "area_m2")
    files = {
        "plain.csv": make_csv_content(
            [make_listing(1, district="NA"), make_listing(2)], COLUMNS
        ),
        "two words.csv": "\ufeff"
        + make_csv_content(
            [make_listing(3, description="a\r\nb\nc")], COLUMNS[::-1], "\r\n"
        ),
        "wide.csv": make_csv_content([make_listing(4, District="wrong")], wide_header),
        "houses[1].csv": make_csv_content(
            [make_listing(5, property_type="house")], ("property_type", *COLUMNS)
        ),
        "header-only.csv": make_csv_content([], COLUMNS).rstrip(),
        "empty.csv": "",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    raw_df = read_listing_export(folder)
    rows = index_by_key(raw_df, "listing_id")
    assert [rows[i]["district"] for i in sorted(rows)] == [None] + ["Cam Le"] * 4
    assert {row["area_m2"] for row in rows.values()} == {"100"}
    assert rows[3]["description"] == "a\r\nb\nc"
    assert sorted(index_by_key(in_range_listings(raw_df), "listing_id")) == [2, 3, 4]


def test_handles_mixed_line_endings_and_preserves_embedded_newlines(tmp_path, folder):
    def make_record(listing_id, district="Cam Le"):
        return f"{listing_id},100,5,7.5,6,3000,30,{district}"

    header = ",".join(["listing_id", *sorted(REQUIRED_COLUMNS, key="district".__eq__)])
    quoted = '"a\r\n\n\nb\r"'
    files = {
        "first.csv": f"{header}\r\n"
        + "".join(f"{make_record(i)}\n" for i in range(10, 30_000)),
        "second.csv": f"{header}\n{make_record(1)}\r\n\r\n{make_record(2, quoted)}\r\n"
        + f"{make_record(3, 'a')}\rb\n4,9",
        "third.csv": f"{header}\r{make_record(5)}\r{make_record(6)}\r",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    actual = read_listing_export(folder).select("listing_id", "district").collect()
    expected = dict.fromkeys([1, 5, 6, *range(10, 30_000)], "Cam Le")
    assert sorted(actual) == sorted(
        (expected | {2: quoted[1:-1], 3: "a\rb", 4: None}).items()
    )


def test_reads_gzip_files_and_reports_corrupt_files_by_name(spark, tmp_path, folder):
    content = make_csv_content([make_listing(1)] * 8).encode()
    out = folder / "out"
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    for name in ("a.csv.gz", "b.csv.gz"):
        (export_dir / name).write_bytes(gzip.compress("\ufeff".encode() + content))
    with pytest.raises(TooFewRowsError):
        clean_export(spark, str(export_dir), out.path)
    (export_dir / "c.csv").write_bytes(content)
    assert clean_export(spark, str(export_dir), out.path).count() == 24

    (export_dir / "d.csv.gz").write_bytes(
        gzip.compress(content + b"100,5,7.5,Cam Le,6,3000,30,5\n")
    )
    with pytest.raises(MalformedFileError, match=r"Record 9 of .*d\.csv\.gz"):
        clean_export(spark, str(export_dir), out.path)
    for corrupted in (
        gzip.compress(content)[:-20],
        gzip.compress(content)[:-8] + bytes(8),
    ):
        (export_dir / "d.csv.gz").write_bytes(corrupted)
        with pytest.raises(Exception, match=r"FAILED_READ_FILE.*d\.csv\.gz"):
            clean_export(spark, str(export_dir), out.path)
    assert Table(out).read().count() == 24


@pytest.mark.parametrize("odd_id", [lambda i: i if i % 4 else "", "DN-{}".format])
def test_train_test_split_includes_records_without_numeric_id(spark, tmp_path, odd_id):
    rows = [
        row | {"listing_id": odd_id(row["listing_id"])}
        for row in make_varied_listings(400)
    ]
    (tmp_path / "listings.csv").write_text(make_csv_content(rows, COLUMNS))
    summary = dataset_summary(spark, str(tmp_path)).first()
    assert (summary.row_count, summary.train_count, summary.test_count) == (
        360,
        288,
        72,
    )


def test_export_without_ids_produces_same_job_results(spark, small_data_dir, folder):
    listings_df = read_listings(spark, small_data_dir).drop("listing_id")
    write_listing_export(listings_df.repartition(3), folder / "listings.csv")
    assert_same_rows(
        district_report(spark, folder.path), district_report(spark, small_data_dir)
    )


def test_read_fails_if_any_file_is_missing_required_columns(tmp_path, folder):
    (tmp_path / "good.csv").write_text(make_csv_content([make_listing(1)]))
    (tmp_path / "bad.csv").write_text(
        make_csv_content([make_listing(2)], REQUIRED_COLUMNS[2:])
    )
    with pytest.raises(MissingColumnsError, match=r"bad\.csv: area_m2, frontage_m$"):
        read_listing_export(folder)


def test_empty_directory_reports_all_required_columns_missing(folder):
    with pytest.raises(MissingColumnsError) as exc_info:
        read_listing_export(folder)
    assert exc_info.value.missing == REQUIRED_COLUMNS


@pytest.mark.parametrize("returns_end_lines", [False, True])
def test_scan_matches_reference_parser_on_random_input(returns_end_lines):
    rng = random.Random(3)
    for length in [*range(30)] * 60:
        text = "".join(rng.choices('""",\n\raé', k=length)).encode()
        expected, unclosed_quote_offset = brute_force.parse_csv_records(
            text, returns_end_lines
        )
        scan = CsvScan(text + b"\n", returns_end_lines)
        columns = [column.to_pylist() for column in scan.columns(range(length + 1))]
        assert [
            [x for x in record if x is not None] for record in zip(*columns)
        ] == expected
        summary = scan.reading([])
        assert (
            summary["opened_at"] if summary["ends_quoted"] else None
        ) == unclosed_quote_offset


def make_edge_case_csv(line_endings: list[str]) -> bytes:
    """Build a CSV with quoted newlines, literal quotes and multiline fields resembling records."""
    rng = random.Random(4)
    embedded_rows = '"' + "7,100,5,7.5,Cam Le,6,3000,30,x\n" * 12 + '"'
    fields = [
        '5" pipe',
        '"a\n""b"",\r\n\n"c"',
        '"\n"',
        '""',
        "ệ😀",
        embedded_rows,
        '",\n,"',
        "plain",
    ]
    lines = ['\ufeff"odd\n\n\nname",' + ",".join(COLUMNS)]
    for i in range(40):
        lines.append(f",{i},100,5,7.5,{rng.choice(fields)},6,9,3,{rng.choice(fields)}")
    return "".join(line + rng.choice(line_endings) for line in lines).encode()


@pytest.mark.parametrize(
    ("split_bytes", "stretch_bytes"), [(331, 2**20), (1500, 1), (2**20, 200)]
)
def test_parsed_rows_are_independent_of_split_size(
    tmp_path, folder, set_option, monkeypatch, split_bytes, stretch_bytes
):
    set_option("spark.sql.files.maxPartitionBytes", str(split_bytes))
    monkeypatch.setattr(csv_files, "STRETCH_BYTES", stretch_bytes)
    expected = []
    for name, line_endings in {
        "feeds.csv": ["\n", "\r\n", "\n\n"],
        "returns.csv": ["\r"],
    }.items():
        (tmp_path / name).write_bytes(make_edge_case_csv(line_endings))
        records, _ = brute_force.parse_csv_records(make_edge_case_csv(line_endings))
        expected += [(int(x[1]), x[5] or None, x[9] or None) for x in records[1:]]
    actual = (
        read_listing_export(folder)
        .select("listing_id", "district", "description")
        .collect()
    )
    assert len(actual) == 80
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_scan_chunk_separates_boundary_records_for_merging():
    record = b'"7","Cam Le","two\nlines"\n'
    text = b'lines"\n' + record * 1000 + b'"8","Cam Le","two\n'
    chunk = csv_files._scan_chunk(text, COLUMNS, opens_file=False)
    assert (chunk["head"], chunk["tail"]) == (b'lines"\n', b'"8","Cam Le","two\n')
    assert chunk["middle"] == record * 1000


def test_uncompressed_file_is_split_across_partitions(tmp_path, folder, set_option):
    set_option("spark.sql.files.maxPartitionBytes", "40000")
    rows = [row | {"description": "two\nlines"} for row in make_varied_listings(5000)]
    (tmp_path / "all.csv").write_text(make_csv_content(rows, COLUMNS))
    partition_counts = (
        read_listing_export(folder).groupBy(spark_partition_id()).count().collect()
    )
    assert sum(count for _, count in partition_counts) == 5000
    assert max(count for _, count in partition_counts) < 1000


@pytest.mark.parametrize(
    ("record", "damage", "message"),
    [
        (3, b'"', r"plots\.csv has a quote that is never closed, {offset} bytes"),
        (77, b"\xe9", r"plots\.csv has invalid UTF-8, {offset} bytes"),
        (60, b'"' + b"far\n" * 500 + b'",', r"Record 60 of .*plots\.csv"),
    ],
    ids=["quote", "byte", "long record"],
)
def test_read_fails_if_any_split_is_corrupt(
    tmp_path, folder, set_option, record, damage, message
):
    set_option("spark.sql.files.maxPartitionBytes", "700")
    lines = make_csv_content([make_listing(1)] * 100).encode().splitlines(keepends=True)
    valid_prefix = b"".join(lines[:record])
    (tmp_path / "plots.csv").write_bytes(
        valid_prefix + damage + b"".join(lines[record:])
    )
    with pytest.raises(
        MalformedFileError, match=message.format(offset=len(valid_prefix))
    ):
        read_listing_export(folder)
