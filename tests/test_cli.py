import pytest

from parcelval.catalog import discover_jobs
from parcelval.cli import main
from parcelval.sources.workspace import STORE_SETTING
from tests.building import make_listing, write_tables

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_every_job_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize("job", ["district_report", "district_name_stats"])
def test_run_publishes_result_and_show_prints_it(tmp_path, capsys, job):
    input_dir = write_tables(tmp_path, listings=[make_listing(i) for i in range(21)])
    out = str(tmp_path / "out")
    assert main(["run", job, input_dir, "--out", out]) == 0
    run_stdout = capsys.readouterr().out
    assert "Cẩm Lệ" in run_stdout
    assert main(["show", out]) == 0
    assert capsys.readouterr().out == run_stdout


def test_store_option_sets_model_location(tmp_path, set_option):
    set_option(STORE_SETTING, "")
    input_dir = write_tables(tmp_path, listings=[make_listing(i) for i in range(21)])
    assert (
        main(["run", "linear_fit", input_dir, "--store", str(tmp_path / "store")]) == 0
    )
    assert len(list((tmp_path / "store").rglob("linear.json"))) == 1


def test_too_few_listings_exits_with_error_message(tmp_path, capsys):
    assert (
        main(["run", "linear_fit", write_tables(tmp_path, listings=[make_listing(1)])])
        == 1
    )
    assert "at least 20 are needed" in capsys.readouterr().err


def test_error_message_names_missing_table(tmp_path, capsys):
    assert main(["run", "linear_fit", str(tmp_path)]) == 1
    assert "listings.parquet" in capsys.readouterr().err
