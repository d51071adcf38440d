"""Test that training runs and refreshes publish atomically."""

import os

import pytest

from parcelval import cli
from parcelval.plans.training import train_and_compare_models


def test_refresh_fails_when_source_is_missing(spark, tmp_path, capsys):
    assert (
        cli.main(["refresh", str(tmp_path / "absent"), str(tmp_path / "releases")]) == 1
    )
    assert capsys.readouterr().out == "failed\n"
