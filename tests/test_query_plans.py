"""Test the physical plan properties required to scale to large inputs."""

import contextlib
import io
import re

import pytest

from parcelval.operators import cleaning
from parcelval.operators.file_cleaning import clean_in_tasks
from parcelval.operators.pricing import quotes_and_rejections
from parcelval.plans import sessions, training, valuation
from parcelval.plans.inputs import validated_requests
from parcelval.plans.market import CLEAN_COLUMNS, Market
from parcelval.schema import NUMBERS
from parcelval.sources.tables import read_listings, read_table


def explain_plan(df, mode="simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", explain_plan(df)))


def test_cleaning_prunes_scan_and_parses_each_column_once(spark, small_data_dir):
    df = cleaning.in_range_listings(read_listings(spark, small_data_dir)).select(
        *CLEAN_COLUMNS
    )
    plan = explain_plan(df, "formatted")
    assert "PushedFilters: [EqualNullSafe(property_type,land)]" in plan
    assert "description" not in plan
    assert plan.count("RLIKE") == len(NUMBERS)
    assert count_shuffles(df) == 0


def test_scoring_avoids_shuffles_and_python_udfs(spark, small_data_dir):
    scores_df = training.forest_score(spark, small_data_dir)
    assert count_shuffles(scores_df) == 0
    assert not re.search("Python|Arrow|NestedLoop", explain_plan(scores_df))


def test_pricing_shuffles_once_and_codegen_stays_under_jit_limit(
    spark, small_data_dir, set_option
):
    models = Market.open(spark, small_data_dir).models
    set_option("spark.sql.adaptive.enabled", "false")
    quotes_df = quotes_and_rejections(validated_requests(spark, small_data_dir), models)
    assert count_shuffles(quotes_df) == 1
    assert "Sort" not in explain_plan(quotes_df)
    # The JVM does not JIT-compile methods larger than 8,000 bytes.
    assert (
        max(
            map(
                int,
                re.findall(
                    r"maxMethodCodeSize:(\d+)", explain_plan(quotes_df, "codegen")
                ),
            )
        )
        < 8000
    )


@pytest.mark.parametrize(
    "job", [sessions.recent_quotes, valuation.underpriced_listings]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_data_dir, job):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial",
        explain_plan(job(spark, small_data_dir)),
    )


def test_all_files_are_cleaned_with_one_shuffle(spark, small_data_dir):
    assert (
        count_shuffles(
            clean_in_tasks(read_table(spark, small_data_dir, "listing_files"))
        )
        == 1
    )
