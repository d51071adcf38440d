"""End-to-end tests for the queries and pipeline, from input data directory to results."""

import random
import textwrap
import zlib
from collections import Counter
from functools import partial
from itertools import accumulate

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from parcelval.llm import queries, recipe, sql
from parcelval.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpus import encode_text
from tests.llm.test_line_dedup import get_python_plan_nodes
from tests.llm.test_near_duplicates import fingerprint

DOCUMENT_DDL = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, sql.URL_VERDICTS_SQL),
        (queries.embedding_groups, sql.EMBEDDING_GROUPS_SQL),
        (queries.nearest_vectors, sql.NEAREST_VECTORS_SQL),
        (queries.collocations, sql.COLLOCATIONS_SQL),
    ],
    ids=["urls", "embeddings", "search", "collocations"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    with duckdb.connect() as connection:
        for table_name in ("pages", "embeddings", "documents"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        assert_same_rows(
            query(spark, data_dir), connection.sql(statement).to_arrow_table()
        )


def test_checksums_and_fingerprints_cover_full_text(spark, small_data_dir):
    rows = recipe.read(spark, small_data_dir, "documents").orderBy("doc_id").collect()
    token_arrays = [np.array(encode_text(row.text), "<u4") for row in rows]
    assert sorted(queries.token_records(spark, small_data_dir).collect()) == [
        (row.doc_id, end - len(token_ids), len(token_ids), zlib.crc32(token_ids))
        for row, token_ids, end in zip(
            rows, token_arrays, accumulate(map(len, token_arrays))
        )
    ]
    fingerprints_df = queries.simhash_groups(spark, small_data_dir).select(
        "doc_id", "fingerprint"
    )
    assert dict(fingerprints_df.collect()) == {
        row.doc_id: f"{fingerprint(row.text):016x}" for row in rows
    }


def test_toxicity_and_language_models_generalize_to_holdout(spark, data_dir):
    labels_df = recipe.read(spark, data_dir, "labels")
    predictions_df = (
        queries.toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = Counter(predictions_df.select("toxic", "predicted").collect())
    assert (
        confusion_matrix[1, 1] > 2 * confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= confusion_matrix[0, 0] / 100
    )
    scores_df = queries.language_model_scores(spark, data_dir).where("held_out")
    assert scores_df.agg(F.sum("score") > F.sum("base_score")).first()[0]


def test_quality_filter_generalizes_to_holdout(spark, data_dir):
    predictions_df = queries.quality_verdicts(spark, data_dir).where("NOT base_failed")
    holdout_df = recipe.read(spark, data_dir, "labels").where(
        recipe.is_quality_holdout()
    )
    confusion_matrix = Counter(
        predictions_df.join(holdout_df, "doc_id").select("quality", "kept").collect()
    )
    assert confusion_matrix[1, False] <= confusion_matrix[1, True] / 50
    assert confusion_matrix[0, False] > 2 * confusion_matrix[0, True]


def test_line_dedup_query_has_no_python_plan_nodes(spark, folder, monkeypatch):
    rows = [(1, "one line\nanother"), (2, "One line!")]
    df = create_local_dataframe(spark, rows, "doc_id long, text string")
    df.write.parquet(f"{folder.path}/documents.parquet")
    assert not get_python_plan_nodes(
        monkeypatch, partial(queries.deduplicated_lines, spark, folder.path)
    )
