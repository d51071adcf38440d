"""Quality filtering using heuristic rules and line-level boilerplate detection."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    arrow_udf,
    col,
    collect_list,
    flatten,
    pmod,
    size,
    sort_array,
    split,
    struct,
    xxhash64,
)

from parcelval.llm.arrays import lengths_to_offsets, split_batches, slice_by_text_size
from parcelval.llm.columns import remove_lines
from parcelval.llm.crf import LinearChainCRF
from parcelval.llm.frames import stored, use_small_arrow_batches
from parcelval.llm.text_statistics import COUNTS, FEATURES, TextStatistics
from parcelval.operators.joins import lookup_join
from parcelval.operators.partitions import repartition_small_table

_CHAIN_LINES = 64
_DOCUMENTS_PER_PAGE = 6
_LABEL_FIELDS = {"boilerplate_lines": "array<int>", "content_share": "double"}
_METRIC_FIELDS = dict.fromkeys(COUNTS, "long") | _LABEL_FIELDS


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A word counts as repeated if it is part of a duplicated trigram."""

    min_words: int = 50
    max_repeated_percent: int = 50
    min_content_share: float = 0.5


@dataclass(frozen=True)
class LineModel:
    """A conditional random field that labels each line as content (1) or boilerplate (0)."""

    field: LinearChainCRF

    @classmethod
    def fit(cls, pages: DataFrame, max_chains: int = 1000) -> LineModel:
        """Train on rows with ``text`` and ``content``, an array with one boolean label per line.

        Executors split the pages into chains of up to 64 lines, and the model is fitted on a
        hash-based sample of at most ``max_chains`` chains. Blank and unlabelled lines are skipped.
        A model trained on no lines classifies everything as content.
        """
        use_small_arrow_batches(pages.sparkSession)
        page_hash = xxhash64("text", "content").alias("page")
        hashed_pages = repartition_small_table(pages).select(
            page_hash, "text", "content"
        )
        ddl = "page long, line long, features array<double>, labels array<boolean>"
        chains = hashed_pages.mapInArrow(_build_training_chains, ddl)
        sample = chains.orderBy(xxhash64("page", "line")).limit(max_chains).toArrow()
        features = (
            pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURES))
        )
        is_start = (
            np.diff(pc.list_parent_indices(sample["labels"]).to_numpy(), prepend=-1)
            != 0
        )
        labels = pc.list_flatten(sample["labels"]).to_numpy().astype(int)
        return cls(LinearChainCRF.fit(features, is_start, labels))

    def judge(
        self, documents: DataFrame, rules: QualityRules = QualityRules()
    ) -> DataFrame:
        """Classify all lines of each ``text`` and flag passing rows as ``kept``. Needs no shuffle.

        Words are delimited by ASCII whitespace and lines by line feeds. Adds these columns:

        - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (of ``#*$%&|<>``);
        - ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line;
        - ``n_repeat_words``, the number of words in trigrams that occur at least twice in the text;
        - ``boilerplate_lines`` (0-based line numbers) and ``content_share``, the fraction of word
          characters in the remaining lines;
        - ``base_failed``, true if the text is too short or too repetitive, and ``kept``, true if it
          passes both checks and meets the minimum content share.

        Blank lines are not labelled, and ties are classified as content. Null or blank text gets
        zero metrics and is not kept. Time and memory are linear in text length. All rows are
        preserved regardless of id, as are all columns except those above, which are overwritten.
        """

        def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in (
                batch[span] for batch in batches for span in slice_by_text_size(batch)
            ):
                yield _compute_quality_metrics(texts, crf)

        use_small_arrow_batches(documents.sparkSession)
        crf = self.field
        ddl = ", ".join(map(" ".join, _METRIC_FIELDS.items()))
        repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * col(
            "n_words"
        )
        has_enough_content = col("content_share") >= rules.min_content_share
        # Reuse an output column for the intermediate struct to avoid clashing with input columns.
        return (
            repartition_small_table(documents)
            .withColumn("kept", arrow_udf(compute_metrics, ddl)("text"))
            .withColumns({name: col("kept")[name] for name in _METRIC_FIELDS})
            .drop("kept")
            .withColumn("base_failed", (col("n_words") < rules.min_words) | repetitive)
            .withColumn("kept", ~col("base_failed") & has_enough_content)
        )

    def clean(
        self, documents: DataFrame, rules: QualityRules = QualityRules()
    ) -> DataFrame:
        """Return the rows that pass ``judge``, with boilerplate lines removed from ``text``."""
        passed = self.judge(documents, rules).where("kept")
        return passed.withColumn(
            "text", remove_lines(col("text"), col("boilerplate_lines"))
        )


def build_synthetic_pages(
    documents: DataFrame, labels: DataFrame, max_documents: int = 4000
) -> DataFrame:
    """Build line-labelled training pages from document-level ``quality`` labels of 0 or 1.

    Each line inherits its document's label, and several documents are concatenated into a page so
    that the training data contains label transitions. Uses a hash-based sample of at most
    ``max_documents`` labelled documents. Other label values are ignored; conflicts resolve to 0.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("int")).where(
        "quality IN (0, 1)"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        (F.min("quality") == 1).alias("good")
    )
    matched_labels = valid_labels.join(documents.select("doc_id").distinct(), "doc_id")
    sample = stored(matched_labels.orderBy(xxhash64("doc_id")).limit(max_documents))
    num_pages = max(1, math.ceil(sample.count() / _DOCUMENTS_PER_PAGE))
    texts = lookup_join(
        documents.select("doc_id", "text").dropna(), sample, "doc_id", "inner"
    )
    line_labels = array_repeat("good", size(split("text", "\n"))).alias("flags")
    parts = sort_array(collect_list(struct("doc_id", "text", line_labels)))
    return stored(
        texts.groupBy("doc_id", "good")
        .agg(F.max("text").alias("text"))
        .groupBy(pmod(F.hash("doc_id"), num_pages).alias("page"))
        .agg(
            array_join(parts["text"], "\n").alias("text"),
            flatten(parts["flags"]).alias("content"),
        )
    )


def _build_training_chains(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        lines = TextStatistics(batch["text"])
        flags = [
            dict(enumerate(page_flags or ()))
            for page_flags in batch["content"].to_pylist()
        ]
        labels = pa.array(
            [flags[i].get(n) for i, n in zip(lines.rows, lines.numbers)], pa.bool_()
        )
        has_label = labels.is_valid().to_numpy(zero_copy_only=False)
        rows = lines.rows[has_label]
        position_in_page = np.arange(len(rows)) - rows.searchsorted(rows)
        starts = np.flatnonzero(position_in_page % _CHAIN_LINES == 0)
        offsets = np.r_[starts, len(rows)]
        features = lines.features()[has_label].ravel()
        yield pa.record_batch(
            {
                "page": batch["page"].take(rows[starts]),
                "line": lines.numbers[has_label][starts],
                "features": pa.ListArray.from_arrays(offsets * len(FEATURES), features),
                "labels": pa.ListArray.from_arrays(offsets, labels.drop_null()),
            }
        )


def _compute_quality_metrics(texts: pa.Array, crf: LinearChainCRF) -> pa.Array:
    lines = TextStatistics(texts)
    is_content = crf.decode(lines.features(), np.diff(lines.rows, prepend=-1) != 0)
    counts = lines.counts()
    boilerplate_lines = lines.numbers[~is_content].astype(np.int32)
    offsets = lengths_to_offsets(lines.per_text(~is_content))
    label_metrics = {
        "boilerplate_lines": pa.ListArray.from_arrays(offsets, boilerplate_lines),
        "content_share": lines.per_text(lines.characters * is_content)
        / counts["word_chars"].clip(1),
    }
    return pa.record_batch(counts | label_metrics).to_struct_array()
