"""Operator configuration shared by the queries and the corpus pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, octet_length, try_divide

from parcelval.llm.columns import fold
from parcelval.llm.mixing import cyclic_weights, plan_mix
from parcelval.llm.packing import SequenceCapacity, pack_documents
from parcelval.llm.quality import LineModel, build_synthetic_pages
from parcelval.llm.tokens import Vocabulary
from parcelval.llm.toxicity import ToxicityModel
from parcelval.sources.tables import get_table_location

SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
MIN_COSINE = 0.93
SEQUENCE = SequenceCapacity(tokens=1024)
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
TOXICITY_THRESHOLD = 0.7
PHRASES_PER_LANGUAGE = 2000


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(get_table_location(spark, data_dir, table_name).path)


def vocabulary(spark: SparkSession, tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level BPE vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary(spark, f"{directory}/{TOKENIZER_FILE}", END_ID)


def build_mix_plan(documents: DataFrame) -> DataFrame:
    """Plan a mix the size of the corpus. Each failed check halves a document's quality score."""
    bytes_per_word = try_divide(octet_length("text"), "size")
    num_failed = (col("size") < 50).cast("int") + (~bytes_per_word.between(4, 12)).cast(
        "int"
    )
    weights = cyclic_weights(documents, SOURCE_WEIGHTS)
    return plan_mix(
        documents, weights, quality=F.pow(0.5, num_failed), max_epochs=MAX_EPOCHS
    )


def pack_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``pack_documents`` and add ``ids_crc32``, the checksum of each piece's token ids."""
    pieces = pack_documents(
        documents, vocabulary(documents.sparkSession, tokenizer_dir), SEQUENCE
    )
    return pieces.select(
        *pieces.drop("ids").columns, crc32("ids").alias("ids_crc32"), "ids"
    )


def is_toxicity_holdout() -> Column:
    """Return whether a document is held out for evaluating the toxicity model."""
    return fold(col("doc_id"), 3).eqNullSafe(1)


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model on the labels outside the holdout set."""
    return ToxicityModel.fit(documents, labels.where(~is_toxicity_holdout()))


def is_quality_holdout() -> Column:
    """Return whether a document is held out for evaluating the line model."""
    return fold(col("doc_id"), 5).eqNullSafe(0)


def train_line_model(documents: DataFrame, labels: DataFrame) -> LineModel:
    """Train the boilerplate line classifier on the quality labels outside the holdout set."""
    return LineModel.fit(
        build_synthetic_pages(documents, labels.where(~is_quality_holdout()))
    )
