"""Queries that run each corpus operator on its full input table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, size

from parcelval.llm import recipe
from parcelval.llm.collocations import top_collocations, mine_collocations
from parcelval.llm.columns import fold
from parcelval.llm.language_model import score_documents
from parcelval.llm.line_dedup import dedup_lines
from parcelval.llm.near_duplicates import near_duplicate_groups
from parcelval.llm.recipe import read
from parcelval.llm.records import TokenRecords
from parcelval.llm.text_statistics import COUNTS
from parcelval.llm.top_k import top_inner_products
from parcelval.llm.url_filter import apply_url_rules
from parcelval.llm.vector_dedup import link_vectors
from parcelval.sources.tables import create_local_dataframe
from parcelval.sources.workspace import resolve_output_dir


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the weighted source mix."""
    plan = recipe.build_mix_plan(read(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page's URL."""
    rules = create_local_dataframe(
        spark, recipe.URL_RULES, "host string, path string, verdict string"
    )
    verdicts = apply_url_rules(
        read(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    deduplicated = dedup_lines(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn("n_removed", size("removed_lines"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group among vectors with the same label."""
    return link_vectors(
        read(spark, data_dir, "embeddings"), recipe.MIN_COSINE, within="label"
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return recipe.pack_with_checksums(
        read(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    documents = read(spark, data_dir, "documents")
    groups = near_duplicate_groups(
        documents, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a backoff language model trained on six of seven corpus folds."""
    return score_documents(
        read(spark, data_dir, "documents"), fold(col("doc_id"), 7) == 2
    )


def token_records(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as binary token records, then read them back and summarize each one."""
    documents = read(spark, data_dir, "documents")
    vocabulary = recipe.vocabulary(spark, tokenizer_dir)
    records = TokenRecords.write(
        documents, vocabulary, resolve_output_dir(spark, out).path
    ).read()
    return records.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for each id divisible by 100."""
    embeddings = read(spark, data_dir, "embeddings")
    return top_inner_products(
        embeddings.where("vec_id % 100 = 0"), embeddings, k=10, scale=1024
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the labelled examples that support it."""
    documents = read(spark, data_dir, "documents")
    model = recipe.train_toxicity_model(documents, read(spark, data_dir, "labels"))
    return model.score(documents).select(
        "doc_id",
        recipe.is_toxicity_holdout().alias("held_out"),
        "score",
        (col("score") >= recipe.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "evidence",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the length, repetition and boilerplate filters."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    verdicts = recipe.train_line_model(
        documents, read(spark, data_dir, "labels")
    ).judge(documents)
    verdict_cols = "base_failed", "kept", "content_share", "boilerplate_lines"
    return verdicts.select("doc_id", *COUNTS, *verdict_cols)


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language."""
    candidates = mine_collocations(read(spark, data_dir, "documents"))
    return top_collocations(candidates, recipe.PHRASES_PER_LANGUAGE)
