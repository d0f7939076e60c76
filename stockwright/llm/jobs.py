"""Jobs that run the LLM data operators on a corpus directory containing one `<table>.parquet` per table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.llm.decontamination import find_contamination
from stockwright.llm.html_text import extract_main_text
from stockwright.llm.language_id import identify_language, train_language_filters
from stockwright.llm.lm_scoring import score_texts, train_ngram_model
from stockwright.llm.packing import pack_pieces
from stockwright.llm.simhash import find_near_duplicate_groups
from stockwright.llm.tokenizing import tokenize_into_pieces
from stockwright.llm.top_k import top_k_by_inner_product
from stockwright.llm.url_filter import UrlRule, classify_urls, url_host

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
# Hostname keywords that indicate advertising, gambling, pharmacy and adult sites.
UNWANTED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

TOKENIZER_NAME = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT_ID = 2

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4

NEAREST_EMBEDDINGS_SQL = """
WITH usable AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE embedding IS NOT NULL AND len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.vector, c.vector)]), 0)::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""


def read_table(
    spark: SparkSession, corpus_dir: str | os.PathLike, table_name: str
) -> DataFrame:
    return spark.read.parquet(f"{os.fspath(corpus_dir)}/{table_name}.parquet")


def url_verdicts(spark: SparkSession, corpus_dir: str | os.PathLike) -> DataFrame:
    """Classify each page URL as allowed or blocked, training the template tree on the rules and hostname keywords."""
    host_words = F.split(url_host(F.col("url")), "[^a-z]+")
    is_unwanted = F.when(
        F.arrays_overlap(host_words, F.lit(list(UNWANTED_HOST_WORDS))), True
    )
    return classify_urls(read_table(spark, corpus_dir, "pages"), URL_RULES, is_unwanted)


def document_pieces(
    docs: DataFrame, tokenizer_dir: str | os.PathLike | None = None
) -> DataFrame:
    """Tokenize `docs` into pieces and add an `ids_crc32` checksum. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_LENGTH, END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packing_manifest(
    spark: SparkSession,
    corpus_dir: str | os.PathLike,
    tokenizer_dir: str | os.PathLike | None = None,
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum instead of token IDs."""
    pieces = document_pieces(read_table(spark, corpus_dir, "documents"), tokenizer_dir)
    return pack_pieces(pieces.drop("ids"), SEQUENCE_LENGTH)


def document_likelihoods(
    spark: SparkSession, corpus_dir: str | os.PathLike
) -> DataFrame:
    """Score every document with a bigram model trained on six of seven folds."""
    docs = read_table(spark, corpus_dir, "documents")
    is_held_out = _assign_fold(7).eqNullSafe(2)
    model = train_ngram_model(docs.filter(~is_held_out))
    train_tokens = F.lit(model.totals.tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def page_texts(spark: SparkSession, corpus_dir: str | os.PathLike) -> DataFrame:
    """Extract the main text of every page."""
    texts = extract_main_text(read_table(spark, corpus_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, corpus_dir: str | os.PathLike) -> DataFrame:
    """Find verbatim, edited and partial copies of benchmark items in the documents."""
    return find_contamination(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )


def duplicate_groups(spark: SparkSession, corpus_dir: str | os.PathLike) -> DataFrame:
    """Return every document with its SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(
        read_table(spark, corpus_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def document_languages(spark: SparkSession, corpus_dir: str | os.PathLike) -> DataFrame:
    """Predict the language of every document using Bloom filters trained on four of five folds."""
    docs = read_table(spark, corpus_dir, "documents")
    is_held_out = _assign_fold(5).eqNullSafe(0)
    predictions = identify_language(
        docs, train_language_filters(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, corpus_dir: str | os.PathLike) -> DataFrame:
    """Find the top 10 neighbours by inner product for each embedding whose ID is divisible by 100."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    return top_k_by_inner_product(
        embeddings, embeddings.filter("vec_id % 100 = 0"), k=10, scale=1024
    )


def _assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold deterministically by hashing its ID."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
