"""Queries that run each corpus operator with its production settings on a full table in a source directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from oddsift.llm import (
    language,
    mixing,
    near_duplicates,
    neighbor_graph,
    packing,
    quality,
    secrets,
    substrings,
    tokens,
    top_k,
    urls,
)
from oddsift.sources import files

QUALITY_CUTOFF = 0.3
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET_SHARE = 1.5
SEQUENCE_LENGTH = 2048
TOKENIZER = "byte_bpe_50k.json"
# Crawl policy rules as (action, host, path).
URL_RULES = (
    (urls.ALLOW, "com", "/"),
    (urls.BLOCK, "example.com", "/en/"),
    (urls.ALLOW, "www.example.com", "/en/"),
    (urls.BLOCK, "net", "/es/"),
    (urls.BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join(source_dir, f"{name}.parquet"))


def score_document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out one fifth from training."""
    docs = read_table(spark, source_dir, "documents")
    held_out = _assign_fold(5) == 0
    classifier = quality.train_classifier(
        docs, read_table(spark, source_dir, "labels").filter(~held_out), "quality"
    )
    scored = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        classifier.probability("text").alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= QUALITY_CUTOFF).cast("int"))


def summarize_repeated_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the words removed from each document as repeated spans of 35+ words, and hash the remaining text."""
    cleaned = substrings.remove_repeated_spans(
        read_table(spark, source_dir, "documents"), window=35
    )
    normalized_text = trim(
        regexp_replace(
            coalesce("text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def scan_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return per-document counts and a digest of pattern-matched secrets, plus all spans including model detections."""
    docs = read_table(spark, source_dir, "documents")
    spans = secrets.find_secret_spans(
        col("text"),
        secrets.train_model(secrets.build_training_samples(docs)),
        whole_matches=True,
    )
    kinds = [pattern.kind for pattern in secrets.PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*selected_kinds))

    def format_spans(span_array: Column) -> Column:
        return array_join(
            transform(
                span_array, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return docs.select("doc_id", spans.alias("found")).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def find_nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the approximate top 5 cosine neighbours of every 50th embedding using graph search."""
    embeddings = read_table(spark, source_dir, "embeddings")
    return neighbor_graph.build_graph(embeddings).search(
        embeddings.filter("vec_id % 50 = 0"), k=5
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_training_mix(read_table(spark, source_dir, "documents")).report()


def find_near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    docs = read_table(spark, source_dir, "documents")
    return near_duplicates.find_near_duplicate_groups(
        docs, near_duplicates.SimilaritySettings(shingle_words=4)
    )


def predict_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third and fitting the language profiles on the rest."""
    docs = read_table(spark, source_dir, "documents")
    held_out = _assign_fold(3) == 1
    prediction = language.fit_profiles(docs.filter(~held_out)).identify("text")
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return scored.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def evaluate_crawl_policy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check whether the crawl policy allows each page, based on its URL and the aliases that pages declare."""
    pages = read_table(spark, source_dir, "pages")
    return urls.apply_url_rules(
        pages, urls.create_rule_table(spark, URL_RULES), urls.extract_aliases(pages)
    )


def find_highest_inner_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the exact top 20 inner products for every 20th embedding, flooring components to multiples of 1/64."""
    embeddings = read_table(spark, source_dir, "embeddings")
    quantized = embeddings.select(
        "vec_id", top_k.quantize(col("embedding"), 64).alias("embedding")
    )
    return top_k.top_inner_products(
        quantized.filter("vec_id % 20 = 0"), quantized, k=20
    )


def pack_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    return build_packing_manifest(read_table(spark, source_dir, "documents"))


def plan_training_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a training mix of 1.5 times the corpus size, using each document at most twice."""
    return mixing.plan_mix(
        docs, mixing.cyclic_weights(*MIX_WEIGHTS), MIX_BUDGET_SHARE, max_epochs=2
    )


def tokenize_documents(docs: DataFrame) -> DataFrame:
    return tokens.tokenize_and_chunk(
        docs, tokens.resolve_tokenizer_path(TOKENIZER), SEQUENCE_LENGTH
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return one row per document chunk, with its token id checksum, sequence id and offset."""
    return packing.pack(
        tokenize_documents(docs).withColumn("ids_crc32", crc32("ids")).drop("ids"),
        SEQUENCE_LENGTH,
    ).pieces


def _assign_fold(num_folds: int) -> Column:
    """Assign a fold by hashing ``doc_id``. Null ids get a null fold and are neither held out nor used for training."""
    return crc32(col("doc_id").cast("string")) % num_folds
