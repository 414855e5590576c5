"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from oddsift.llm import language, near_duplicates, packing, queries, secrets
from oddsift.llm.frames import lean_steps
from oddsift.session import start_session
from oddsift.sources.scratch import materialize_result
from oddsift.sources.tables import TableFolder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles from the corpus labels and drop documents that match none of them.

    Documents with null or empty text, or no letters, are also dropped. Other rows are unchanged, labelled or not.
    """
    return language.filter_by_language(docs, language.fit_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with a five-word shingle similarity of at least 0.8, keeping the smallest ID per group.

    One row is kept per duplicate ID. Rows with no words or a null ID are never treated as duplicates.
    """
    return near_duplicates.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask detected secrets and recompute ``n_chars`` where the text changes.

    No rows are dropped. Null text, text without secrets and all other columns are unchanged.
    """
    text = col("text")
    masked_text = secrets.mask_spans(
        text,
        secrets.find_secret_spans(
            text, secrets.train_model(secrets.build_training_samples(docs))
        ),
    )
    masked_df = docs.select(struct("*").alias("row"), masked_text.alias("cleaned"))
    length = when(col("cleaned") != col("row.text"), F.length("cleaned")).otherwise(
        col("row.n_chars")
    )
    updated_cols = {"text": col("cleaned"), "n_chars": length}
    return masked_df.select(
        *(updated_cols.get(name, col("row")[name]).alias(name) for name in docs.columns)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampling emits duplicate rows.

    A null source is treated as its own source, and null text counts as zero words.
    """
    return queries.plan_training_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk, including duplicates, a position in a training sequence. Null text counts as empty."""
    return queries.build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory.

    An empty input runs through every stage and produces an empty manifest.
    """
    return _apply(STAGES, spark, sf_dir)


def write_training_data(spark: SparkSession, source_dir: str, output_dir: str) -> None:
    """Run the pipeline and write the selected documents, their token sequences and the packing certificates."""
    folder = TableFolder(spark, output_dir, "corpus_pipeline")
    docs = folder.write_parquet("documents", _apply(STAGES[:-1], spark, source_dir))
    packed = packing.pack(queries.tokenize_documents(docs), queries.SEQUENCE_LENGTH)
    folder.write_parquet("sequences", packed.sequences())
    folder.write_parquet("certificates", packed.certificates)


def _apply(
    stages: list[tuple[str, Callable]], spark: SparkSession, source_dir: str
) -> DataFrame:
    docs = queries.read_table(spark, source_dir, "documents")
    with lean_steps(spark):
        for _, stage in stages:
            docs = materialize_result(spark, partial(stage, spark, docs, source_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("sources", help="folder that holds documents.parquet")
    parser.add_argument("results", help="folder of results")
    args = parser.parse_args()
    write_training_data(start_session(), args.sources, args.results)
