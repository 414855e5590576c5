"""Helpers for building small edge-case corpora. All texts here are synthetic."""

from random import Random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id row doc size score lang_pred label ticket queue copies target spans start end length key rank node block"
    " vector component_id kept cleaned host path rule verdict place a.b"
).split()


def generate_text(
    seed,
    num_words,
    syllables=("ba", "ke", "lo", "mi", "nu", "ra", "so", "ti", "ve", "zu"),
):
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Return the text with `num_edits` randomly chosen words replaced by new ones."""
    words = text.split()
    for i in Random(seed).sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}at{i}"
    return " ".join(words)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark, rows):
    """Build a documents DataFrame from (doc_id, text[, lang, source, n_chars]) tuples, plus conflicting columns."""
    return with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA)).repartition(3)


def embeddings(spark, rows, element_type="double"):
    return with_conflicting_columns(
        table(spark, rows, f"vec_id long, embedding array<{element_type}>")
    ).repartition(3)


def read_sample_table(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
