"""Pipeline that turns raw documents into a training data mix.

Each stage consumes the previous stage's output, which is materialised as Parquet in the shared
directory. All stages preserve every document column, and empty input produces empty output.
Texts are evaluated in full, without truncation. The toxicity, decontamination and secrets stages
evaluate each row on its own text, so duplicate rows get the same result.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import decontamination, jaccard_join, mixing, secret_scan, toxicity
from tillcast.llm.queries import SOURCE_WEIGHTS, TOXIC_SCORE, read_table
from tillcast.llm.tables import run_stages


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on ``labels`` and drop documents scoring at least ``TOXIC_SCORE``. Empty texts are kept."""
    score = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels")).score(
        "text"
    )
    return docs.filter((score < TOXIC_SCORE) | (F.coalesce("text", F.lit("")) == ""))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of exact and near duplicates. All null and blank texts are kept."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. Rows without secrets are unchanged."""
    redacted_text = secret_scan.compile_rules().redacted("text")
    n_chars = F.when(redacted_text != F.col("text"), F.length(redacted_text)).otherwise(
        F.col("n_chars")
    )
    return docs.withColumns(
        {"text": redacted_text}
        | ({"n_chars": n_chars} if "n_chars" in docs.columns else {})
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by the mix plan, numbering copies with ``copy_no``. Texts without words are dropped."""
    sizes = mixing.document_sizes(docs)
    return mixing.mixed_documents(
        docs, mixing.plan_mix(sizes, mixing.cyclic_weights(sizes, SOURCE_WEIGHTS))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix.

    Intermediate tables are deleted from the shared directory; only the final mix is retained.
    """
    stages = (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    return run_stages(read_table(spark, sf_dir, "documents"), stages)
