"""Predefined corpus queries. Each takes a SparkSession and a folder of ``<table>.parquet`` files.

Input tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
Tokenizers are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import (
    decontamination,
    jaccard_join,
    language,
    mixing,
    neighbours,
    ngram_model,
    personal_data,
    quality,
    secret_scan,
    token_alignment,
    token_files,
    toxicity,
)
from tillcast.llm.personal_labelers import BASE_KINDS
from tillcast.llm.subwords import read_tokenizer_file
from tillcast.llm.texts import limit_arrow_batch_size
from tillcast.runtime import new_workspace_path

SOURCE_WEIGHTS = (5, 2, 1)
TOXIC_SCORE = 0.7
GOOD_SCORE = 0.5
QUERY_ID_MODULUS = 50
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
END_OF_DOCUMENT = 0


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table, limiting the session's Arrow batch size to handle long texts."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )


def _summarise_spans(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Summarise ``spans`` per document: counts and a SHA-256 digest for base kinds, and all spans as text."""

    def serialise_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialise_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialise_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix with round-robin source weights."""
    sizes_df = mixing.document_sizes(read_table(spark, folder, "documents"))
    plan_df = mixing.plan_mix(sizes_df, mixing.cyclic_weights(sizes_df, SOURCE_WEIGHTS))
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. One of four folds is ``held_out`` from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, 4)
    model = language.fit_languages(docs.filter(~held_out))
    return docs.select("doc_id", model.identify("text").alias("found")).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("found.nearest_lang").alias("lang_pred"),
        F.col("found.similarity").alias("score"),
        "found.is_rejected",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. One of three folds is ``held_out`` from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, 3)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    scores_df = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scores_df.withColumn(
        "predicted", (F.col("score") >= TOXIC_SCORE).cast("int")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find copies, paraphrases and excerpts of benchmark items, with one row per document and item."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all vectors for the five nearest cosine neighbours of each vector whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(
        vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0), vectors, k=5
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Detect secrets and summarise their spans per document."""
    spans = secret_scan.compile_rules().spans("text")
    spans_df = read_table(spark, folder, "documents").select(
        "doc_id", spans.alias("spans")
    )
    return _summarise_spans(spans_df, [rule.kind for rule in secret_scan.BASE_RULES])


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's n-gram log10 probability. One of seven folds is ``held_out`` from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, 7)
    model = ngram_model.fit_ngram_model(docs.filter(~held_out))
    return ngram_model.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def near_duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it is linked to."""
    return jaccard_join.similarity_classes(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality. The labels of one of five folds are ``held_out`` from training.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0, 5)
    classifier = quality.fit_text_classifier(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    scores_df = quality.score_quality(
        docs.selectExpr("doc_id", "text", "source AS host", "lang AS path"), classifier
    )
    return scores_df.withColumns(
        {"held_out": held_out, "keep": F.col("score") >= GOOD_SCORE}
    )


def page_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each web page's quality from its HTML-stripped text and its URL's host and first directory."""
    docs, labels, pages = (
        read_table(spark, folder, name) for name in ("documents", "labels", "pages")
    )
    markup_pattern = r"(?is)<(head|script|style|nav)\b.*?(?:</\1>|\z)|<[^<>]*+>"
    texts_df = pages.select(
        F.col("page_id").alias("doc_id"),
        F.regexp_replace("html", markup_pattern, "\n").alias("text"),
        *quality.parse_host_and_path("url"),
    )
    scores_df = quality.score_quality(
        texts_df, quality.fit_text_classifier(docs, labels)
    )
    return scores_df.withColumnRenamed("doc_id", "page_id").withColumn(
        "keep", F.col("score") >= GOOD_SCORE
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII and summarise its spans per document."""
    spans_df = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    return _summarise_spans(spans_df, [kind.name for kind in BASE_KINDS])


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's byte-level tokens with its subword pieces and report the links' corpus support."""
    tokenizers = map(read_tokenizer_file, (BYTE_LEVEL_TOKENIZER, PIECE_TOKENIZER))
    aligned_df = token_alignment.align_texts(
        read_table(spark, folder, "documents"), *tokenizers
    )
    support_df = token_alignment.link_support(
        aligned_df, token_alignment.link_counts(aligned_df)
    )
    serialised_df = aligned_df.select(
        "row_no", token_alignment.groups_as_text("alignment").alias("groups")
    )
    digests_df = serialised_df.selectExpr(
        "row_no", "IF(groups = '', '', sha2(groups, 256)) AS groups_sha256"
    )
    return support_df.join(digests_df, "row_no").drop("row_no")


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to token files and read back each document's offset, token count and checksum."""
    docs = read_table(spark, folder, "documents")
    output_path = new_workspace_path(spark)
    token_files.write_token_files(
        docs, output_path, read_tokenizer_file(BYTE_LEVEL_TOKENIZER), END_OF_DOCUMENT
    )
    return token_files.read_token_files(spark, output_path, packed=True).selectExpr(
        "doc_id",
        "start",
        "length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )
