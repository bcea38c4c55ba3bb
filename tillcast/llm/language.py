"""Identify languages with a nearest-centroid classifier over TF-IDF vectors.

Each text is encoded as a unit vector of hashed character 1-, 2- and 3-grams. Spherical k-means fits
several centroids per language, and a text is assigned to the one with the highest cosine similarity.
The prediction is rejected if the distance exceeds that language's radius for texts of that length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm import sparse
from tillcast.llm.sparse import SPARSE_COLUMNS, SparseRows
from tillcast.llm.tables import seeded_uniform, sum_partition_arrays
from tillcast.llm.texts import (
    alphanumeric_rule,
    to_code_points,
    map_text_chunks,
    pieces,
    translate,
)

UNDETERMINED = "und"
GRAM_BITS = 16
# With four centroids per language, this keeps the model sent to every task within 256 MB.
MAX_LANGUAGES = 256

_WIDTH = 1 << GRAM_BITS
_IS_LETTER = 1 << 21
# Odd hash multipliers for the previous, current and next character.
_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
_RESULT_SCHEMA = (
    "lang string, nearest_lang string, similarity double, is_rejected boolean"
)


def _encode_letter(character: str) -> int:
    if character.isalpha():
        return alphanumeric_rule(character) | _IS_LETTER
    return 0 if character.isnumeric() else alphanumeric_rule(character)


def count_ngrams(texts: pa.Array) -> SparseRows:
    """Count each text's hashed n-grams, including word boundaries. Texts without letters have no n-grams."""
    code_points, bounds = to_code_points(texts)
    codes = translate(code_points, _encode_letter)
    has_letter = np.maximum.reduceat(codes, bounds[:-1]) >= _IS_LETTER
    positions = np.flatnonzero(
        (codes[:-1] != 0) & np.repeat(has_letter, np.diff(bounds))
    )
    prev_hash, char_hash, next_hash = (
        codes[positions + i - 1] * factor for i, factor in enumerate(_MULTIPLIERS)
    )
    ngrams = np.stack(
        [char_hash, char_hash + prev_hash + 1, char_hash + prev_hash + next_hash + 2]
    )
    ngrams = ((ngrams ^ (ngrams >> 15)) * _MULTIPLIERS[0]) >> (32 - GRAM_BITS)
    row_offsets = np.arange(len(texts), dtype=np.uint32) << GRAM_BITS
    ngrams |= np.repeat(row_offsets, np.diff(np.searchsorted(positions, bounds)))
    return sparse.count_cells(ngrams.ravel(), len(texts), GRAM_BITS)


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Return L2-normalised TF-IDF vectors with sublinear (logarithmic) term frequencies."""
    counts = count_ngrams(texts)
    return counts._replace(
        values=(1 + np.log(counts.values)) * idf[counts.columns]
    ).normalised()


def _length_bucket(vectors: SparseRows) -> np.ndarray:
    """Return the bit length of each text's distinct n-gram count."""
    return np.frexp(np.diff(vectors.bounds))[1]


def spherical_kmeans(
    vectors: SparseRows, n_clusters: int, max_iterations: int = 10
) -> np.ndarray:
    """Fit unit centroids, one per column, using round-robin initialisation. Empty clusters get a zero vector."""
    labels = np.arange(len(vectors.bounds) - 1) % n_clusters
    for _ in range(max_iterations):
        flat_indices = vectors.columns * n_clusters + np.repeat(
            labels, np.diff(vectors.bounds)
        )
        sums = np.bincount(flat_indices, vectors.values, _WIDTH * n_clusters).reshape(
            _WIDTH, n_clusters
        )
        centroids = (sums / np.maximum(np.linalg.norm(sums, axis=0), 1e-30)).astype(
            np.float32
        )
        prev_labels = labels
        labels = vectors.times(centroids).argmax(axis=1)
        if np.array_equal(prev_labels, labels):
            break
    return centroids


def _fit_radii(
    vectors: SparseRows, centroids: np.ndarray, tolerance: float
) -> np.ndarray:
    """Fit the maximum accepted cosine distance per length bucket, as short texts are further from centroids."""
    similarity = vectors.times(centroids).max(axis=1)
    length_buckets = _length_bucket(vectors)
    observed = np.unique(length_buckets)
    medians = [np.median(similarity[length_buckets == bucket]) for bucket in observed]
    all_buckets = np.arange(GRAM_BITS + 2)
    # For texts shorter than any training example, similarity scales with the square root of the n-gram count.
    expected = np.interp(all_buckets, observed, medians) * np.sqrt(
        2.0 ** np.minimum(all_buckets - observed[0], 0)
    )
    return 1 - (1 - tolerance) * expected


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier with an equal number of ``centroids`` columns and one ``radii`` row per language."""

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    radii: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of ``lang``, ``nearest_lang``, ``similarity`` (0 to 1) and ``is_rejected``.

        ``lang`` equals ``nearest_lang``, or ``und`` if the prediction is rejected. Both are ``und``, with
        similarity 0, if the text is null or has no letters, or if the model has no languages. Ties resolve
        to the first language in code point order. Texts are never truncated, other columns are ignored,
        and empty input produces an empty result.
        """
        return map_text_chunks(self._identify, _RESULT_SCHEMA, text)

    def _identify(self, texts: pa.Array) -> pa.Array:
        vectors = tf_idf(texts, self.idf)
        cosines = (
            vectors.times(self.centroids)
            .reshape(len(texts), len(self.languages), -1)
            .max(axis=2)
        )
        nearest = cosines.argmax(axis=1)
        length_buckets = _length_bucket(vectors)
        similarity = cosines.max(axis=1).astype(np.float64).clip(0, 1)
        is_rejected = (similarity == 0) | (
            1 - similarity > self.radii[nearest, length_buckets]
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        undetermined_index = len(self.languages)
        columns = {
            "lang": labels.take(np.where(is_rejected, undetermined_index, nearest)),
            "nearest_lang": labels.take(
                np.where(length_buckets == 0, undetermined_index, nearest)
            ),
            "similarity": similarity,
            "is_rejected": is_rejected,
        }
        return pa.record_batch(columns).to_struct_array()


def _inverse_document_frequencies(examples: DataFrame, n_examples: int) -> np.ndarray:
    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(_WIDTH, np.int64)
        for chunk in pieces(batches):
            counts += np.bincount(count_ngrams(chunk["text"]).columns, minlength=_WIDTH)
        return counts

    doc_frequencies = sum_partition_arrays(
        examples.select("text"), count_doc_frequencies, (_WIDTH,)
    )
    return (1 + np.log((1 + n_examples) / (1 + doc_frequencies))).astype(np.float32)


def _sample_per_language(
    examples: DataFrame, counts: dict[str, int], rows_per_language: int, seed: int
) -> DataFrame:
    """Sample each language's examples with the lowest random draws, filtering first to reduce the shuffle."""
    fractions = F.create_map(
        *(F.lit(x) for lang, n in counts.items() for x in (lang, rows_per_language / n))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    with_draw = examples.select(
        "lang", "text", seeded_uniform(seed, "doc_id", "text").alias("draw")
    )
    ranked = with_draw.filter(F.col("draw") < fractions[F.col("lang")]).withColumn(
        "rank", rank
    )
    return ranked.filter(F.col("rank") <= rows_per_language).select(
        "lang", "rank", "text"
    )


def fit_languages(
    labelled: DataFrame,
    centroids_per_language: int = 4,
    rows_per_language: int = 1000,
    tolerance: float = 0.4,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns of ``labelled``; ``doc_id`` only seeds the sample.

    Document frequencies are computed over all examples. Centroids and radii are fitted in one task per
    language, on at most ``rows_per_language`` untruncated texts. A prediction is rejected when its cosine
    similarity is below ``1 - tolerance`` times the expected value for its length. Rows with a null language
    or no letters are excluded, and duplicate rows are counted each time they occur. Raises ``ValueError``
    if there are more than ``MAX_LANGUAGES`` languages.
    """
    examples = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts = dict(examples.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The examples have more than {MAX_LANGUAGES} languages")
    idf = _inverse_document_frequencies(examples, sum(counts.values()))
    if not counts:
        return LanguageModel(
            [UNDETERMINED],
            idf,
            np.zeros((_WIDTH, 1), np.float32),
            np.zeros((1, GRAM_BITS + 2)),
        )

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches):
            vectors = tf_idf(chunk["text"], idf).to_arrow()
            yield pa.record_batch(
                {"lang": chunk["lang"], "rank": chunk["rank"], **vectors}
            )

    def fit_clusters(table: pa.Table) -> pa.Table:
        vectors = sparse.from_arrow(table.sort_by("rank"))
        centroids = spherical_kmeans(vectors, centroids_per_language)
        radii = _fit_radii(vectors, centroids, tolerance)
        return pa.table(
            {
                "lang": table["lang"][:1],
                "centroids": [centroids.tobytes()],
                "radii": [radii],
            }
        )

    fitted = sorted(
        _sample_per_language(examples, counts, rows_per_language, seed)
        .mapInArrow(vectorise, f"lang string, rank int, {SPARSE_COLUMNS}")
        .groupBy("lang")
        .applyInArrow(
            fit_clusters, "lang string, centroids binary, radii array<double>"
        )
        .collect()
    )
    centroids = np.hstack(
        [np.frombuffer(row.centroids, np.float32).reshape(_WIDTH, -1) for row in fitted]
    )
    return LanguageModel(
        [row.lang for row in fitted],
        idf,
        centroids,
        np.array([row.radii for row in fitted]),
    )
