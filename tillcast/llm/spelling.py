"""Group spelling variants at edit distance 1 using pivotal prefix filtering (Deng, Li and Feng, 2014).

Bigrams are ranked by ascending frequency. A word's *prefix* is its three rarest bigrams, and its *pivots* are
two of those that do not overlap. A single edit changes at most one pivot, so for any matching pair, the word
whose prefix ends at the lower rank has a pivot in the other's prefix, and an equi-join finds the pair.

That pivot has the same offset from the start of both words if the edit follows it, or from the end if the
edit precedes it. Each posting therefore records the *edit range* that must contain the edit, and its bucket
holds only words that are identical outside that range. Oversized buckets are split by subdividing the range
until they are small enough. This loses no pairs and keeps comparisons linear in the number of words.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.tables import join_lookup, materialise, sum_partition_arrays
from tillcast.llm.texts import (
    sizes_to_bounds,
    to_code_points,
    segment_ids,
    map_text_chunks,
    mix64,
)
from tillcast.operators.joins import salted_join
from tillcast.runtime import repartition_by_hash

LATIN_LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 7
BUCKET_WORDS = 64

_GRAM = 2
_PIVOTS = 2
_PREFIX = 3
_GRAM_SLOTS = 1 << 18
_RANGE_SPLITS = 3
# Spark's Levenshtein distance is quadratic in word length, so longer words use a first-mismatch check.
_SHORT_WORD = 64


def extract_words(
    docs: DataFrame, min_length: int = MIN_LENGTH, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return a (``doc_id``, ``word``) row for each maximal run of at least ``min_length`` letters in ``text``.

    ``letters`` is the body of a regex character class. Only A-Z are lowercased. Null and empty texts yield no
    words, long texts are not truncated, and input rows are not deduplicated. Other columns are ignored.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(f"[{letters}]{{{int(min_length)},}}"), 0
    )
    lowercased = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    words = docs.select("doc_id", F.explode(matches).alias("word"))
    return words.withColumn(
        "word",
        F.when(F.col("word").rlike("[A-Z]"), lowercased).otherwise(F.col("word")),
    )


def _bigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the words' hashed bigrams, in order, and each word's offsets into it."""
    code_points, word_bounds = to_code_points(words)
    bounds = sizes_to_bounds(np.diff(word_bounds) - _GRAM)
    starts = np.arange(bounds[-1]) + _GRAM * segment_ids(bounds) + 1
    return (
        mix64(code_points[starts] << 32 | code_points[starts + 1]) % _GRAM_SLOTS
    ).astype(np.intp), bounds


def choose_pivots(
    positions: np.ndarray, weights: np.ndarray, n_pivots: int = _PIVOTS
) -> np.ndarray:
    """Return the positions of the ``n_pivots`` disjoint grams with the lowest total weight in each row.

    Uses dynamic programming to track the minimum-weight chain of disjoint grams ending at each gram.
    """
    can_follow = positions[:, :, None] - positions[:, None, :] >= _GRAM
    costs, backpointers = weights, []
    for _ in range(n_pivots - 1):
        candidate_costs = np.where(can_follow, costs[:, None, :], np.inf)
        backpointers.append(candidate_costs.argmin(axis=2))
        costs = weights + candidate_costs.min(axis=2)
    chain = [costs.argmin(axis=1, keepdims=True)]
    for predecessors in reversed(backpointers):
        chain.insert(0, np.take_along_axis(predecessors, chain[0], axis=1))
    return np.take_along_axis(positions, np.hstack(chain), axis=1)


def _with_signatures(words: DataFrame) -> DataFrame:
    """Add each word's ``prefix`` and ``pivots`` positions and the sort key of its ``last`` prefix gram."""

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = (
            np.bincount(_bigrams(batch["word"])[0], minlength=_GRAM_SLOTS)
            for batch in batches
        )
        return sum(counts, np.zeros(_GRAM_SLOTS))

    weights = sum_partition_arrays(words.select("word"), count_bigrams, (_GRAM_SLOTS,))
    ranks = np.argsort(np.argsort(weights, kind="stable"))

    def compute_signatures(texts: pa.Array) -> pa.Array:
        slots, bounds = _bigrams(texts)
        word_ids = segment_ids(bounds)
        positions = np.arange(len(slots)) - bounds[word_ids]
        sort_keys = ranks[slots] << 32 | positions
        head_indices = np.minimum(
            bounds[:-1, None] + np.arange(_PREFIX + 1), bounds[1:, None] - 1
        )
        rarest = np.lexsort((sort_keys, word_ids))[head_indices]
        prefix = rarest[:, :_PREFIX]
        last_key = sort_keys[rarest[:, _PREFIX - 1]]
        # An insertion can shift a pivot one position past the last prefix gram, so include a repeat of it there.
        in_prefix = sort_keys[rarest] <= last_key[:, None] + 1
        pivots = choose_pivots(positions[prefix], weights[slots[prefix]])
        fields = {
            "last": last_key,
            "prefix": pa.ListArray.from_arrays(
                sizes_to_bounds(in_prefix.sum(axis=1)), positions[rarest[in_prefix]]
            ),
            "pivots": pa.ListArray.from_arrays(
                _PIVOTS * np.arange(len(texts) + 1), pivots.ravel()
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    signature = map_text_chunks(
        compute_signatures,
        "last bigint, prefix array<bigint>, pivots array<bigint>",
        "word",
    )
    signatures = repartition_by_hash(words, "word").withColumn("signature", signature)
    return materialise(signatures.select("word", "n", "signature.*"))


def _with_bucket(postings: DataFrame) -> DataFrame:
    affixes_sql = "left(word, start), right(word, length - stop)"
    return postings.withColumn(
        "bucket",
        F.expr(f"xxhash64(gram, position, length, start, stop, {affixes_sql})"),
    )


def _build_postings(signatures: DataFrame, grams_col: str) -> DataFrame:
    """Build inverted index postings for the gram positions in ``grams_col``.

    Postings with ``extra`` = 0 match words of equal length or one longer; ``extra`` = 1 matches one shorter.
    ``length``, ``position`` and the edit range from ``start`` to ``stop`` refer to the shorter word of a pair.
    """
    edit_before = "struct(at - extra AS position, 0 AS start, at - extra AS stop)"
    edit_after = f"struct(at AS position, at + {_GRAM} AS start, length AS stop)"
    postings = (
        signatures.select(
            "word",
            "n",
            "last",
            F.explode(F.col(grams_col).cast("array<int>")).alias("at"),
        )
        .selectExpr(
            "*",
            f"substring(word, at + 1, {_GRAM}) AS gram",
            "explode(array(0, 1)) AS extra",
        )
        .selectExpr("*", "length(word) - extra AS length")
        .selectExpr("*", f"inline(array({edit_before}, {edit_after}))")
    )
    return _with_bucket(postings.filter("start <= stop"))


def _split_oversized_buckets(postings: DataFrame, oversized: DataFrame) -> DataFrame:
    """Split each posting in an oversized bucket into one posting per subrange of its edit range."""
    joined = join_lookup(postings, oversized, ["bucket"], "word", "left").na.fill(
        1, ["parts"]
    )
    range_bounds = {
        name: F.expr(f"int(start + (stop - start) * (part_no + {offset}L) div parts)")
        for offset, name in enumerate(("start", "stop"))
    }
    exploded = joined.withColumn(
        "part_no", F.expr("explode(sequence(0, parts - 1))")
    ).withColumns(range_bounds)
    return _with_bucket(exploded.drop("parts", "part_no"))


def _candidates(signatures: DataFrame, bucket_words: int) -> DataFrame:
    """Generate candidate pairs by joining pivot postings to prefix postings on their bucket.

    Buckets are split until they hold at most ``bucket_words`` postings or their edit range is one character.
    """
    pivots = _build_postings(signatures, "pivots")
    prefixes = _build_postings(signatures, "prefix")
    n_parts = F.expr(f"least(stop - start, {_RANGE_SPLITS})").alias("parts")
    while True:
        # Pivots are a subset of the prefixes, so these counts bound both sides of the join.
        bucket_sizes = (
            prefixes.select("bucket", n_parts)
            .filter("parts > 1")
            .groupBy("bucket", "parts")
            .count()
        )
        oversized = materialise(
            bucket_sizes.filter(F.col("count") > bucket_words).drop("count")
        )
        if oversized.isEmpty():
            break
        pivots = _split_oversized_buckets(pivots, oversized)
        prefixes = _split_oversized_buckets(prefixes, oversized)
    payload_cols = ["word", "n", "last", "extra"]
    other_prefixes = prefixes.select(
        "bucket", *(F.col(name).alias(f"other_{name}") for name in payload_cols)
    )
    # Force a sort-merge join: Spark's size estimates ignore the explode fan-out and could trigger a broadcast.
    pairs = pivots.select("bucket", *payload_cols).join(
        other_prefixes.hint("merge"), "bucket"
    )
    is_ordered = "last < other_last OR last = other_last AND word < other_word"
    return pairs.filter("extra + other_extra < 2").filter(is_ordered)


def _is_one_edit(word: Column, other: Column) -> Column:
    """Check for edit distance 1. The words must be distinct and differ in length by at most one."""
    char_matches = F.zip_with(
        F.split(word, ""), F.split(other, ""), lambda x, y: x.eqNullSafe(y)
    )
    suffix_length = F.greatest(F.length(word), F.length(other)) - F.array_position(
        char_matches, False
    ).cast("int")
    levenshtein_check = F.when(
        F.length(word) <= _SHORT_WORD, F.levenshtein(word, other) == 1
    )
    return levenshtein_check.otherwise(
        F.right(word, suffix_length) == F.right(other, suffix_length)
    )


def find_one_edit_pairs(
    words: DataFrame, bucket_words: int = BUCKET_WORDS
) -> DataFrame:
    """Return the distinct word pairs that differ by one code point insertion, deletion or substitution.

    ``words`` must be a materialised table of distinct ``word`` values of at least four code points, with counts
    ``n``. The result has ``word``, ``n``, ``other_word`` and ``other_n``, and is independent of ``bucket_words``.
    """
    candidates = _candidates(_with_signatures(words), bucket_words)
    verified = candidates.filter(_is_one_edit(F.col("word"), F.col("other_word")))
    return verified.select("word", "n", "other_word", "other_n").distinct()


def _resolve_root_forms(forms: DataFrame) -> DataFrame:
    """Resolve each word's ``form`` chain to its root by pointer jumping, doubling the distance each iteration."""
    roots = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        joined = materialise(
            salted_join(roots, roots.toDF("root", "further"), ["root"], "word", "left")
        )
        if joined.filter("further IS NOT NULL").isEmpty():
            return roots
        roots = joined.selectExpr("word", "coalesce(further, root) AS root")


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 2,
    dominance: float = 10,
) -> DataFrame:
    """Count occurrences of each ``word`` and map spelling variants to their more frequent form.

    Returns one row per word with at least ``min_length`` code points and ``min_count`` occurrences. ``n`` is its
    count and ``n_near`` is the number of such words at edit distance 1. ``form`` and ``form_n`` are the most
    frequent neighbour and its count, or null unless it occurs at least ``dominance`` times as often. Ties are
    broken by ascending code point order. ``root`` is the end of the ``form`` chain and identifies the group.

    Null words and other columns are ignored, duplicate rows are counted, there is no maximum word length, and
    empty input produces empty output.
    """
    if min_length <= _PREFIX or dominance <= 1:
        raise ValueError(
            f"Words need more than {_PREFIX} code points, and a form must be the commoner word"
        )
    counts = (
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    words = materialise(counts.filter(F.col("n") >= min_count))
    symmetric_pairs_sql = """inline(array(struct(word, -other_n AS rarity, other_word AS near),
                                struct(other_word AS word, -n AS rarity, word AS near)))"""
    neighbours = (
        find_one_edit_pairs(words)
        .selectExpr(symmetric_pairs_sql)
        .groupBy("word")
        .agg(
            F.count("*").alias("n_near"),
            F.min(F.struct("rarity", "near")).alias("best"),
        )
    )
    best_count = -F.col("best.rarity")
    is_variant = best_count >= dominance * F.col("n")
    forms = materialise(
        words.join(neighbours, "word", "left").select(
            "word",
            F.when(is_variant, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_variant, best_count).alias("form_n"),
        )
    )
    resolved = forms.join(_resolve_root_forms(forms), "word", "left")
    return resolved.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )
