"""Map till locations to sites using one regular expression per site.

Testing every pattern against every location would be quadratic in the number of sites. Instead, the literals
that a match must contain are extracted from each pattern. The most selective one is equi-joined to the
locations' substrings, and the regex runs only on the few locations that contain it. A pattern with no required
literal, such as ``^.{5}$``, is tested against all distinct locations, so no match is missed.

Patterns use Python syntax. The entire pattern is upper-cased, which turns ``\\d`` into ``\\D``, so use ``[0-9]``.
"""

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.regex import pattern_error, required_literals
from tillcast.operators.joins import salted_join
from tillcast.operators.locations import find_locations_containing, site_codes
from tillcast.runtime import broadcast_if_small, checkpoint, repartition_by_hash

PATTERNS_SCHEMA = "site_id bigint, pattern string"


def patterns_to_sites(patterns: DataFrame) -> DataFrame:
    """Use each pattern as its site's ``apd_code``, so shared patterns, like shared codes, are processed once."""
    return patterns.selectExpr("site_id", "pattern AS apd_code").distinct()


def invalid_patterns(sites: DataFrame) -> DataFrame:
    """Return sites whose upper-cased pattern is an invalid regex, with the ``error``. These sites match nothing."""

    def get_errors(codes: pa.Array) -> pa.Array:
        return pa.array(map(pattern_error, codes.to_pylist()), pa.string())

    validated = site_codes(sites).withColumn(
        "error", F.arrow_udf(get_errors, "string")("code")
    )
    return validated.filter("error IS NOT NULL").withColumnRenamed("code", "pattern")


def candidate_pairs(rows: DataFrame, sites: DataFrame) -> DataFrame:
    """Pair each distinct location in ``rows`` with the patterns (``code``) whose rarest required literal it contains."""

    def extract_literals(codes: pa.Array) -> pa.Array:
        return pa.array(
            map(required_literals, codes.to_pylist()), pa.list_(pa.list_(pa.string()))
        )

    alternatives = F.posexplode(
        F.arrow_udf(extract_literals, "array<array<string>>")("code")
    ).alias("way", "literals")
    patterns = repartition_by_hash(site_codes(sites), "code").select("code").distinct()
    literals = checkpoint(
        patterns.select("code", alternatives).selectExpr(
            "code", "way", "explode(literals) AS literal"
        )
    )
    literal_matches = checkpoint(find_locations_containing(rows, literals, "literal"))
    rarest_literals = checkpoint(
        salted_join(
            literals,
            literal_matches.groupBy("literal").count(),
            ["literal"],
            "code",
            "left",
        )
        .groupBy("code", "way")
        .agg(F.expr("min(struct(coalesce(count, 0), literal)).literal AS literal"))
        .drop("way")
        .distinct()
    )
    (fan_out,) = rarest_literals.groupBy("literal").count().agg(F.max("count")).first()
    return (
        salted_join(
            literal_matches, rarest_literals, ["literal"], "apd", fan_out=fan_out or 1
        )
        .select("code", "apd")
        .distinct()
    )


def match_patterns(rows: DataFrame, sites: DataFrame) -> DataFrame:
    """Match like ``locations.match_codes``, but search for each code as a regex in the unmodified ``apd``."""

    def is_match(codes: pa.Array, locations: pa.Array) -> pa.Array:
        return pa.array(
            map(bool, map(re.search, codes.to_pylist(), locations.to_pylist())),
            pa.bool_(),
        )

    # Repartition to spread matching across all tasks, and sort so that each task compiles a pattern only once.
    candidates = checkpoint(
        repartition_by_hash(
            candidate_pairs(rows, sites), "code", "apd"
        ).sortWithinPartitions("code")
    )
    return broadcast_if_small(
        checkpoint(candidates.filter(F.arrow_udf(is_match, "boolean")("code", "apd")))
    )
