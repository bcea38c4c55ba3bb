"""Map till locations (``apd``) to sites."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.operators.joins import salted_join
from tillcast.runtime import broadcast_if_small, checkpoint


def location_matches(pattern: str) -> Column:
    """Check whether the regex matches anywhere in ``apd``. The pattern is upper-cased but ``apd`` is not."""
    return F.col("apd").rlike(pattern.upper())


def sales_per_location(sales: DataFrame) -> DataFrame:
    """Count the sales at each location as ``n_sales``."""
    return sales.groupBy("apd").agg(F.count("*").alias("n_sales"))


def sales_per_pattern(sales: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Count sales per pattern and matching location. Each location is tested only once."""
    matched_patterns = F.array(
        *(F.when(location_matches(pattern), pattern) for pattern in patterns)
    )
    return sales_per_location(sales).select(
        F.explode(F.array_compact(matched_patterns)).alias("apd_pattern"),
        "apd",
        "n_sales",
    )


def site_codes(sites: DataFrame) -> DataFrame:
    """Return each site's upper-cased ``code``. Sites with a null code match nothing and are dropped."""
    return sites.filter(F.col("apd_code").isNotNull()).select(
        "site_id", F.upper("apd_code").alias("code")
    )


def join_sites_by_code(
    rows: DataFrame, sites: DataFrame, rows_per_code: int = 1
) -> DataFrame:
    """Join ``rows`` to every site with the same ``code``. ``rows_per_code`` is the approximate fan-out.

    The site codes are broadcast if small, which avoids shuffling ``rows`` unless a code is a hot key.
    """
    codes = broadcast_if_small(site_codes(sites))
    return salted_join(codes, rows, ["code"], "site_id", fan_out=rows_per_code).drop(
        "code"
    )


def find_locations_containing(
    rows: DataFrame, search_terms: DataFrame, column: str
) -> DataFrame:
    """Pair each distinct location in ``rows`` with every distinct ``search_terms[column]`` value it contains.

    Joining on ``contains`` would compare every location with every term. Instead, each location is
    exploded into substrings of only the few lengths found among the terms, and these are equi-joined
    to the terms. An empty string matches every location.
    """
    term_lengths = search_terms.agg(F.collect_set(F.length(column))).scalar()
    substrings = (
        "transform(sequence(1, length(apd) - size + 1), at -> substring(apd, at, size))"
    )
    return (
        rows.select("apd")
        .distinct()
        .select("apd", term_lengths.alias("sizes"))
        .select("apd", F.explode("sizes").alias("size"))
        .filter("size <= length(apd)")
        .selectExpr("apd", f"explode(array_distinct({substrings})) AS {column}")
        .join(broadcast_if_small(search_terms.select(column)), column, "left_semi")
    )


def match_codes(rows: DataFrame, sites: DataFrame) -> DataFrame:
    """Pair each distinct location in ``rows`` with every distinct site ``code`` it contains.

    Many sites may share a code, so callers aggregate by code before calling ``join_sites_by_code``.
    The pairs are checkpointed eagerly and broadcast if small, so sales can be joined without a shuffle.
    """
    return broadcast_if_small(
        checkpoint(find_locations_containing(rows, site_codes(sites), "code"))
    )


def location_map(sales: DataFrame, sites: DataFrame) -> DataFrame:
    """Map each location to its sites, with site and sale counts. Unmatched locations get a null site."""
    locations = checkpoint(sales_per_location(sales))
    matches = match_codes(locations, sites)
    site_counts = (
        matches.join(site_codes(sites).groupBy("code").count(), "code")
        .groupBy("apd")
        .agg(F.sum("count").alias("n_sites"))
    )
    matched = join_sites_by_code(
        locations.join(site_counts, "apd").join(matches, "apd"), sites
    )
    unmatched = locations.join(matches, "apd", "left_anti").withColumn(
        "n_sites", F.lit(0)
    )
    mapped = matched.unionByName(unmatched, allowMissingColumns=True)
    return mapped.select("apd", "site_id", "n_sites", "n_sales")
