"""Summaries of page view entries per domain and per language."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    percentile_approx,
    substring_index,
)

MOBILE_SUFFIX = ".m"
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def compute_domain_totals(entries: DataFrame) -> DataFrame:
    """Count lines, distinct `pages`, total `views` and missing or invalid view counts (`unread`) per domain."""
    return entries.groupBy("domain").agg(
        count("*").alias("line_count"),
        count_distinct("page_name").alias("pages"),
        coalesce(F.sum("view_count"), lit(0)).alias("views"),
        count_if(col("view_count").isNull()).alias("unread"),
    )


def estimate_view_quantiles(entries: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of each domain's `n` non-null view counts using mergeable sketches."""
    valid_entries = entries.filter(
        (col("domain") != "") & col("view_count").isNotNull()
    )
    estimates = percentile_approx(
        "view_count", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return valid_entries.groupBy("domain").agg(
        count("*").alias("n"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def compute_mobile_overlap(entries: DataFrame) -> DataFrame:
    """Count the distinct pages per language viewed on desktop only, on mobile only, or on both sites."""
    domain = col("domain")
    language = substring_index(domain, ".", 1)
    is_desktop = domain == language
    is_mobile = domain == concat(language, lit(MOBILE_SUFFIX))
    pages = (
        entries.filter(
            (language != "") & (col("page_name") != "") & (is_desktop | is_mobile)
        )
        .groupBy(language.alias("language"), "page_name")
        .agg(bool_or(is_desktop).alias("desktop"), bool_or(is_mobile).alias("mobile"))
    )
    desktop = col("desktop")
    mobile = col("mobile")
    return pages.groupBy("language").agg(
        count_if(desktop & mobile).alias("both_sites"),
        count_if(~mobile).alias("desktop_only"),
        count_if(~desktop).alias("mobile_only"),
    )
