"""Parse downloaded price files, whose headers vary by source, into a common bar schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    posexplode,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    try_element_at,
)

from tickwarden.functions.parsing import iso_date, plain_decimal, strip, whole_number

PRICE_FIELDS = ("open", "high", "low", "close", "adj_close")


def parse_downloads(downloads: DataFrame) -> DataFrame:
    """Parse each non-blank line after a download's header into a bar. Unparseable fields become null.

    Each header is parsed once to find the field positions. Lines are rebalanced across partitions before their
    fields are parsed, so a very large file does not cause a straggler task.
    """
    header_names = transform(
        split(substring_index("body", "\n", 1), ","),
        lambda name: translate(lower(strip(name)), " ", "_"),
    )
    positions = {name: _get_header_position(name) for name in (*PRICE_FIELDS, "volume")}
    positions["date"] = coalesce(
        _get_header_position("date"), _get_header_position("datetime")
    )
    lines = (
        downloads.withColumn("names", header_names)
        .withColumn(
            "at",
            struct(*[position.alias(name) for name, position in positions.items()]),
        )
        .select(
            "download_id",
            "symbol",
            "fetched_at",
            "at",
            posexplode(split("body", "\n")).alias("index", "line"),
        )
        .filter((col("index") > 0) & (strip(col("line")) != ""))
        .hint("rebalance")
        .withColumn("fields", split("line", ","))
    )
    return lines.select(
        "download_id",
        (col("index") + 1).alias("line_no"),
        "symbol",
        iso_date(substring(_get_field("date"), 1, 10)).alias("dt"),
        *[plain_decimal(_get_field(name)).alias(name) for name in PRICE_FIELDS],
        whole_number(_get_field("volume")).alias("volume"),
        "fetched_at",
    )


def find_empty_downloads(downloads: DataFrame) -> DataFrame:
    """Find the downloads that produce no bars because their body is null, empty or only a header."""
    has_data = coalesce(col("body").rlike(r"\n[^\S\n]*+\S"), lit(False))
    return downloads.filter(~has_data).select("download_id", "symbol", "fetched_at")


def _get_header_position(name: str) -> Column:
    return nullif(array_position("names", name), lit(0)).cast("int")


def _get_field(name: str) -> Column:
    return strip(try_element_at("fields", col(f"at.{name}")))
