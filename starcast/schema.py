"""Listing schemas for tables, CSV files and the update feed."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Maps each listing column to its header in a catalog CSV file, in file order.
CSV_HEADINGS = {
    "app": "App",
    "category": "Category",
    "rating": "Rating",
    "reviews": "Reviews",
    "app_size": "Size",
    "installs": "Installs",
    "app_type": "Type",
    "price": "Price",
    "content_rating": "Content Rating",
    "genres": "Genres",
    "last_updated": "Last Updated",
    "current_ver": "Current Ver",
    "android_ver": "Android Ver",
}

LISTING_COLUMNS = tuple(CSV_HEADINGS)

# Only the rating is parsed on ingestion, so that the audit can still detect malformed counts.
LISTING_SCHEMA = StructType(
    [
        StructField(name, DoubleType() if name == "rating" else StringType())
        for name in LISTING_COLUMNS
    ]
)

RAW_SCHEMA = StructType([StructField("row_id", LongType()), *LISTING_SCHEMA])
CLEAN_SCHEMA = StructType(
    [
        (
            StructField(field.name, LongType())
            if field.name in ("reviews", "installs")
            else field
        )
        for field in RAW_SCHEMA
    ]
)
SCORED_SCHEMA = StructType([*CLEAN_SCHEMA, StructField("pred", DoubleType())])

FEED_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("seen_at", TimestampType()),
        *LISTING_SCHEMA.fields,
    ]
)

# Target and feature columns of the rating models. Factors are listed in fitting order.
TARGET = "rating"
FACTORS = ("category", "installs", "genres")


class SchemaError(ValueError):
    """Raised when required columns are missing or have the wrong data types."""


def require_listing_columns(df: DataFrame) -> DataFrame:
    """Return ``df`` after validating that all listing columns are present."""
    missing_columns = [name for name in LISTING_COLUMNS if name not in df.columns]
    if missing_columns:
        raise SchemaError(f"missing listing columns: {', '.join(missing_columns)}")
    return df


def require_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Return ``df`` after validating that it has the columns of ``schema``, by name and type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError("; ".join(mismatches))
    return df
