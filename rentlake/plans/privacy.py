"""Pseudonymization and masking of personal data before sharing."""

from __future__ import annotations

from pyspark.sql import DataFrame


from rentlake.functions import mask_email, salted_sha256

DEFAULT_SALT = "rental-analytics-v1"


def pseudonymize(df: DataFrame, column: str = "user_id", salt: str = DEFAULT_SALT) -> DataFrame:
    """Replace ``column`` by the lower-case hex SHA-256 of salt + value; NULL stays NULL.

    The same value always maps to the same pseudonym under one salt, so joins
    and distinct counts still work.
    """
    return df.withColumn(column, salted_sha256(column, salt))


def mask_contacts(df: DataFrame, column: str = "contact_email") -> DataFrame:
    """Mask an email column as first character + '***' + the part from the first '@'."""
    return df.withColumn(column, mask_email(column))


def drop_contacts(df: DataFrame, column: str = "contact_email") -> DataFrame:
    """Remove a personal-data column entirely."""
    return df.drop(column) if column in df.columns else df



