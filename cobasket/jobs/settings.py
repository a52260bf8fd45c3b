"""Persist and validate a store's settings, so that later runs cannot mix incompatible results."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cobasket.filesystem import child, exists, read_text, write_text


def save_or_validate_settings(
    spark: SparkSession, store_path: str, **settings: object
) -> None:
    """Save ``settings`` for a new store, or raise ``ValueError`` if the saved settings differ."""
    path = child(store_path, "_settings.json")
    # An empty file means a run crashed while creating it, before any data was stored.
    saved_json = read_text(spark, path) if exists(spark, path) else ""
    if not saved_json:
        write_text(spark, path, json.dumps(settings, sort_keys=True))
    elif json.loads(saved_json) != settings:
        raise ValueError(
            f"{store_path} was made with other parameters: {saved_json}, not {settings}"
        )


def fingerprint(df: DataFrame) -> str:
    """Return an order-independent digest of the rows, suitable for saving as a setting."""
    hash_sum = F.sum(F.hash(*df.columns).cast("decimal(28, 0)"))
    return "{}:{}".format(*df.agg(count("*"), hash_sum).first())
