"""Versioned storage for fitted models and their evaluation metrics."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import SparkSession

from loanloom.sources.files import Folder

log = logging.getLogger(__name__)


def save_model(
    spark: SparkSession, path: str, model: Any, metrics: dict | None = None
) -> int:
    """Save a JSON-serialisable model under ``path`` and return its version number. Earlier versions are retained."""
    version = Folder(spark, path).append_to_log(
        "versions", {"model": model, "quality": metrics}
    )
    log.info("saved version %d of %s with quality %s", version, path, metrics)
    return version


def load_model(spark: SparkSession, path: str) -> dict:
    """Load the latest version as a dict with ``model`` and ``quality`` keys."""
    latest_entry = Folder(spark, path).last_in_log("versions")
    if latest_entry is None:
        raise FileNotFoundError(f"no model has been saved in {path}")
    return latest_entry
