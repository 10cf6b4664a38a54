"""A registry of trained model versions under one root folder.

Layout::

    <root>/models/<version>/state/      fitted feature state (statistics table + params)
    <root>/models/<version>/model/      the forest and its metadata
    <root>/models/<version>/reports/    validation counts, importances, quality reports
    <root>/history/                     the append-only run history

A version is ``YYYYMMDD_HHMMSS_<suffix>`` in UTC, so names sort in time and two runs in
the same second never collide.  A version counts once its model metadata is written,
which happens last.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

from apiary.sources.fs import exists, list_names


def new_version() -> str:
    now = _dt.datetime.now(_dt.timezone.utc)
    return f"{now:%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:6]}"


def version_dir(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/models/{version}"


def history_path(root: str) -> str:
    return f"{root.rstrip('/')}/history"


def newest_version(spark: SparkSession, root: str) -> str:
    """The newest complete version under ``root``; ``FileNotFoundError`` if none."""
    for name in sorted(list_names(spark, f"{root.rstrip('/')}/models"), reverse=True):
        if exists(spark, f"{version_dir(root, name)}/model/metadata/_SUCCESS"):
            return name
    raise FileNotFoundError(f"no trained model under {root}")


def index_path(root: str) -> str:
    return f"{root.rstrip('/')}/index"


def add_to_index(spark: SparkSession, root: str, version: str, data_version: str, settings: dict) -> None:
    """Append one row for a completed version to the registry's index table."""
    import json

    row = [(version, data_version, json.dumps(settings, sort_keys=True))]
    spark.createDataFrame(row, "version string, data_version string, settings string").coalesce(1).write.mode(
        "append"
    ).parquet(index_path(root))


def find_version(spark: SparkSession, root: str, data_version: str, settings: dict) -> str | None:
    """The newest complete version trained on ``data_version`` with ``settings``, if any.

    One read of the index table answers it; a registry without an index is searched by
    reading version metadata, newest first.
    """
    import json

    from pyspark.sql import functions as F

    if exists(spark, index_path(root)):
        wanted = json.dumps(settings, sort_keys=True)
        rows = (
            spark.read.parquet(index_path(root))
            .where((F.col("data_version") == data_version) & (F.col("settings") == wanted))
            .select("version")
            .collect()
        )
        for name in sorted((r[0] for r in rows), reverse=True):
            if exists(spark, f"{version_dir(root, name)}/model/metadata/_SUCCESS"):
                return name
        return None
    for name in sorted(list_names(spark, f"{root.rstrip('/')}/models"), reverse=True):
        meta_dir = f"{version_dir(root, name)}/model/metadata"
        if not exists(spark, f"{meta_dir}/_SUCCESS"):
            continue
        meta = json.loads(spark.read.text(meta_dir).collect()[0][0])
        if meta.get("data_version") == data_version and meta.get("train_settings") == settings:
            return name
    return None
