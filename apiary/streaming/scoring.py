"""Score scoring requests as a stream with the model version pinned at start.

Every record is scored alone (stored statistics and fill values only; the batch-mean
fallback is refused on streams), so micro-batch boundaries never change a result.
Scored rows and rejected rows go to two append-only file sinks, each with its own
checkpoint, so a restart neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from apiary.plans.score import SCORED_COLUMNS, Scorer, split_requests
from apiary.sources.fs import exists
from apiary.streaming.triggers import with_trigger


def start_score_stream(
    spark: SparkSession,
    requests: DataFrame,
    registry_root: str,
    out_dir: str,
    checkpoint_dir: str,
    version: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> tuple[str, list[StreamingQuery]]:
    """Start scoring; returns the pinned model version and the two running queries.

    The version is kept beside the checkpoint, so a restarted stream goes on with it even
    when the registry holds a newer model.
    """
    pinned = f"{checkpoint_dir}/model_version"
    kept = spark.read.schema("version string").parquet(pinned).first() if exists(spark, pinned) else None
    if kept and version not in (None, kept[0]):
        raise ValueError(f"this stream scores with model {kept[0]}, not {version}")
    scorer = Scorer(spark, registry_root, kept[0] if kept else version)
    if not kept:
        spark.createDataFrame([(scorer.version,)], "version string").coalesce(1).write.mode("append").parquet(pinned)
    accepted, rejected = split_requests(requests)
    scored = scorer.score(accepted)
    queries = []
    for name, df in (("scored", scored), ("rejected", rejected)):
        w = with_trigger(
            df.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_dir}/{name}").outputMode("append"),
            available_now,
            processing_time,
        )
        queries.append(w.start(f"{out_dir}/{name}"))
    return scorer.version, queries


def read_scored(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/scored").select(*SCORED_COLUMNS)
