"""Persist fitted models for later runs. Saving a model never affects readers of the previous version."""

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from aislewright.sources.folders import CommitLog, Folder


class Model(NamedTuple):
    """A fitted model. All state that scales with the catalogue is in ``table``, which is joined, never collected."""

    table: DataFrame
    pipeline: PipelineModel | None = None


def save_model(
    spark: SparkSession, path: str, model: Model, metrics: dict[str, float | None]
) -> None:
    """Save ``model`` and its evaluation ``metrics`` as the latest version under ``path``."""
    commit_log = CommitLog(Folder(spark, path))
    manifest = commit_log.latest()
    folder = commit_log.new_data_folder()
    model.table.write.parquet(commit_log.folder / f"{folder}/table")
    if model.pipeline:
        model.pipeline.write().save(commit_log.folder / f"{folder}/pipeline")
    commit_log.commit(manifest, model=folder, report=metrics)


def load_model(spark: SparkSession, path: str) -> tuple[Model, dict[str, float | None]]:
    """Load the latest model under ``path`` and its evaluation metrics."""
    commit_log = CommitLog(Folder(spark, path))
    manifest = commit_log.latest()
    if not manifest["version"]:
        raise FileNotFoundError(f"no model at {path}")
    folder = Folder(spark, commit_log.folder / manifest["model"])
    pipeline = (
        PipelineModel.load(folder / "pipeline") if folder.has("pipeline") else None
    )
    return Model(spark.read.parquet(folder / "table"), pipeline), manifest["report"]
