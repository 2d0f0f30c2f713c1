"""Run corpus pipeline stages with checkpoints, so a failed run resumes after its last completed stage."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from aislewright.llm.queries import read_table
from aislewright.llm.steps import written
from aislewright.sources.folders import CommitLog, Folder
from aislewright.sources.scratch import scratch_scope

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, work_dir: str
) -> DataFrame:
    """Apply ``stages`` in order to the ``documents`` table, checkpointing each output as Parquet under ``work_dir``.

    A stage is complete once its output is committed to a manifest; its intermediate files are cleaned up as it ends.
    Completed stages are matched by name, and the run resumes at the first mismatch. A ``work_dir`` is tied to one input
    and rejects any other ``data_dir``; use a new one if the source tables themselves have changed.
    """
    log = CommitLog(Folder(spark, work_dir))
    manifest = log.latest()
    if manifest.get("data_dir", data_dir) != data_dir:
        raise ValueError(f"{work_dir} holds a run over {manifest['data_dir']}")
    docs = read_table(spark, data_dir)
    completed = manifest.get("stages", [])
    for index, (name, stage) in enumerate(stages):
        if index < len(completed) and completed[index]["name"] == name:
            docs = spark.read.parquet(log.folder / completed[index]["folder"])
            continue
        previous_manifest = log.latest()
        output_dir = log.new_data_folder()
        with scratch_scope(spark):
            docs = written(stage(spark, docs, data_dir), log.folder / output_dir)
        completed = [
            *completed[:index],
            {"name": name, "folder": output_dir, "n_rows": docs.count()},
        ]
        log.commit(previous_manifest, data_dir=data_dir, stages=completed)
    return docs


def get_stage_row_counts(spark: SparkSession, work_dir: str) -> dict[str, int]:
    """Return the output row count of each completed stage, in stage order."""
    return {
        stage["name"]: stage["n_rows"]
        for stage in CommitLog(Folder(spark, work_dir)).latest().get("stages", [])
    }
