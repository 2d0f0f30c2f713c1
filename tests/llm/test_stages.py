import pytest

from aislewright.llm.stages import get_stage_row_counts, run_stages
from aislewright.llm.steps import written
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import documents


def crash(spark, docs, data_dir):
    raise RuntimeError("stopped")


def keep(condition):
    return lambda spark, docs, data_dir: written(docs.filter(condition))


def test_run_resumes_after_last_completed_stage(spark, paths):
    data_dir, other_dir, work_dir = paths("data", "other", "work")
    input_df = documents(spark, [(n, "text") for n in range(6)])
    input_df.write.parquet(f"{data_dir}/documents.parquet")
    assert get_stage_row_counts(spark, work_dir) == {}

    with pytest.raises(RuntimeError, match="stopped"):
        run_stages(
            spark,
            [("even", keep("doc_id % 2 = 0")), ("positive", crash)],
            data_dir,
            work_dir,
        )
    assert get_stage_row_counts(spark, work_dir) == {"even": 3}

    resumed_df = run_stages(
        spark, [("even", crash), ("positive", keep("doc_id > 0"))], data_dir, work_dir
    )
    assert (
        collect_sorted_tuples(resumed_df, "doc_id") == [(2,), (4,)]
        and resumed_df.dtypes == input_df.dtypes
    )

    run_stages(spark, [("even", crash), ("none", keep("false"))], data_dir, work_dir)
    assert get_stage_row_counts(spark, work_dir) == {"even": 3, "none": 0}
    assert (
        run_stages(spark, [("even", crash), ("none", crash)], data_dir, work_dir).dtypes
        == input_df.dtypes
    )

    with pytest.raises(ValueError, match="holds a run over"):
        run_stages(spark, [("even", crash)], other_dir, work_dir)
