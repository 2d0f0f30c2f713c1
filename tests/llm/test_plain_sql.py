import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from aislewright.llm import plain_sql, queries
from tests.helpers import assert_same_rows, collect_dicts, run_sql
from tests.llm.corpora import make_edge_case_rows, read_sample_rows

STATEMENTS = {
    queries.ngram_jaccard_join: plain_sql.NEAR_DUPLICATE_GROUPS_SQL,
    queries.quality_rules: plain_sql.QUALITY_VERDICTS_SQL,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_equals_reference_sql_on_samples_and_edge_cases(
    spark, samples, tmp_path, query
):
    texts = [text for _, text in read_sample_rows(samples) + make_edge_case_rows()]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    assert_same_rows(
        collect_dicts(query(spark, str(tmp_path))),
        run_sql(STATEMENTS[query], tmp_path, ["documents"]),
    )
