import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def corpus(small, tmp_path_factory):
    """Write the small dataset's corpus tables with synthetic edge cases and duplicates appended."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    edge_cases = {
        "documents": ("doc_id", "text", EDGE_CASE_TEXTS),
        "pages": ("page_id", "html", EDGE_CASE_TEXTS),
        "embeddings": (
            "vec_id",
            "embedding",
            [[0.0] * 64, None, [None] * 64, [float("nan")] * 64, [0.1] * 64],
        ),
        "labels": ("doc_id", "toxic", [None]),
    }
    for name, (key, column, values) in edge_cases.items():
        table = pq.read_table(f"{small}/{name}.parquet")
        extra_rows = [
            {key: 100_000 + 100 * i, column: value}
            for i, value in enumerate(values * 2)
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(extra_rows, table.schema)]),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)
