"""Jobs against their reference SQL (DuckDB) on the sf0.01 tables."""

import pytest

from gridlake.plans import (
    ingest_sql,
    history,
    ingest,
    refresh,
    staging,
)
from tests.compare import assert_same, duck


INGEST_CASES = [
    (ingest.parse_landing_lines, ingest_sql.PARSE_LINES_SQL, [0, 1]),
    (ingest.rejected_landing_files, ingest_sql.REJECTED_FILES_SQL, [0]),
    (ingest.ingest_landing_files, ingest_sql.LOADED_ROWS_SQL, None),
    (ingest.land_batch_partitions, ingest_sql.LANDED_FILES_SQL, [0]),
]


@pytest.mark.parametrize("job,sql,key", INGEST_CASES, ids=[c[0].__name__ for c in INGEST_CASES])
def test_landing_job_matches_reference_sql(spark, tables, job, sql, key):
    assert_same(job(spark, tables), duck(tables), sql, key=key)
