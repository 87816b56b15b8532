"""The audit of keys and times in the source tables."""

import pytest

from cohortlab.plans import audit, audit_sql
from tests.oracle import check_against_sql


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_audit_matches_reference_sql_and_its_own_rows(spark, request, folder, tmp_path):
    source = request.getfixturevalue(folder)
    counts = check_against_sql(audit.audit_source_tables(spark, source, str(tmp_path)), audit_sql.SOURCE_AUDIT_SQL, source)
    written = {r["check_name"]: r["count"] for r in spark.read.parquet(f"{tmp_path}/failing_rows").groupBy("check_name").count().collect()}
    assert written == {r.check_name: r.n_failed for r in counts.itertuples() if r.n_failed}
