import pytest

from marketlake.operators import references
from marketlake.plans import jobs
from tests.conftest import assert_same, bag, duck


@pytest.mark.parametrize("which", ["small", "odd"])
def test_report_and_quarantine(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(jobs.quarantine_orphans(spark, folder), folder, references.ORPHANS_SQL)
    lake = jobs.lake_for(spark, folder)
    for r in references.REFERENCES:
        expected, columns = duck(folder, f"""SELECT * FROM {r.table.landing} WHERE {r.column} NOT IN (
            SELECT {r.column} FROM {r.target.landing} WHERE {r.column} IS NOT NULL)""")
        found = spark.read.parquet(lake.processing_path(f"quarantine/{r.table.landing}-{r.column}"))
        assert found.columns == columns and bag(found.collect()) == bag(expected)
