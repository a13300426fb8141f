"""Every job that has reference SQL returns the same rows as DuckDB running it."""

import pytest

from circulo.plans import jobs
from tests.oracle import SQL_DIR, compare, reference_sql

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_matches_reference(spark, data_root, name, dataset):
    data_dir = f"{data_root}/{dataset}"
    ok, why = compare(getattr(jobs, name)(spark, data_dir), data_dir, reference_sql(name))
    assert ok, why
