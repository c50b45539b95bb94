"""Every job with an SQL statement of its result returns exactly that
result, on the regular tables and on the copy with nulls, repeated rows
and repeated keys."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck, sf_dir
from vendorlens.plans import jobs
from vendorlens.plans.statements import STATEMENTS

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, name, folder):
    data = sf_dir(folder)
    result = getattr(jobs, name)(spark, data)
    con = duck(data)
    expected = con.execute(STATEMENTS[name])
    expected_columns = [d[0] for d in expected.description]
    assert result.columns == expected_columns
    assert_same_rows(result.collect(), expected.fetchall(), result.columns)
