"""Every job with reference SQL returns exactly the reference's rows."""

from __future__ import annotations

import pytest

from cardlake.plans import accounts, applications, editing, loading, reporting
from cardlake.plans.sql import names, reference_sql
from compare import diff, duck, rows_of_duck, rows_of_spark

JOBS = {}
for module in (accounts, applications, editing, loading, reporting):
    for n in names():
        if hasattr(module, n):
            JOBS[n] = getattr(module, n)


def test_every_reference_has_a_job():
    assert set(names()) <= set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", names())
def test_matches_reference(spark, root, folder, name):
    path = f"{root}/{folder}"
    got = rows_of_spark(JOBS[name](spark, path))
    want = rows_of_duck(duck(path), reference_sql(name))
    assert got == want, diff(got, want)
