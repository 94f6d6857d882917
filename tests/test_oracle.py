"""Jobs against independent SQL restatements, on the small extract and on rows with repeats and NULLs."""

from __future__ import annotations

import os

import pytest

from retailstar.plans import jobs
from retailstar.plans.oracle_sql import ORACLE_SQL
from retailstar.streaming import activity
from tests.compare import compare


def _job(name):
    return getattr(jobs, name, None) or getattr(activity, name, None) or getattr(jobs, "build_" + name)


def _dirs():
    base = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(base, "sf0.001")]
    odd = os.path.join(os.path.dirname(base.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(base, "odd")):
        out.append(os.path.join(base, "odd"))
    elif os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("source_dir", _dirs(), ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, name, source_dir):
    ok, msg = compare(_job(name)(spark, source_dir), ORACLE_SQL[name], source_dir)
    assert ok, msg
