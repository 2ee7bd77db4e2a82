"""Every job that carries a ``<JOB>_SQL`` statement must agree with it at sf0.01."""

import importlib
import pkgutil

import pytest

import tessera.plans
from tests.compare import assert_same


def _pairs():
    out = []
    for mod in pkgutil.iter_modules(tessera.plans.__path__):
        module = importlib.import_module(f"tessera.plans.{mod.name}")
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[:-4].lower()
                if hasattr(module, job):
                    out.append(pytest.param(module, job, getattr(module, name), id=job))
    return out


ORDERED = {"category_stats", "order_revenue_by_user", "popular_products", "monthly_revenue", "geo_near"}


@pytest.mark.parametrize("module,job,sql", _pairs())
def test_job_matches_sql(spark, sf001, duck, module, job, sql):
    df = getattr(module, job)(spark, sf001)
    assert_same(df, duck, sql, ordered=job in ORDERED)
