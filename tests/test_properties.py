"""Properties of the replay and the published views."""

import os

import pytest
from pyspark.sql import functions as F

from agrolens.operators import mart
from agrolens.plans.dashboards import VIEW_NAMES, Dashboards
from agrolens.plans.model import Mart
from agrolens.sources import production_feed
from agrolens.sources.tables import read_table

DATA = os.environ.get("TEST_DATA_DIR", "")
ROOT = os.path.join(DATA, "sf0.001")


def _fact(bodies):
    return sorted(map(tuple, mart.production_fact(production_feed.rows(production_feed.attempts(bodies))).collect()))


@pytest.mark.skipif(not os.path.isdir(ROOT), reason="needs the sf0.001 tables")
@pytest.mark.parametrize("parts", [1, 3, 16])
def test_input_order_and_partitioning_do_not_matter(spark, parts):
    bodies = read_table(spark, ROOT, "production_bodies")
    shuffled = bodies.orderBy(F.xxhash64("body_id", F.lit(parts))).repartition(parts)
    assert _fact(shuffled) == _fact(bodies)


@pytest.mark.skipif(not os.path.isdir(ROOT), reason="needs the sf0.001 tables")
def test_registered_views_answer_bound_sql(spark):
    d = Dashboards(Mart(spark, ROOT))
    d.register_views()
    assert {t.name for t in spark.catalog.listTables()} >= set(VIEW_NAMES)
    got = spark.sql("SELECT count(*) FROM production_view WHERE municipality ILIKE :m", args={"m": "%a%"}).first()[0]
    expected = d.production_view().where(F.ilike(F.col("municipality"), F.lit("%a%"))).count()
    assert got == expected
