"""Users' requests are erased from every layer, and stay away."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same
from tests.test_pipelines import _made_up
from weblake.jobs import pipelines
from weblake.jobs import reference_sql as ref
from weblake.plans import erasure


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gold_equals_a_lake_that_never_had_the_user(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    assert_same(pipelines.erase_users(spark, root), ref.ERASE_USERS_SQL, root)


def test_stored_bronze_has_few_partitions_however_many_batches(spark, scratch):
    lines = _made_up(spark, *[{"event_id": f"e{i}", "source_file": f"bronze/{i}.json"} for i in range(300)])
    erasure.store_bronze(lines, scratch)
    stored = erasure.read_bronze_table(spark, scratch)
    assert stored.select(erasure.FILE_COLUMN).distinct().count() <= erasure.FILE_BUCKETS
    assert stored.select("source_file").distinct().count() == 300
