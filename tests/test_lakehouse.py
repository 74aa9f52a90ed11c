"""The refresh of the whole lakehouse stores what the single jobs return, every time anew."""

from __future__ import annotations

import os

import pytest

from quarry.plans import lakehouse, wiki
from tests.oracle import duck, duck_rows, spark_rows


@pytest.mark.parametrize("landing", ["sf0.001", "odd"])
def test_refresh_holds_every_table(spark, data_root, landing):
    folder = os.path.join(data_root, landing)
    want = duck_rows(duck(folder), lakehouse.TABLE_SIZES_SQL)
    want[("silver", "characters", wiki.wiki_character_core(spark, folder).count())] += 1
    for _ in range(2):
        assert spark_rows(lakehouse.lakehouse_refresh(spark, folder)) == want
