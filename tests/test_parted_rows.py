"""Jobs that set bad rows aside pass all others on as they were."""

from __future__ import annotations

from collections import Counter

import pytest

from tunelens.plans import catalog_jobs
from tunelens.sources.stores import Store
from tunelens.sources.tables import read_table


@pytest.mark.parametrize(
    ("name", "part", "added"),
    [("track_catalog", catalog_jobs.part_catalog, ["valid", "problems"])],
)
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_both_parts_make_up_the_table(spark, request, tmp_path, name, part, added, dataset):
    rows = read_table(spark, request.getfixturevalue(dataset), name)
    usable, quarantine = Store(location=f"{tmp_path}/usable"), Store(location=f"{tmp_path}/quarantine")
    part(rows, usable, quarantine)
    kept, aside = usable.read(spark), quarantine.read(spark)
    assert kept.columns == rows.columns and set(aside.columns) == {*rows.columns, *added}
    assert kept.count() > 0 and aside.count() > 0
    both = kept.union(aside.select(rows.columns))
    assert Counter(map(str, both.collect())) == Counter(map(str, rows.collect()))
