"""Merged column profiles against exact figures, whatever the order in which seasons arrive."""

from __future__ import annotations

import numpy as np
import pytest

from crease.plans import season_profiles
from crease.sources.raw import read_raw
from tests.test_jobs import _root


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_merged_figures_are_within_their_bounds(spark, request, folder):
    deliveries, path = read_raw(spark, request.getfixturevalue(folder), "ball_by_ball"), _root() + "/profiles"
    # The latest seasons first, one of them twice, the rest together.
    for seasons in ([2017], [2012], [2017], [s for s in range(2008, 2017) if s != 2012]):
        season_profiles.store_profiles(deliveries, path, "season", seasons)
    found = {r["attribute"]: r for r in season_profiles.merged_profile(spark, path).collect()}
    assert sorted(found) == sorted(deliveries.columns)
    table = deliveries.toPandas()
    whole = {name for name, kind in deliveries.dtypes if kind in ("int", "bigint")}
    for name, row in found.items():
        values = table[name].dropna()
        assert (row["row_count"], row["missing_count"]) == (len(table), len(table) - len(values)), name
        assert row["estimated_distinct"] == pytest.approx(values.nunique(), rel=0.05), name
        if name in whole and len(values):
            low, high = np.quantile(values.astype("int64"), [0.49, 0.51], method="inverted_cdf")
            assert low <= row["median_value"] <= high, name
        else:
            assert row["median_value"] is None, name
        text = values.map(lambda v: str(v).lower() if isinstance(v, (bool, np.bool_)) else str(int(v)) if name in whole else v)
        shares = text.value_counts() / len(table)
        frequent = row["frequent_values"]
        assert set(shares[shares >= 0.01].index) <= set(frequent) <= set(shares[shares >= 0.005].index), name
        assert frequent == sorted(frequent), name


def test_loading_a_season_again_replaces_its_profile(spark):
    path, schema = _root() + "/profiles", "v bigint, season int"
    season_profiles.store_profiles(spark.createDataFrame([(1, 1), (2, 2), (3, 2)], schema), path, "season", [1, 2])
    season_profiles.store_profiles(spark.createDataFrame([(None, 2)], schema), path, "season", [2])
    found = {r["attribute"]: tuple(r)[1:] for r in season_profiles.merged_profile(spark, path).collect()}
    assert found == {"v": (2, 1, 1.0, 1.0, ["1"]), "season": (2, 0, 2.0, 1.0, ["1", "2"])}
