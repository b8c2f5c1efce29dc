"""The stored warehouse: reruns, stops at any step, and the backfill of past days."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from curio import sinks
from curio.plans import refresh
from curio.sinks import versions
from curio.sources.tables import Warehouse


class Stop(Exception):
    pass


class Without:
    """Staging tables that lack the loads of some days."""

    def __init__(self, staging, first, last):
        self.spark, self._staging, self._range = staging.spark, staging, (F.lit(first), F.lit(last))

    def __getattr__(self, name):
        loaded = {"up_detail": "update_ts", "work_programs": "valid_from"}.get(name)
        table = getattr(self._staging, name)
        return table.where(~F.to_date(loaded).between(*self._range)) if loaded else table


def contents(spark, root):
    return {name: sorted(map(repr, refresh.stored_table(spark, root, name).collect())) for name in refresh.STEPS}


def files(root):
    return {os.path.join(folder, x): os.stat(os.path.join(folder, x)).st_mtime_ns
            for folder, _, names in os.walk(root) for x in names if x.endswith(".parquet")}


@pytest.fixture(scope="module")
def staging(spark, data_dir):
    return Warehouse(spark, os.path.join(data_dir, "sf0.001"))


@pytest.fixture(scope="module")
def whole(spark, staging, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("whole"))
    counts = {r.table_name: r.row_count for r in refresh.daily_refresh(spark, staging.root, root).collect()}
    return root, counts


def test_rerun_gives_the_same_tables(spark, staging, whole):
    root, first = whole
    before = contents(spark, root)
    second = {r.table_name: r.row_count for r in refresh.daily_refresh(spark, staging.root, root).collect()}
    assert first == second == {name: len(rows) for name, rows in before.items()} and len(first) == 14
    assert contents(spark, root) == before


def test_backfill_equals_a_full_refresh_and_leaves_other_days(spark, staging, whole, scratch):
    first, last = refresh.month_before(staging.up_detail)
    refresh.refresh_tables(Without(staging, first, last), scratch)
    assert contents(spark, scratch)["plan_daily"] != contents(spark, whole[0])["plan_daily"]
    before = files(f"{scratch}/dds/plan_daily")
    done = refresh.backfill(staging, scratch, first, last)
    assert done["plan_daily"] and all(str(first) <= x <= str(last) for x in done["plan_daily"])
    assert before.items() <= files(f"{scratch}/dds/plan_daily").items()
    assert contents(spark, scratch) == contents(spark, whole[0])
    before = files(f"{scratch}/dds"), files(f"{scratch}/cdm/mart_plans")
    assert not any(refresh.backfill(staging, scratch, first, last).values())
    assert refresh.backfill(staging, scratch, dt.date(1999, 1, 1), dt.date(1999, 2, 1)) == {}
    after = files(f"{scratch}/dds"), files(f"{scratch}/cdm/mart_plans")
    assert {k: v for k, v in before[0].items() if "discipline_editors" not in k}.items() <= after[0].items() and before[1] == after[1]
    assert contents(spark, scratch) == contents(spark, whole[0])


def test_a_stop_at_any_step_leaves_whole_tables(spark, staging, whole, scratch):
    first, last = refresh.month_before(staging.up_detail)
    refresh.refresh_tables(Without(staging, first, last), scratch, ["dim_states", "plan_daily", "mart_plans"])
    old = sorted(map(repr, refresh.stored_table(spark, scratch, "plan_daily").collect()))
    new = sorted(map(repr, refresh.stored_table(spark, whole[0], "plan_daily").collect()))
    for step, rows in (("written", old), ("written", old), ("current", new), ("written", new)):
        def stop(name, done, step=step):
            if done == step:
                raise Stop(name)
        with pytest.raises(Stop):
            refresh.refresh_tables(staging, scratch, ["plan_daily"], stop)
        assert sorted(map(repr, refresh.stored_table(spark, scratch, "plan_daily").collect())) == rows


def test_parts_change_together_and_alone(spark, scratch):
    def frame(rows):
        return spark.createDataFrame(rows, "day int, v string")
    by, path = F.col("day"), f"{scratch}/t"
    sinks.replace(frame([(1, "a"), (2, "b"), (3, "c")]), path, by)
    assert versions.update_parts(frame([(1, "a"), (2, "x"), (4, "d")]), path, by, [1, 2, 3, 4]) == ["2", "3", "4"]
    assert versions.update_parts(frame([(2, "y")]), path, by, [2]) == ["2"]

    def stop(_):
        raise Stop
    with pytest.raises(Stop):
        versions.update_parts(frame([(1, "z"), (2, "z")]), path, by, [1, 2], stop)
    assert sorted(map(tuple, sinks.read_stored(spark, path).collect())) == [(1, "a"), (2, "y"), (4, "d")]
    assert sorted(map(tuple, sinks.read_stored(spark, path, [2, 9]).collect())) == [(2, "y")]
    sinks.replace(frame([]), path, by)
    assert sinks.read_stored(spark, path).collect() == []
    with pytest.raises(ValueError, match="outside"):
        versions.update_parts(frame([(5, "z")]), path, by, [1])
