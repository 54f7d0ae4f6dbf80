"""Tests that repacking shuffles packed rows rather than the many metrics they explode into."""

from sheetfold import ResultStore
from sheetfold.plans.inbox import regroup_all_into
from sheetfold.plans.repack import repack
from tests.support import row_multiset, lookups, rows, session_options, make_sheet_set
from tests.test_scale import NO_BROADCAST_NO_AQE_CONF, capture_write_plans
from tests.test_sizes import SHEET


def test_small_sheet_is_unpacked_and_repacked_in_one_task(spark, tmp_path):
    source_store, target_store = (
        ResultStore(spark, str(tmp_path / name)) for name in ("old", "new")
    )
    regroup_all_into(
        source_store,
        make_sheet_set(spark, {"s": SHEET}),
        lookups(spark, [("i", "n_A")]),
    )
    with session_options(spark, NO_BROADCAST_NO_AQE_CONF):
        draft_plan, *_ = capture_write_plans(
            lambda: repack(source_store, target_store, ("B", "A"))
        )
    assert "Exchange" not in draft_plan[: draft_plan.index("Generate posexplode")]
    assert rows(target_store.results().filter("row_kind = 'packed'")) == row_multiset(
        ("s", "packed", "n", "_1")
    )
