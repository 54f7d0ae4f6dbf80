"""Tests that queries built on the main job shuffle no more data than the job itself."""

import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from sheetfold import ResultStore
from sheetfold.operators.sheets import count_rows_per_sheet
from sheetfold.queries import regrouping
from sheetfold.scratch import stage
from tests.support import (
    row_multiset,
    flatten,
    rows,
    session_options,
    table,
    write_data_folder,
)
from tests.test_scale import NO_BROADCAST_NO_AQE_CONF, capture_write_plans
from tests.test_sizes import SHEET, find_shuffle_below


def capture_draft_plan_and_rows(spark, folder, query):
    """Run the query on a single-sheet folder and return its regrouping plan and output rows."""
    folder = write_data_folder(
        folder,
        inbox_files=[("s.mdb", True)],
        sheet_rows=flatten({"s.mdb": SHEET}),
        id_dictionary=[("i", "n_B")],
        category_lines=[(1, "A"), (2, "B")],
    )
    result_dfs = []
    with session_options(spark, NO_BROADCAST_NO_AQE_CONF):
        plans = capture_write_plans(lambda: result_dfs.append(query(spark, folder)))
    (draft_plan,) = (plan for plan in plans if "collect_list(struct(slot" in plan)
    return draft_plan, rows(result_dfs[0])


def test_unpack_results_averages_and_packs_metrics_in_one_task(spark, tmp_path):
    draft_plan, actual = capture_draft_plan_and_rows(
        spark, tmp_path, regrouping.unpack_results
    )
    assert "REPARTITION_BY_NUM" in find_shuffle_below(
        draft_plan, "collect_list(struct(slot"
    )
    assert actual == row_multiset(("s.mdb", "n", "BET", 1, "B", 1))


def test_mapped_and_copied_rows_reuse_dictionary_exchange(spark, tmp_path):
    draft_plan, actual = capture_draft_plan_and_rows(
        spark, tmp_path, regrouping.regroup_custom_settings
    )
    assert re.search(r"ReusedExchange \[id_key#\d+, name#", draft_plan)
    assert actual == row_multiset(
        ("s.mdb", "header", "Flop_hand", "AGGRESSIVE"), ("s.mdb", "packed", "n", "|1")
    )


def test_results_are_saved_sorted_and_shuffled_only_by_compaction(spark, tmp_path):
    def read_sheet_ids_per_file():
        files = store.results().inputFiles()
        return [pq.read_table(file)["sheet_id"].to_pylist() for file in files]

    unsorted_df = table(
        spark, "sheet_rows", [(str(n % 7), str(n)) for n in range(700)]
    ).repartition(4)
    results_df = stage(unsorted_df.withColumn("row_kind", lit("copied")))
    store = ResultStore(spark, str(tmp_path))
    outcomes_df = count_rows_per_sheet(results_df, "n_result")
    plans = capture_write_plans(lambda: store.save(outcomes_df, results=results_df))
    (save_plan,) = (plan for plan in plans if "row_kind" in plan)
    assert "Exchange" not in save_plan
    assert all(
        sheet_ids == sorted(sheet_ids) for sheet_ids in read_sheet_ids_per_file()
    )
    assert rows(store.results().select(*results_df.columns)) == rows(results_df)

    store.compact()
    file_counts = Counter(
        sheet_id
        for sheet_ids in read_sheet_ids_per_file()
        for sheet_id in set(sheet_ids)
    )
    assert list(file_counts.values()) == [1] * 7
