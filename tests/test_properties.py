"""Tests for invariants that must hold for any input, run on the edge-case tables."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from sheetfold import Lookups, SheetSet, regroup
from sheetfold.operators.dictionary import mapped_rows, unmapped_rows
from sheetfold.operators.merge import deduplicate_by_id
from sheetfold.operators.sheets import filter_data_rows
from sheetfold.operators.validation import filter_accepted_rows, filter_rejected_rows
from sheetfold.queries.inputs import Inputs
from tests.support import rows


@pytest.fixture(scope="module")
def inputs(spark, awkward_folder):
    return Inputs(spark, awkward_folder)


@pytest.fixture(scope="module")
def regrouped(inputs):
    return regroup(inputs.inbox, inputs.lookups)


def test_edge_case_tables_cover_all_rejection_reasons_and_many_accepted_sheets(
    regrouped,
):
    reason_counts = rows(regrouped.outcomes.select("reason"))
    assert len(reason_counts) == 11 and reason_counts[()] >= 15


def test_output_is_independent_of_row_order_and_partitioning(inputs, regrouped):
    def reorder_rows(df):
        return df.repartition(13).sortWithinPartitions(xxhash64(*df.columns))

    reordered_output = regroup(
        SheetSet(inputs.inbox.sheet_ids, reorder_rows(inputs.sheet_rows)),
        Lookups.of(reorder_rows(inputs.dictionary), inputs.categories),
    )
    assert rows(reordered_output.results) == rows(regrouped.results)
    assert rows(reordered_output.outcomes) == rows(regrouped.outcomes)


def test_sheet_result_is_independent_of_other_sheets(inputs, regrouped):
    in_subset = F.hash("sheet_id") > 0
    subset_output = regroup(
        SheetSet(
            inputs.inbox.sheet_ids.filter(in_subset),
            inputs.sheet_rows.filter(in_subset),
        ),
        inputs.lookups,
    )
    assert rows(subset_output.results) == rows(regrouped.results.filter(in_subset))


def test_packed_row_cells_all_have_one_slot_or_one_per_category(inputs, regrouped):
    packed_rows = regrouped.results.filter("row_kind = 'packed'").collect()
    slot_counts = [
        {cell.count("_") + 1 for cell in row[3:] if cell is not None}
        for row in packed_rows
    ]
    assert set(map(tuple, slot_counts)) == {(1,), (len(inputs.categories),)}


def test_every_data_row_is_either_mapped_or_unmapped(inputs):
    split_dfs = [
        filter_fn(inputs.sheet_rows, inputs.names)
        for filter_fn in (mapped_rows, unmapped_rows)
    ]
    assert rows(split_dfs[0]) + rows(split_dfs[1]) == rows(
        filter_data_rows(inputs.sheet_rows)
    )


def test_every_inbox_row_is_either_processed_or_quarantined(inputs, regrouped):
    processed_df = filter_accepted_rows(inputs.sheet_rows, regrouped.outcomes)
    quarantined_df = filter_rejected_rows(inputs.sheet_rows, regrouped.outcomes)
    readable_quarantined_df = quarantined_df.filter("reason <> 'unreadable'").drop(
        "reason"
    )
    assert rows(processed_df) + rows(readable_quarantined_df) == rows(
        inputs.inbox.rows()
    )


def test_deduplicate_by_id_is_idempotent(inputs):
    deduplicated_df = deduplicate_by_id(inputs.staged_rows, "pk")
    assert rows(deduplicate_by_id(deduplicated_df, "pk")) == rows(deduplicated_df)
