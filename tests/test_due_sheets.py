"""Tests that an inbox run copies and joins only the rows it needs."""

from unittest.mock import patch

from sheetfold.operators import validation
from sheetfold.plans.inbox import read_inbox
from tests.support import row_multiset, rows, table, write_data_folder


def test_table_is_read_in_place_when_all_sheets_are_pending(spark, tmp_path):
    folder = write_data_folder(
        tmp_path,
        inbox_files=[("a.mdb", True), ("b.mdb", True), ("stray.txt", True)],
        sheet_rows=[("a.mdb", "x"), ("b.mdb", "y"), ("stray.txt", "z")],
    )
    all_sheets = read_inbox(spark, folder, choose=lambda listing_df: listing_df)
    assert [file.rpartition("/")[2] for file in all_sheets.table.inputFiles()] == [
        "sheet_rows.parquet"
    ]
    assert rows(all_sheets.rows()) == row_multiset(("a.mdb", "x"), ("b.mdb", "y"))

    filtered_sheets = read_inbox(
        spark, folder, choose=lambda listing_df: listing_df.filter("sheet_id = 'b.mdb'")
    )
    assert rows(filtered_sheets.table) == row_multiset(("b.mdb", "y"))


def test_rows_are_prefiltered_before_quarantine_join(spark):
    sheet_rows_df = table(spark, "sheet_rows", [(str(n), "i") for n in range(1000)])
    verdicts_df = spark.range(1000).selectExpr(
        "string(id) AS sheet_id",
        "if(id < 20, 'rejected', 'accepted') AS status",
        "if(id < 20, 'missing_header', NULL) AS reason",
    )
    with patch.object(
        validation, "join_salted", wraps=validation.join_salted
    ) as join_spy:
        rejected_df = validation.filter_rejected_rows(sheet_rows_df, verdicts_df)
    assert rows(rejected_df.select("sheet_id", "id")) == row_multiset(
        *((str(n), "i") for n in range(20))
    )
    assert join_spy.call_args.args[0].count() < 100
