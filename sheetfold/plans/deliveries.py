"""Processing of sheets that are redelivered under the same name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from sheetfold.operators.joins import join_lookup
from sheetfold.operators.sheets import (
    FIRST_DELIVERY,
    SheetSet,
    decode_version_from_sheet_id,
    encode_version_in_sheet_id,
)
from sheetfold.operators.validation import ACCEPTED
from sheetfold.plans.regroup import Lookups, regroup
from sheetfold.scratch import stage, working_area
from sheetfold.sources.result_store import ResultStore

_DELIVERY_KEY = ["sheet_id", "delivery"]


def apply_deliveries(
    store: ResultStore, redelivered: DataFrame, lookups: Lookups
) -> None:
    """Validate redeliveries of sheets that are already in the store, and update their results.

    Each sheet keeps the result of its highest-numbered accepted delivery, regardless of arrival
    order. Deliveries are validated together, each as a separate sheet, and all are recorded,
    including rejection reasons. Already recorded deliveries are skipped, so the job is idempotent.
    """
    ledger = store.ledger()
    with working_area(store.spark):
        pending = stage(
            redelivered.filter(col("delivery") > FIRST_DELIVERY)
            .select(*_DELIVERY_KEY)
            .distinct()
            .join(ledger.select("sheet_id").distinct(), "sheet_id", "left_semi")
            .join(ledger, _DELIVERY_KEY, "left_anti")
        )
        if pending.isEmpty():
            return

        sheet_ids, rows = (
            encode_version_in_sheet_id(df, "delivery") for df in (pending, redelivered)
        )
        regrouped = regroup(SheetSet(sheet_ids, rows).only(sheet_ids), lookups)
        outcomes = decode_version_from_sheet_id(regrouped.outcomes, "delivery")
        results = decode_version_from_sheet_id(regrouped.results, "delivery")

        latest_accepted = stage(
            outcomes.unionByName(ledger.select(*outcomes.columns))
            .filter(col("status") == ACCEPTED)
            .groupBy("sheet_id")
            .agg(F.max("delivery").alias("delivery"))
        )
        flagged = outcomes.join(
            latest_accepted.withColumn("wins", lit(True)), _DELIVERY_KEY, "left"
        )
        store.save(
            flagged.withColumn("n_result", when(col("wins"), col("n_result"))),
            categories=lookups.categories,
            results=join_lookup(results, latest_accepted, _DELIVERY_KEY, "left_semi"),
        )
