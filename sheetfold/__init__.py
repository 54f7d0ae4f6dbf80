"""Validate, re-key and regroup sheets whose columns are labelled by a header row in the data."""

from sheetfold.operators.sheets import SheetSet
from sheetfold.plans.cycle import run_cycle
from sheetfold.plans.inbox import run_inbox
from sheetfold.plans.regroup import Lookups, Regrouped, judge, regroup
from sheetfold.settings import Family, Settings
from sheetfold.sources.result_store import ResultStore

__all__ = [
    "Family",
    "Lookups",
    "Regrouped",
    "ResultStore",
    "Settings",
    "SheetSet",
    "judge",
    "regroup",
    "run_cycle",
    "run_inbox",
]
