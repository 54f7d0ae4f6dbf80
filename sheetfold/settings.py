"""Sheet format settings shared by all jobs."""

from __future__ import annotations

import json
from dataclasses import dataclass

# Averages are computed as doubles, which represent every integer up to this value exactly.
LARGEST_EXACT_INTEGER = 2**53


@dataclass(frozen=True)
class Family:
    """Columns whose label starts with one of ``prefixes`` are summed into the measure ``name``."""

    name: str
    prefixes: tuple[str, ...]


@dataclass(frozen=True)
class Settings:
    """Options for reading, comparing and packing sheets. Defaults suit card-game strategy sheets.

    Attributes:
        value_columns: The string columns that follow ``id`` in every sheet.
        header_ids: The ids that identify a sheet's header row.
        families: The label families. Each label is assigned to the first family that matches.
        sheet_endings: The file name suffixes that identify an inbox file as a sheet.
        name_separator: The delimiter between a name's stem and its category.
        slot_separator: The delimiter between the values in a packed cell.
        case_sensitive: Whether ids and names are compared case-sensitively.
        hide_after_null: Whether a group's first null average also masks all subsequent ones.
        max_average: The maximum rounded average allowed in a result.
        max_name_length: The length to which a dictionary repair truncates names.
        copy_old_header: Whether a header with no dictionary match is copied like any other row.
    """

    value_columns: tuple[str, ...] = (
        "valeur1",
        "valeur2",
        "valeur3",
        "valeur4",
        "valeur5",
        "valeur6",
    )
    header_ids: tuple[str, ...] = (
        "Flop_hand",
        "Flop_Turn_hand",
        "Flop_Turn_River_hand",
    )
    families: tuple[Family, ...] = (
        Family("RAISE", ("RAI",)),
        Family("CALL", ("CAL",)),
        Family("BET", ("BET",)),
    )
    sheet_endings: tuple[str, ...] = (".mdb", ".accdb")
    name_separator: str = "_"
    slot_separator: str = "_"
    case_sensitive: bool = False
    hide_after_null: bool = True
    max_average: int = 32767
    max_name_length: int = 255
    copy_old_header: bool = True

    def __post_init__(self) -> None:
        if not (self.value_columns and self.header_ids and self.sheet_endings):
            raise ValueError(
                "value_columns, header_ids and sheet_endings must not be empty"
            )
        if not (self.name_separator and self.slot_separator):
            raise ValueError("separators must not be empty")
        if any(character.isdigit() for character in self.slot_separator):
            raise ValueError("slot_separator must not hold a digit")
        if not 0 <= self.max_average <= LARGEST_EXACT_INTEGER:
            raise ValueError(
                f"max_average must lie between 0 and {LARGEST_EXACT_INTEGER}"
            )

    @classmethod
    def from_json(cls, text: str) -> Settings:
        """Parse settings from a JSON object, where ``families`` maps names to their prefixes."""
        config = json.loads(text)
        if "families" in config:
            family_items = config["families"].items()
            config["families"] = [
                Family(name, tuple(prefixes)) for name, prefixes in family_items
            ]
        return cls(
            **{key: tuple(v) if isinstance(v, list) else v for key, v in config.items()}
        )

    @property
    def row_columns(self) -> tuple[str, ...]:
        """The column names of a table containing rows from multiple sheets."""
        return ("sheet_id", "id", *self.value_columns)

    @property
    def result_columns(self) -> tuple[str, ...]:
        """The column names of a table containing results from multiple sheets."""
        return ("sheet_id", "row_kind", "id", *self.value_columns)

    @property
    def measure_columns(self) -> tuple[str, ...]:
        """The positional columns ``v1``, ``v2``, ... for a row's values, in measure order."""
        return tuple(
            f"v{position}" for position in range(1, len(self.value_columns) + 1)
        )

    @property
    def figure_type(self) -> str:
        """The SQL type of rounded averages in reports."""
        return "int" if self.max_average < 2**31 else "bigint"


DEFAULT_SETTINGS = Settings()
