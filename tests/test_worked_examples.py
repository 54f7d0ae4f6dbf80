"""Tests for each report and step on small synthetic inputs with hand-computed expected results.

Short rows are padded with trailing nulls. Categories default to ``A`` and ``B``.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import row_multiset, flatten, rows, write_data_folder
from tests.test_queries import QUERIES

FLOP, TURN = "Flop_hand", "Flop_Turn_hand"
EXAMPLES = {}


def register_example(query, expected, sheets=None, names=(), categories="AB", **tables):
    sheets = sheets or {}
    EXAMPLES[query] = expected, {
        "sheet_rows": flatten(sheets),
        "inbox_files": [(name, True) for name in sheets],
        "id_dictionary": names,
        "category_lines": list(enumerate(categories, 1)),
        **tables,
    }


register_example(
    "header_measures",
    sheets={
        "s": [("FLOP_HAND", "RAISE 5", " CALL", None, "RAINBOW", "", " CALL")],
        "two headers": [(FLOP, "BET"), (TURN, "BET")],
    },
    expected=[
        ("s", 1, "RAISE", True, [1, 4]),
        ("s", 2, " CALL", False, [2, 6]),
        ("s", 3, "", False, [5]),
    ],
)
register_example(
    "rewritten_headers",
    sheets={
        "s": [("flop_hand", None, "BET 1", "fold", "BET 2")],
        "no labels": [(FLOP,)],
    },
    expected=[("s", "flop_hand", "BET", "fold")],
)
register_example(
    "family_sums",
    sheets={
        "s": [
            (FLOP, "BET 1", None, "FOLD", "BET 2"),
            *[("twice", "1.5", "junk", " 7", "1e1")] * 2,
            ("null member", "1", "2", "3", None),
            ("negative", "1", None, "-0", "+2", "9"),
            (None, "1", "1", "1", "1"),
        ],
        "no header": [("i", "1")],
    },
    expected=[
        *[("s", "twice", 11.5, 7)] * 2,
        ("s", "null member", None, 3),
        ("s", "negative", 3),
    ],
)
register_example(
    "rekey_rows",
    sheets={
        "s": [(FLOP, "BET"), ("A", "x"), ("A", "x"), ("a ", "1"), ("b",), (None, "1")]
    },
    names=[("a", "z"), ("a", "b"), ("b", None), (FLOP, "h"), (None, "n")],
    expected=[("s", "A", "b", "x"), ("s", "A", "b", "x"), ("s", "b", "")],
)
register_example(
    "group_averages",
    sheets={
        "s": [
            (FLOP, "BET 1", "FOLD", "BET 2", "CALL"),
            *[("a", "1", None, "0.5", "32767")] * 2,
            ("b", "4", "junk", "0.5", "32768.5"),
            ("c", "9"),
        ],
        "t": [(FLOP, "FOLD"), ("a", "3.5"), ("unmapped", "9")],
    },
    names=[("a", "k"), ("b", "K"), ("c", "k")],
    expected=[
        ("s", "K", "BET", 4, 3, 2.5, 1.5, 4.5, 2),
        ("s", "K", "FOLD", 4, 0),
        ("s", "K", "CALL", 4, 3, 32767.5, 32767, 32768.5, None),
        ("t", "k", "FOLD", 1, 1, 3.5, 3.5, 3.5, 4),
    ],
)
register_example(
    "category_pivot",
    sheets={
        "s": [
            (FLOP, "X", "Y"),
            ("a", "0", "2.5"),
            ("b", "32767.5", "1"),
            ("bare", None, "1"),
        ]
    },
    names=[("a", "k_A"), ("b", "k_B"), ("bare", "k")],
    expected=[
        ("s", "k", True, "X", [0, None]),
        ("s", "k", True, "Y", [2, None]),
        ("s", "k", False, "X", [None]),
        ("s", "k", False, "Y", [None]),
    ],
)
register_example(
    "sheet_key_check",
    sheets={
        "s": [
            (None,),
            (None,),
            ("É",),
            ("é",),
            ("é",),
            ("",),
            ("",),
            ("é ",),
            (FLOP,),
            (TURN,),
        ],
        "t": [("é",)],
    },
    expected=[("s", 10, 2, 2, 3, 2, False), ("t", 1, 0, 0, 0, 0, True)],
)
register_example(
    "bad_value_rows",
    sheets={
        "s": [
            ("a", None, " 7", "+5", "5.", "1e2"),
            *[("A", "", "NaN", "1", "1d", "12,5", "1e999")] * 2,
            ("b", "-0", None, "1e-3"),
            *((id_, "junk") for id_ in (FLOP, None, "unmapped")),
        ]
    },
    names=[("a", "k"), ("a", "m"), ("b", None), (FLOP, "h")],
    expected=[
        *[("s", "A", "", "NaN", "1", "1d", "12,5", "1e999", [1, 2, 4, 5, 6], False)]
        * 2,
        ("s", "b", "-0", None, "1e-3", None, None, None, [1, 3], True),
    ],
)
register_example(
    "unpack_results",
    sheets={
        "s.mdb": [
            (FLOP, "BET 1", "FOLD"),
            ("b", "0", "2"),
            ("bare", "3"),
            ("copied", "4_5"),
        ]
    },
    names=[("b", "k_B"), ("bare", "m")],
    expected=[
        ("s.mdb", "k", "BET", 1, "B", 0),
        ("s.mdb", "k", "FOLD", 1, "B", 2),
        ("s.mdb", "m", "BET", -1, None, 3),
    ],
)
register_example(
    "result_duplicate_ids",
    sheets={
        "s.mdb": [(FLOP, "X"), ("a", "1"), ("b", "1"), ("k", "1"), ("k ", "1")],
        "rejected.mdb": [(FLOP, "X"), ("a", "junk")],
    },
    names=[("a", "k_A"), ("b", "K_B")],
    expected=[("s.mdb", "flop_hand", 1, 0, 1), ("s.mdb", "k", 0, 2, 1)],
)
register_example(
    "regroup_pooled",
    sheets={
        "s.mdb": [
            (FLOP, "FOLD", "BET"),
            ("a", None, "1"),
            ("b", None, "1"),
            ("bare", "3.5"),
        ],
        "t.mdb": [(TURN, "BET 1", "BET 2"), ("a", "5", "0.5")],
        "rejected.mdb": [("a", "99")],
    },
    names=[("a", "k_a"), ("b", "k_A"), ("bare", "m")],
    expected=[("k", True, "BET", "2_", 3, 2), ("m", False, "FOLD", "4", 1, 1)],
)
register_example(
    "name_slots",
    names=[
        ("A", "x_y_B"),
        ("b", "_A"),
        ("c", "x_a"),
        ("d", "x_"),
        ("e", None),
        (None, "x_A"),
    ],
    categories="ABB",
    expected=[
        ("a", "x_y_B", "x_y", "B", 1),
        ("b", "_A", "", "A", 0),
        ("c", "x_a", "x_a", "a"),
        ("d", "x_", "x_", ""),
        ("e", "", ""),
    ],
)
register_example(
    "category_usage",
    names=[
        ("a", "k_A"),
        ("A", "z_B"),
        ("b", "k_A"),
        ("c", "K_A"),
        ("d", "k_"),
        ("e", "k_a"),
    ],
    categories=["A", "", "A", "B"],
    expected=[
        (0, "A", False, 3, 2),
        (1, "", False, 1, 1),
        (2, "A", True, 0, 0),
        (3, "B", False, 0, 0),
    ],
)
register_example(
    "dictionary_conflicts",
    names=[
        *(("A", name) for name in ("k", "K", "m", "m", None)),
        *(("cut alike", "n" * length) for length in (255, 256)),
        *((None, name) for name in "xy"),
        ("a ", "other"),
    ],
    expected=[("a", "K", ["k", "m"], 4)],
)
register_example(
    "dictionary_coverage",
    sheets={
        "s": [(FLOP,), (None,), *((id_,) for id_ in "aAbcx")],
        "header alone": [(FLOP,)],
    },
    names=[("a", "k_A"), ("a", "k_A"), ("b", "k_a"), ("c", "k_B"), (FLOP, "h")],
    expected=[("s", 4, 1, 0.8, 2, 1), ("header alone", 0, 0, None, 0, 0)],
)
register_example(
    "dictionary_gaps",
    sheets={"s": [(FLOP,), (None,), *((id_,) for id_ in "Kzyyywx")], "t": [("Z",)]},
    names=[("k", "n"), ("IDLE", "n"), (TURN, "h"), (None, "n")],
    expected=[
        ("z", "missing", 2, 2, 1),
        ("y", "missing", 1, 3, 2),
        ("w", "missing", 1, 1, 3),
        ("x", "missing", 1, 1, 4),
        ("idle", "unused", 0, 0),
    ],
)
register_example(
    "padded_id_matches",
    sheets={"s": [(" a",), (" a",), ("a",), ("b ",), (" c",)], "t": [(" a",)]},
    names=[("A", "k"), ("b", "m"), ("b ", "n")],
    expected=[(" a", "a", "k", 2, 3)],
)
register_example(
    "uncategorised_names",
    sheets={"s": [(id_,) for id_ in "aabce"], "t": [(id_,) for id_ in "ac"]},
    names=[("a", "k_a"), ("b", "k_A"), ("c", "bare"), ("e", None), ("unused", "x")],
    expected=[
        ("k_a", "unknown_suffix", "a", 1, 1),
        ("bare", "no_suffix", None, 2, 2),
        ("", "no_suffix", None, 1, 1),
    ],
)
register_example(
    "stem_collisions",
    sheets={
        "s": [(id_,) for id_ in "xxbaef"],
        "alone": [("x",)],
        "other case": [("a",), ("y",)],
    },
    names=[("x", "k"), ("y", "K"), ("a", "k_A"), ("b", "k_B"), ("e", ""), ("f", "_B")],
    expected=[("s", "k", [0, 1], 2, 2), ("s", "", [1], 1, 1)],
)
register_example(
    "lost_averages",
    sheets={
        "s": [
            (FLOP, "W", "X", "Y", "Z"),
            ("a", None, "junk", "1.25", "32767.5"),
            ("b", "0", "32767.499999999996", "1e308"),
        ]
    },
    names=[("a", "k"), ("b", "m")],
    expected=[
        ("s", "k", "Y", 1.25, "hidden", "W"),
        ("s", "k", "Z", 32767.5, "overflow", "W"),
        ("s", "m", "Y", 1e308, "overflow"),
    ],
)
register_example(
    "column_profile",
    sheets={
        "s": [
            (FLOP, "BET 1"),
            ("a", "10", "-1"),
            ("a", "9", ""),
            ("b", "1e-3"),
            (None, "1"),
        ]
    },
    expected=[
        ("s", 1, "BET 1", 0, 2, 1, 0, 9, 10),
        ("s", 2, None, 1, 0, 1, 1),
        *(("s", column, None, 3, 0, 0, 0) for column in range(3, 7)),
    ],
)
register_example(
    "resent_sheet_changes",
    sheets={"s": [("same", "1"), ("text", "1"), ("empty",), ("gone",), (None, "1")]},
    resent_rows=[
        *(
            ("s", 2, *row)
            for row in [("SAME", "1"), ("same", "1"), ("text", "1.0"), ("empty", "")]
        ),
        *(
            ("s", 5, *row)
            for row in [("same", "1"), ("text", "1.0"), ("empty", ""), (FLOP,)]
        ),
        ("s", 1, "ignored"),
        ("new", 2, "a"),
    ],
    expected=[
        ("s", 2, "text", "changed"),
        ("s", 2, "empty", "changed"),
        ("s", 2, "gone", "removed"),
        ("s", 5, "flop_hand", "added"),
        ("new", 2, "a", "added"),
    ],
)
register_example(
    "category_rollup",
    sheets={
        "s": [(FLOP, "X"), ("a", "1"), ("a", "2"), ("bare", "9"), ("a", "32767.5")],
        "t": [(TURN, "X"), ("a", "6")],
    },
    names=[("a", "k_A"), ("bare", "m")],
    expected=[
        ("X", "detail", "flop_hand", 0, 2, 1, 1.5),
        ("X", "detail", "flop_hand", -1, 1, 1, 9),
        ("X", "detail", "flop_turn_hand", 0, 1, 1, 6),
        ("X", "header", "flop_hand", None, 3, 1, 4),
        ("X", "header", "flop_turn_hand", None, 1, 1, 6),
        ("X", "slot", None, 0, 3, 2, 3),
        ("X", "slot", None, -1, 1, 1, 9),
        ("X", "total", None, None, 4, 2, 4.5),
    ],
)
register_example(
    "header_layouts",
    sheets={
        "s": [(FLOP, "BET 1", "BET 2", "X"), ("a",), ("a",), (None,)],
        "t": [("FLOP_HAND", None, "BET", "X")],
        "swapped": [(FLOP, "X", "BET")],
        "no labels": [(FLOP,), ("a",)],
    },
    expected=[
        ("flop_hand", "BET", "X", *[None] * 4, 2, 2, 2),
        ("flop_hand", "X", "BET", *[None] * 4, 1, 1, 0),
    ],
)
register_example(
    "approx_heavy_names",
    sheets={
        "s": [(id_,) for id_ in "a" * 1000 + "b" * 995 + "eeee" + "r" + "u" * 9000]
    },
    names=[("a", "K"), ("b", "k"), ("e", None), ("r", "rare")],
    expected=[("k", 1995), ("", 4)],
)
register_example(
    "staged_duplicate_ids",
    staged_rows=[
        (9, "s", "A"),
        (3, "s", "a"),
        (5, "s", "a", ""),
        (1, "t", "a"),
        (2, "s", "a "),
        *((pk, "s", None) for pk in (6, 7)),
    ],
    expected=[("s", "a", 3, 2, 3)],
)
register_example(
    "staged_existing_ids",
    sheets={"s": [("a", "1"), ("a", "2"), (FLOP,)]},
    staged_rows=[
        (2, "s", "a", "9"),
        (1, "s", "A", "2"),
        (3, "s", FLOP, ""),
        (4, "t", "a", "1"),
    ],
    expected=[(1, "s", "A", False), (3, "s", FLOP, True)],
)
register_example(
    "figure_changes_after_additions",
    sheets={
        "s.mdb": [
            (FLOP, "X", "Y"),
            ("a", "0", "5"),
            ("joins", "4", "5.2"),
            ("moves", "7"),
        ],
        "breaks.mdb": [(FLOP, "X"), ("a", "1"), ("joins", "junk")],
        "mended.mdb": [(FLOP, "X"), ("a", "40000"), ("joins", "0")],
        "untouched.mdb": [(FLOP, "X"), ("a", "1")],
    },
    names=[("a", "k_A"), ("moves", "m_A")],
    dictionary_additions=[
        (1, "joins", "k_A"),
        (2, "moves", "m"),
        (3, "a", "z"),
        (4, None, "a"),
    ],
    categories="A",
    expected=[
        ("s.mdb", "k", "X", 0, 0, 2, "changed"),
        ("s.mdb", "m", "X", 0, 7, None, "removed"),
        ("s.mdb", "m", "X", -1, None, 7, "added"),
        ("breaks.mdb", "k", "X", 0, 1, None, "sheet_rejected"),
        ("mended.mdb", "k", "X", 0, None, 20000, "sheet_accepted"),
    ],
)
register_example(
    "decimal_comma_sheets",
    sheets={
        "s.mdb": [
            (FLOP, "1,5", "1.5"),
            ("A", " 0,25", "1.5", ",5"),
            ("unmapped", "1,5"),
        ],
        "large.mdb": [(FLOP, "X"), ("a", "32767,5")],
        "twice.mdb": [(FLOP, "X"), ("a", "1,234"), ("a", "1,234")],
        "none.mdb": [(FLOP, "X"), ("a", "-1,5", "1.234,5", "1 234,5", "1,2,3")],
        "no sheet.txt": [("a", "1,5")],
    },
    names=[("a", "k"), ("a", "m"), (FLOP, "h")],
    expected=[
        ("s.mdb", 1, 2, "bad_value", None, True),
        ("large.mdb", 1, 1, "bad_value", "overflow", False),
        ("twice.mdb", 2, 2, "duplicate_key", "duplicate_key", False),
    ],
)


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory, request):
    """Yield a future for each selected query, keyed by query name.

    The queries run concurrently because each spends most of its time in Spark query planning.
    """

    def run_query(query, folder):
        return rows(
            QUERIES[query](spark, write_data_folder(folder, **EXAMPLES[query][1]))
        )

    tests = (item for item in request.session.items if item.module is request.module)
    queries = [test.callspec.params["query"] for test in tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in queries
        }


@pytest.mark.parametrize("query", EXAMPLES)
def test_query_returns_expected_rows(answers, query):
    assert answers[query].result() == row_multiset(*EXAMPLES[query][0])
