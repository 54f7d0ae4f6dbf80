"""Generate small, deliberately dirty input tables. All data is synthetic."""

import random
from datetime import UTC, datetime, timedelta

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)
CATEGORIES = ["A", "B", "", "A", "c ", "é", "x_y"]
HEADER_IDS = [
    "Flop_hand",
    "Flop_hand",
    "Flop_Turn_hand",
    "Flop_Turn_River_hand",
    "FLOP_HAND",
]
FAMILY_LABELS = ["RAISE 1", "RAINBOW", "CALL", "CAL", "BET", "BET 2", None, None]
OTHER_LABELS = ["FOLD", "fold", "CHECK", "", " BET", "PASSIVE", 'a, "b"', "Couché"]
NUMBERS = [
    "0",
    "1",
    "2",
    "2.5",
    "7.25",
    " 7",
    "+5",
    "5.",
    ".5",
    "1e1",
    "2E+1 ",
    "99",
    None,
]
EDGE_CASE_CELLS = [
    "",
    " ",
    "-0",
    "1e-3",
    "NaN",
    "1d",
    "12,5",
    "1e999",
    "3\n",
    "\t4",
    "0x1F",
    "５",
    'a "b"',
]
STEMS = [
    "s",
    "S",
    "t_u",
    "",
    " pad ",
    'q,"r"',
    "li\nne",
    "cr\r\nlf",
    "Été 🂡",
    "été 🂡",
    "\\n",
]
BARE_NAMES = ["solo", "SOLO", "s_Z", "s_a", "x_c", "u1", "n" * 300, "🂡" * 253 + "_AB"]
MAPPED_IDS = [f"h{number}" for number in range(40)] + ["", " h1", "É", "l" * 300]
UNMAPPED_IDS = ["u1", "U2", "TOTAL", "u 4", "u5", "H1\t"]
NAME_PATTERNS = [
    "{}.mdb",
    "{} 5% [x].accdb",
    "_{}.mdb",
    ".{}.mdb",
    "é+{}=1.mdb",
    "{}:%20{{b}}.mdb",
]
NON_SHEET_PATTERNS = ["{}.MDB", "{}.mdb.bak", "{}.ldb"]


def generate_edge_case_tables(seed):
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    patterns = NAME_PATTERNS * 7 + NON_SHEET_PATTERNS
    file_names = [
        pattern.format(f"sheet{number}") for number, pattern in enumerate(patterns)
    ]
    sheets = {
        name: _random_sheet(rng, fault=number) for number, name in enumerate(file_names)
    }
    sheets["copy.mdb"] = sheets[file_names[20]][::-1]
    sheets["folder.mdb"] = _random_sheet(rng)
    inbox_files = [
        (name, name != "folder.mdb", _random_timestamp(rng)) for name in sheets
    ]
    sheets["unlisted.mdb"] = _random_sheet(rng)
    targets = [*file_names[:24], "unlisted.mdb", "new.mdb"]

    tables = {
        "sheet_rows": [(name, *row) for name, rows in sheets.items() for row in rows],
        "inbox_files": inbox_files,
        "id_dictionary": _random_dictionary(rng),
        "category_lines": [
            (3 * index + 2, text) for index, text in enumerate(CATEGORIES)
        ],
        "dictionary_additions": [
            (2 * number, *entry)
            for number, entry in enumerate(
                [
                    ("u5", "s_B"),
                    ("H3", "!_A"),
                    ("h4", "🂡🂡"),
                    (None, "x"),
                    ("nameless", "z"),
                ]
                + [("fresh", None), ("Fresh", "b"), ("fresh", "a"), ("void", None)]
            )
        ],
        "resent_rows": [
            (name, delivery, *row)
            for name in targets[::2] + targets[-1:]
            for delivery in rng.sample([0, 1, 2, 3, 5, 10], 3)
            for row in _random_sheet(rng, fault=rng.randrange(30))
        ],
        "staged_rows": [
            (
                3 * pk,
                rng.choice(targets),
                *_random_incoming_row(rng),
                _random_timestamp(rng) if pk % 9 else None,
            )
            for pk in range(200)
        ],
        "load_lines": [
            (
                100 * file_no + line_no,
                f"{file_no}.csv",
                line_no,
                targets[file_no % 26],
                _random_csv_line(rng),
            )
            for file_no in range(34)
            for line_no in range(1, rng.randrange(2, 9))
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_sheet(rng, fault=None):
    """Return the faulty sheet at index ``fault``, or a valid sheet if it is None or out of range."""
    labels = rng.sample(FAMILY_LABELS + OTHER_LABELS, 6)
    header = (rng.choice(HEADER_IDS), *labels)
    ids = rng.sample(MAPPED_IDS, rng.randrange(3, 30))
    body = [
        (rng.choice([id_, id_, id_.upper()]), *rng.choices(NUMBERS, k=6)) for id_ in ids
    ]
    body += [
        (id_, *rng.choices(NUMBERS + EDGE_CASE_CELLS + ["1e9"], k=6))
        for id_ in rng.sample(UNMAPPED_IDS, 2)
    ]
    faulty_sheets = [
        [],
        [header],
        body,
        [header, *body, (None, "1")],
        [header, *body, body[0]],
        [header, header, *body],
        [("Flop_hand", *labels), ("Flop_Turn_hand", *labels), *body],
        [header, *body, ("extra", *rng.choices(EDGE_CASE_CELLS, k=6))],
        [(header[0],), *body],
        [(header[0], "FOLD", "CALL", "FOLD"), *body],
        [header, *body, ("extra", *["32767.5"] * 6)],
        [header, *body, ("extra", *["1e300"] * 6)],
        [header, *body, ("bare", "1"), ("slotted", "2")],
        [(None,)],
    ]
    return (
        faulty_sheets[fault] if fault in range(len(faulty_sheets)) else [header, *body]
    )


def _random_dictionary(rng):
    def random_name():
        if rng.random() < 0.25:
            return rng.choice(BARE_NAMES)
        return f"{rng.choice(STEMS)}_{rng.choice(CATEGORIES)}"

    entries = [(id_, random_name()) for id_ in MAPPED_IDS]
    entries += [
        (id_.upper(), rng.choice([random_name(), None]))
        for id_ in rng.sample(MAPPED_IDS, 14)
    ]
    entries += entries[:2] + [
        (None, "s_A"),
        (None, None),
        ("nameless", None),
        ("flop_hand", "x"),
    ]
    entries += [("extra", "far_A"), ("bare", "clash"), ("slotted", "clash_B")]
    entries += [(f"link{number}", f"LINK{number + 1}") for number in range(11)]
    return entries + [
        ("ring1", "ring2"),
        ("ring2", "Ring1"),
        ("tail", "ring1"),
        ("self", "self"),
    ]


def _random_incoming_row(rng):
    id_ = rng.choice(
        [*MAPPED_IDS[:8], "H1", "H2", *UNMAPPED_IDS, "", None, "Flop_hand"]
    )
    return (id_, *rng.choices(EDGE_CASE_CELLS if rng.random() < 0.03 else NUMBERS, k=6))


def _random_csv_line(rng):
    if rng.random() < 0.3:
        return rng.choice(
            ["", ",", '""', '"open', 'a"b', '"a"b', "1,2,3,4,5,6,7,8", "h9,,,,,,,"]
        )
    fields = _random_incoming_row(rng)[: rng.randrange(1, 8)]
    return ",".join(_format_csv_field(rng, field or "") for field in fields)


def _format_csv_field(rng, text):
    must_quote = '"' in text or "," in text
    return (
        '"' + text.replace('"', '""') + '"'
        if must_quote or rng.random() < 0.5
        else text
    )


def _random_timestamp(rng):
    return START_TIME + timedelta(minutes=rng.randrange(300))
