"""Examples for file ingestion and data quality audits of the input tables."""

from tests.examples import Example
from tests.support import COLUMNS, answer
from tunelink.plans import deliveries, quality

ANSWER_HEADER = (
    "input_title\tunique_input_record_identifier\tlookup_key\tinput_writers\tinput_performers\t"
    "\tdatabase_song_title\tdatabase_song_writers"
)
FILES = {
    "delivery_lines": [
        (1, "lookup", "one", " \t"),
        (
            2,
            "lookup",
            "one",
            "\ufeffUSAGE_COUNT\tlookup_key\tdatabase_song_code\tdatabase_abb05v_writers",
        ),
        (3, "lookup", "one", 'n/a\t"DA04E\t\\"X"\t 007 \t  '),
        (4, "lookup", "one", '""\tKIS\t+7'),
        (5, "lookup", "one", '""\tKIS\t+7'),
        (6, "lookup", "one", "3\t\t7\tLEE\tsurplus"),
        (7, "lookup", "two", "lookup_key\tusage_count"),
        (8, "lookup", "two", "KIS\t-0"),
        (9, "answers", "one", ANSWER_HEADER),
        (10, "answers", "one", "Kiss\t\tKIS\tAnn Lee\t\t0017\tKISS\t "),
        (11, "answers", "one", "Rain\tr1"),
        (12, "records", "blank", ""),
    ]
}
EXPECTED_PROFILES = {
    "database_song_code": (4, 1, 0, 1, 0, 1, 3),
    "database_song_title": (4, 0, 2, 0, 2, 3, 2),
    "database_song_writers": (4, 4, 0, 0, 0, 0, None),
}
EMPTY_COLUMNS = [
    (table, column, 0, 0, 0, 0, 0, 0, None)
    for table in ("input_records", "lookup_keys", "known_answers")
    for column in COLUMNS[table]
    if column not in ("line_no", "reported_at")
]

EXAMPLES = [
    Example(
        deliveries.load_lookup_files,
        FILES,
        [
            (3, "one", 'DA04E\t"X', "007", "", "n/a"),
            (4, "one", "KIS", "+7", None, None),
            (5, "one", "KIS", "+7", None, None),
            (6, "one", None, "7", "LEE", "3"),
        ],
    ),
    Example(
        deliveries.load_answer_files,
        FILES,
        [
            (10, "one", None, "Kiss", "KIS", "Ann Lee", None, "0017", "KISS", ""),
            (11, "one", "r1", "Rain", None, None, None, None, None, None),
        ],
    ),
    Example(
        deliveries.delivery_validation,
        FILES,
        [
            ("lookup", "one", True, 0, 1, 4, 2, 1),
            ("lookup", "two", False, 2, 0, 1, 0, 0),
            ("answers", "one", True, 0, 0, 2, 1, 0),
            ("records", "blank", False, 4, 1, 0, 0, 0),
        ],
    ),
    Example(
        deliveries.numeric_inference_damage,
        FILES,
        [
            ("lookup", "one", 3, 4, 3, 3, 1),
            ("lookup", "two", 2, 1, 1, 1, 1),
            ("answers", "one", 6, 1, 1, 1, 1),
        ],
    ),
    Example(
        quality.column_quality_profile,
        {"song_catalogue": [("1", "🎵é"), (" 1 ", "  "), ("1", ""), (None, "🎵É")]},
        [
            *(
                ("song_catalogue", column, *counts)
                for column, counts in EXPECTED_PROFILES.items()
            ),
            *EMPTY_COLUMNS,
        ],
    ),
    Example(
        quality.unrepaired_characters,
        # "Ã©" is deliberate mojibake for "é", which the encoding repair fixes.
        {
            "input_records": [
                (7, None, "CafÃ© éé", "é🎵"),
                (3, "r", None, "é"),
                (9, "r", "é"),
            ]
        },
        [(0xE9, 2, 2, 2, 3), (0x1F3B5, 0, 1, 1, 7), (0x301, 1, 0, 1, 9)],
    ),
    Example(
        quality.repeated_identifier_audit,
        {
            "input_records": [
                (1, "a", "Kiss"),
                (4, " a", "Kiss "),
                (2, "", "Kiss", None),
                (3, " ", "Kiss", ""),
                (5, "", None),
                (6, "c", "Kiss"),
                (7, "c", "Rain"),
                (8, "C", "Rain"),
                (9, None),
                (10, None),
            ]
        },
        [
            ("a", 2, 1, 1, 1, 4, "resent"),
            ("", 3, 3, 1, 2, 5, "variant"),
            ("c", 2, 2, 2, 6, 7, "conflict"),
        ],
    ),
    Example(
        quality.song_code_audit,
        {
            "lookup_keys": [
                ("A", "107"),
                ("A", " 107"),
                (None, "007"),
                ("B", "9"),
                ("C", "108"),
                ("D",),
            ],
            "song_catalogue": [
                ("107", "A"),
                ("107", " A"),
                ("007",),
                ("108", ""),
                ("108",),
                (None, "X"),
            ],
        },
        [
            ("107", 2, 2, 1, "7", 2, "ok"),
            ("007", 0, 1, 1, "7", 2, "unreachable"),
            ("108", 1, 2, 2, "8", 1, "conflicting"),
            ("9", 1, 0, 0, "9", 1, "orphan"),
        ],
    ),
    Example(
        quality.known_answer_audit,
        {
            "input_records": [(1, "a "), (2, "a")],
            "song_catalogue": [("107",), ("007",), ("108",), ("108",)],
            "known_answers": [
                answer("a", "K", "7"),
                answer("a", "K ", " 7"),
                answer("a", "k", "8"),
                answer("a", "", "108"),
                answer("b", None, ""),
                answer(None, "K", "7"),
            ],
        },
        [("a", 4, 3, 2, True, 1, 1), ("b", 1, 0, 0, False, 0, 0)],
    ),
]
