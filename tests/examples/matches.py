"""A small dataset of records, songs and answers shared by the match query examples."""

from datetime import date, datetime
from tests.support import answer

JAN = datetime(2024, 1, 31, 23, 59)
FEB = datetime(2024, 2, 1)
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)

# Expected best matches: a 101 (tied with 102), b 103, c 101 by title only, d 0077, none for e to i.
BASE_TABLES = {
    "input_records": [
        (5, None, "Kiss", "Ann Lee", None, "radio", JAN),
        (10, " a ", "Kiss", "Ann Lee", None, "radio", JAN),
        (20, "b", "Kiss", "Someone Else", None, "venue", JAN),
        (21, "a", "Kiss", "Ann Lee", None, "venue", FEB),
        (30, "b", "Kiss", "Jo Vosk,Max Ode", None, "radio", FEB),
        (40, "c", "Kiss", None, None, None, JAN),
        (50, "d", "Rain", "Ann Lee,Jo Vosk", None, "radio", None),
        (60, "e", "Lost", "Ann Lee", None, "radio", JAN),
        (70, "f", None, "Ann Lee", None, "radio", JAN),
        (80, "g", "New", "Ann Lee", None, "radio", JAN),
        (81, "h", " NEW", None, None, None, JAN),
        (82, "i", "Odd", None, None, "radio", JAN),
    ],
    "lookup_keys": [
        ("KIS", "101", None, "1"),
        ("KIS", "101", None, "n/a"),
        ("KIS", "102", None, "7"),
        ("KIS", "103"),
        ("KIS", "104"),
        ("RAIN", "0077"),
        ("LOST", "109"),
    ],
    "song_catalogue": [
        ("101", "Kiss", "LEE A"),
        ("101", "Kiss", "LEE A"),
        ("101", "KISS", "LEE A"),
        ("102", "Kiss", "LEE B"),
        ("103", "KISS", "VOSK J"),
        ("104", "Kisses", None),
        ("0077", "Rain", "LEE A/VOSK J/LEE A"),
    ],
    "known_answers": [
        answer("a", "KIS", "2"),
        answer("a", "KIS", "2"),
        answer(" b", "KISS", " 3 "),
        answer("b", None, ""),
        answer("c", "KIS", "4"),
        answer("d", "RAIN", "77"),
        answer("d", "rain", "0077"),
        answer("e", "LOST", "9"),
        answer("f"),
        answer("never reported", "KIS", "1"),
        answer(None, "KIS", "1"),
    ],
}
