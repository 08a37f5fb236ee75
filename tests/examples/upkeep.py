"""Examples of changes to the lookup and catalogue tables."""

from datetime import datetime
from tests.support import answer

EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 2, 1)
CHANGE_TABLES = {
    "input_records": [
        (n, title, title, "Ann Lee")
        for n, title in enumerate(["Kiss", "Rain", "Sun", "Moon"])
    ],
    "lookup_keys": [
        ("KIS", "1"),
        ("KIS", "2"),
        ("RAIN", "3"),
        ("SUN", "4"),
        ("MOON", "5"),
    ],
    "song_catalogue": [
        ("1", "KISS", "LEE A"),
        ("2", "KISS", "VOSK J"),
        ("2", "KISS ", "VOSK J"),
        ("2", "KISSES", None),
        ("3", "RAIN", "LEE A"),
        ("5", "MOON", "LEE A"),
        ("5", "MOONS", "LEE A"),
        (None, "NO CODE"),
    ],
    "catalogue_changes": [
        (1, LATE, "merge", "1", "IGNORED", None, " 2"),
        (2, EARLY, "upsert", "1", "TOO OLD"),
        (3, LATE, "merge", "3", None, None, "9"),
        (4, LATE, "delete", "4"),
        (5, LATE, "upsert", " 4", " SUN ", "LEE A", "ignored"),
        (5, LATE, "upsert", " 4", " SUN ", "LEE A", "ignored"),
        (6, EARLY, "upsert", "5", "NEW MOON", None),
        (7, LATE, "DELETE", "5"),
        (8, LATE, "delete", "9"),
        (9, LATE, "upsert", None, "NO CODE"),
    ],
}
