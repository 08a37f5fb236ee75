"""Examples for rule analysis, fuzzy matching, and reports that need their own input data."""

from hashlib import sha256
from tests.support import answer
from tunelink.plans import reports

SONGS = {
    "lookup_keys": [("KIS", "1"), ("KIS", "2"), ("RAIN", "3"), ("SUN", "4")],
    "song_catalogue": [
        ("1", "KISS", "LEE A"),
        ("2", "KISS", "VOSK J/O'Brel T"),
        ("3", "RAIN", "Lee a/ LEE A /ODE M"),
        ("4", "SUN", " / "),
    ],
}
NEAR_KEYS = {
    "lookup_keys": [
        (key,) for key in ("NIGHT", "NIGHT", "LIGHT", "NIGHTRAIN", "RAIN", None)
    ],
    "input_records": [
        (line_no, None, title)
        for line_no, title in enumerate(
            [
                "Might",
                "MIGHT",
                "Nigth",
                "Nighty",
                "Night Rain Live",
                "Night",
                "Rainy",
                "Nigh",
                None,
            ]
        )
    ],
}
UNREVIEWED = sorted(
    map(str, range(12)), key=lambda record_id: sha256(record_id.encode()).digest()
)


def make_numbered_records(*records):
    return {
        "input_records": [(line_no, *cells) for line_no, cells in enumerate(records, 1)]
    }
