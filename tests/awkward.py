"""Randomly generated tables that are dense in edge cases.

All data is synthetic, including the deliberate mojibake and malformed lines.
The vocabulary is tiny, so that keys collide, scores tie, codes repeat and merges form cycles.
"""

import random
from datetime import datetime, timedelta

from tunelink import layouts

TITLES_BY_KEY = {
    "NIGHTRAIN": [
        "Night Rain",
        "NIGHT RAIN",
        "The Night Rain (Live)",
        "Nightt Rains [2]",
    ],
    "NIGHTRAINB": ["Night Rain B"],
    "DANCINQUEEN": ["Dancing Queen", "Dancin' Queens", "A Dancing\tQueen"],
    "CAFE&CREME": ["CafÃ© and CrÃ¨me", "Cafe And Creme", "CAFE & CREME"],
    "SUMER2004": ["Summer 2004"],
    "STRASE": ["Straße", "STRASSE", "Strasse 🎵"],
    "KIS": ["Kiss", '"Kis"', "Kis\\"],
    "": ["", "   ", "(untitled)", "Песня"],
}
UNLISTED_TITLES = [
    "Night Ruin",
    "Night Rein",
    "Might Rein",
    "Night Rain - Remix",
    "Night Rain B Side",
    "Dancing Quen",
    "Dancing Queen / Kiss",
    "Kiss /  / Night Rain (a / b)",
    "Strase X",
    "Kit",
    "Los Kiss",
    None,
]
SURNAMES = [
    "VOSK",
    "VOSKE",
    "MAIR",
    "MAIER",
    "O'BREL",
    "LEE",
    "AUBÃ©",
    "Tarn",
    "WEIß",
    "DE",
]
FIRST_NAMES = ["ANN", "ANNA", "JO", "T"]
CODES = [f"1{n:03}" for n in range(30)] + ["0007", "007", "1", ""]
USAGE_COUNTS = ["3", "12", "000012", "n/a", "-1", "1,204", "12.0", "9" * 19, "7\n"]


class _RandomDataGenerator(random.Random):
    def cell(self, text):
        """Return the text, or occasionally a null, blank or padded variant."""
        variants = [text, None, "  ", text and f" {text}  "]
        return self.choices(variants, weights=[16, 1, 0.5, 2])[0]

    def title(self):
        listed_titles = self.choice(
            [*TITLES_BY_KEY.values(), TITLES_BY_KEY["NIGHTRAIN"]]
        )
        return self.cell(
            self.choice(listed_titles if self.random() < 0.65 else UNLISTED_TITLES)
        )

    def people(self):
        count = self.randint(1, 3)
        return [(self.choice(FIRST_NAMES), self.choice(SURNAMES)) for _ in range(count)]

    def reported_writers(self):
        separator = self.choice([",", ",", " , ", ";"])
        names = (f"{first.title()}  {last}" for first, last in self.people())
        return self.cell(separator.join(names))

    def credited_writers(self):
        separator = self.choice(["/", "/", " / ", "-"])
        return self.cell(
            separator.join(f"{last} {first}" for first, last in self.people())
        )

    def identifier(self):
        is_hot_key = self.random() < 0.1
        return self.cell(
            "hot" if is_hot_key else f"{self.choice('rR0')}{self.randrange(90)}"
        )

    def code(self):
        return self.cell(self.choice(CODES))

    def time(self):
        return datetime(2024, 2, 25) + timedelta(hours=12 * self.randrange(32))

    def record(self):
        performer = self.cell(self.choice(["The Elks", "THE ELKS", "BjÃ¶rn", "Bjorn"]))
        return self.identifier(), self.title(), self.reported_writers(), performer

    def lookup_row(self):
        key = self.choice(list(TITLES_BY_KEY))
        key = self.choice([key, key.replace("NC", "04").replace("RE", "05")])
        code = self.code() if self.random() < 0.95 else "1999"
        return (
            self.cell(key),
            code,
            self.cell("VOSK/B05L"),
            self.cell(self.choice(USAGE_COUNTS)),
        )

    def song(self):
        return self.code(), self.title(), self.credited_writers()

    def answer(self):
        identifier, title, writers, performer = self.record()
        key = self.cell(self.choice(list(TITLES_BY_KEY)))
        return (
            identifier,
            title,
            key,
            writers,
            performer,
            self.cell(str(self.randrange(33))),
            None,
            None,
        )

    def change(self, change_id):
        change_type = self.choice(
            ["upsert", "upsert", "delete", "merge", "merge", "merge", "Merge", None]
        )
        return change_id, self.time(), change_type, *self.song(), self.code()

    def with_copies(self, rows):
        return rows + self.choices(rows, k=len(rows) // 5)

    def line(self, cells):
        def format_cell(cell):
            if cell is None:
                return self.choice(["", '""'])
            if "\t" in cell or cell.startswith('"') or self.random() < 0.2:
                return '"' + cell.replace("\\", "\\\\").replace('"', '\\"') + '"'
            return cell

        return "\t".join(map(format_cell, cells))

    def file(self, columns, make_row):
        """Generate TSV lines with shuffled columns, blank lines, and missing or extra fields."""
        column_order = self.sample(range(len(columns) + 1), len(columns) + 1)
        header = [*columns, self.choice(["number", columns[0]])]
        header = [
            self.choice([header[n], header[n].upper(), f" {header[n]}"])
            for n in column_order
        ]
        if self.random() < 0.2:
            header[0] = None
        lines = [self.choice(["", "\ufeff"]) + self.line(header)]
        for _ in range(self.choice([0, 3, 25, 25])):
            cells = [*make_row(), self.choice(["007", "7", "+7", "-0", " 12", None])]
            cells = [cells[n] for n in column_order]
            lines.append(
                self.line(self.choice([cells, cells, cells, cells[:2], [*cells, "x"]]))
            )
        for blank in ("", " \t "):
            lines.insert(self.randint(0, len(lines)), blank)
        return lines


def generate_edge_case_tables(seed):
    gen = _RandomDataGenerator(seed)
    records = gen.with_copies([gen.record() for _ in range(400)])
    line_numbers = gen.sample(range(-20, 2000), len(records))
    senders = ["radio", "radio ", "video", "", None]
    timestamps = [None, *(gen.time() for _ in range(20))]
    row_factories = (gen.record, gen.lookup_row, gen.song, gen.answer)
    files = {
        (layout.kind, f"file{number}"): gen.file(layout.columns, make_row)
        for layout, make_row in zip(layouts.LAYOUTS.values(), row_factories)
        for number in (2, 10, 1, 3, 4)
    }
    files["records", "blank"], files["notes", "file1"] = ["", "\t"], ["a\tb", "1\t2\t3"]
    lines = [
        (*file_key, text)
        for file_key, file_lines in files.items()
        for text in file_lines
    ]
    return {
        "input_records": [
            (line_no, *record, gen.choice(senders), gen.choice(timestamps))
            for line_no, record in zip(line_numbers, records)
        ],
        "lookup_keys": gen.with_copies([gen.lookup_row() for _ in range(60)]),
        "song_catalogue": gen.with_copies([gen.song() for _ in range(50)]),
        "known_answers": gen.with_copies([gen.answer() for _ in range(200)]),
        "catalogue_changes": gen.with_copies(
            [gen.change(change_id) for change_id in range(45)]
        ),
        "delivery_lines": gen.sample(
            [(n, *line) for n, line in enumerate(lines)], len(lines)
        ),
    }
