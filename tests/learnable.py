"""Random labelled tables on which a trained model can outperform the matching rules.

All data is synthetic. Each title is shared by three songs, many catalogue names are in mixed case,
which the rule-based score cannot match, and reported titles contain typos.
"""

import random

from tests.support import answer

NUM_TITLES = 60
SONGS_PER_TITLE = 3
NUM_RECORDS = 900


def generate_training_tables(seed):
    rng = random.Random(seed)

    def make_word():
        return "".join(
            rng.choice("bdfkmvw") + rng.choice("aeiou") for _ in range(4)
        ).title()

    def maybe_null(cell):
        return cell if rng.random() < 0.96 else None

    titles = [
        f"{make_word()} {make_word()}" for _ in range(NUM_TITLES)
    ] * SONGS_PER_TITLE
    songs = [
        (song_id, title, make_word(), make_word())
        for song_id, title in enumerate(titles, start=1)
    ]

    lookup = [(None, "10001"), ("", None)]
    catalogue = [(None, None, None), ("  ", "  ", "  ")]
    for song_id, title, writer, _ in songs:
        credit = rng.choice([writer, writer.upper()]) + " A"
        lookup.append((title.upper().replace(" ", ""), f"1{song_id:04}", None, "n/a"))
        catalogue.append((f"1{song_id:04}", title.upper(), maybe_null(credit)))

    records = [(-1, None, titles[0]), (-2, " ", None)]
    answers = [answer(None, code="1")]
    for line_no in range(NUM_RECORDS):
        song_id, title, writer, performer = rng.choice(songs)
        if rng.random() < 0.25:
            typo_pos = rng.randrange(len(title))
            title = f"{title[:typo_pos]}x{title[typo_pos + 1 :]}"
        cells = map(maybe_null, (title, f"Ann {writer}", performer))
        records.append((line_no, f"r{line_no}", *cells))
        answers.append(answer(f" r{line_no}", code=f"{song_id}"))
    duplicate_records = [
        (NUM_RECORDS + line_no, *cells) for line_no, *cells in records[2::20]
    ]
    return {
        "input_records": records + duplicate_records,
        "lookup_keys": lookup + lookup[::7],
        "song_catalogue": catalogue + catalogue[::7],
        "known_answers": answers + answers[::7],
    }
