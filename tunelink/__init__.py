"""Match reported music usage to a song catalogue with Spark."""

from tunelink.jobs.match_files import match_files
from tunelink.layouts import MissingColumnsError
from tunelink.operators.cleaning import repair_lookup, with_title_key
from tunelink.operators.index import SongIndex
from tunelink.operators.matching import best_matches, best_of_candidates
from tunelink.sources.tsv import read_tsv, write_tsv

__all__ = [
    "MissingColumnsError",
    "SongIndex",
    "best_matches",
    "best_of_candidates",
    "match_files",
    "read_tsv",
    "repair_lookup",
    "with_title_key",
    "write_tsv",
]
