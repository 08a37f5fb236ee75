"""Small synthetic inputs for the built-in queries, with hand-computed expected results.

Writer scores depend on the matched chunks: "LEE A" scores 10399 against "Ann Lee", "VOSK J" 10499
against "Jo Vosk", both together 20799, a single unmatched chunk 98, and missing writers 0.
"""

from collections.abc import Callable
from typing import NamedTuple


class Example(NamedTuple):
    query: Callable
    tables: dict[str, list[tuple]]
    expected: list[tuple]
