"""Learn blocking keys that join records to songs with high recall and few candidate pairs.

A blocking rule builds keys from one or two attributes, and a record is paired with every song that
shares a key. Rules are selected by greedy weighted set cover, following Bilenko et al., "Adaptive
Blocking" (2006). Selection never generates candidate pairs: a rule's cost is a sum of products of
block sizes, and its coverage is checked only against each labelled record's true songs.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    left,
    lit,
    posexplode,
    replace,
    right,
    when,
    xxhash64,
)

from tunelink.functions.codes import short_code
from tunelink.functions.columns import single_bit
from tunelink.functions.titles import plain_title
from tunelink.functions.writers import name_words, performing_acts
from tunelink.operators.cleaning import SONG_COLUMNS, get_keyed_records, get_song_rows
from tunelink.operators.index import SongIndex
from tunelink.operators.matching import has_song, is_confirmed
from tunelink.scaling.joins import (
    lookup_join,
    sparse_lookup_join,
    disable_broadcast,
    salted_join,
    split_by_key_filter,
)
from tunelink.scaling.scratch import materialize
from tunelink.scaling.sizing import get_parallelism, spread
from tunelink.scaling.totals import create_local_dataframe

# Candidate rules. "writer" is any single word of the writer names; "act" is any single performing act.
BLOCKING_RULES = (
    "title_key",
    "whole_title",
    "title_start",
    "title_end",
    "writer",
    "act",
    "title_key+writer",
    "first_letters+writer",
    "last_letters+writer",
    "first_letters+act",
    "last_letters+act",
    "act+writer",
)

_SONG_ROWS_PER_TASK = 100_000
_REPORT_SCHEMA = """step int, rule string, newly_reached bigint, candidate_pairs bigint,
    pairs_per_record double, train_recall double, test_recall double"""


def build_record_attributes(records: DataFrame) -> DataFrame:
    """Materialize the blocking attributes of each record that has an identifier."""
    attributes = _blocking_attributes("input_title", "input_writers")
    return materialize(
        get_keyed_records(records).select(
            "record_id", "line_no", "lookup_key", *attributes
        )
    )


def build_song_attributes(
    catalogue: DataFrame, index: SongIndex, past_matches: DataFrame
) -> DataFrame:
    """Materialize the blocking attributes of each song, with multiple rows per song.

    A song's title keys come from the lookup, and its acts come from its confirmed past matches.
    """
    indexed_songs = index.rows.filter(has_song()).select(
        "song_code", "song_writers", "lookup_key"
    )
    song_performers = past_matches.filter(is_confirmed()).select(
        *SONG_COLUMNS, "input_performers"
    )
    song_rows = (
        get_song_rows(spread(catalogue))
        .unionByName(indexed_songs, allowMissingColumns=True)
        .unionByName(song_performers.distinct(), allowMissingColumns=True)
    )
    known_code = short_code("song_code").alias("known_code")
    attributes = _blocking_attributes("song_title", "song_writers")
    return materialize(
        song_rows.select("song_code", known_code, "lookup_key", *attributes)
    )


def generate_candidate_pairs(
    records: DataFrame, songs: DataFrame, rules: Sequence[str]
) -> DataFrame:
    """Return distinct (``record_id``, ``song_code``) pairs that share a key under any of ``rules``."""
    if not rules:
        return create_local_dataframe(
            records.sparkSession, [], "record_id string, song_code string"
        )
    record_keys = _keys(records, rules).select("record_id", "line_no", "block")
    song_keys = materialize(_build_song_keys(songs, rules).select("song_code", "block"))
    pairs = salted_join(record_keys, song_keys, "block", ["line_no"], ["song_code"])
    return pairs.select("record_id", "song_code").distinct()


def learn_rules(
    records: DataFrame,
    songs: DataFrame,
    splits: DataFrame,
    pairs_per_record: float = 10.0,
) -> DataFrame:
    """Select blocking rules within a candidate pair budget, given record and song attributes.

    Returns one row per rule, in selection order. ``newly_reached`` counts the additional "train"
    identifiers the rule covers and ``candidate_pairs`` the pairs it generates. The other metrics
    are cumulative; recall is measured over identifiers whose true song is in the catalogue.
    """
    catalogue_codes = songs.select("known_code").distinct()
    matchable_labels = materialize(
        lookup_join(splits, catalogue_codes, "known_code", how="left_semi")
    )
    costs = dict(
        _compute_rule_costs(records, _build_song_keys(songs, BLOCKING_RULES)).collect()
    )
    coverage = {"train": {}, "test": {}}
    for split_name, rule_mask, id_count in _compute_rule_coverage(
        records, songs, matchable_labels
    ).collect():
        coverage[split_name][rule_mask] = id_count
    record_count = records.count()
    selected = _greedy_set_cover(
        coverage["train"], costs, pairs_per_record * record_count
    )

    def compute_recall(split_name: str, rules: Sequence[int]) -> float | None:
        total = sum(coverage[split_name].values())
        return _count_covered(coverage[split_name], rules) / total if total else None

    report = [
        (
            step,
            BLOCKING_RULES[rule],
            _count_covered(coverage["train"], selected[:step])
            - _count_covered(coverage["train"], selected[: step - 1]),
            costs[rule],
            sum(costs[selected_rule] for selected_rule in selected[:step])
            / record_count,
            compute_recall("train", selected[:step]),
            compute_recall("test", selected[:step]),
        )
        for step, rule in enumerate(selected, start=1)
    ]
    return create_local_dataframe(records.sparkSession, report, _REPORT_SCHEMA)


def _blocking_attributes(title: str, writers: str) -> list[Column]:
    return [
        replace(plain_title(title), lit(" ")).alias("letters"),
        name_words(writers).alias("names"),
        performing_acts("input_performers").alias("acts"),
    ]


def _keys(df: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Explode each row into its hashed blocking keys (``block``) and their rule indexes (``rule``)."""
    title_attributes = {
        "title_key": col("lookup_key"),
        "whole_title": col("letters"),
        "title_start": left("letters", lit(8)),
        "title_end": right("letters", lit(8)),
        "first_letters": left("letters", lit(3)),
        "last_letters": right("letters", lit(3)),
    }

    def build_block_key(rule: str) -> Column:
        key_columns = rule.split("+")
        # Rows are exploded per writer and act, plus a null for rules that do not use that attribute.
        applies = lit(True)
        for unused_column in sorted({"writer", "act"}.difference(key_columns)):
            applies &= col(unused_column).isNull()
        for column in key_columns:
            applies &= col(column) != ""
        return when(applies, xxhash64(lit(rule), *key_columns))

    def explode_with_null(column: str) -> Column:
        return explode(
            array_append(coalesce(column, array()), lit(None).cast("string"))
        )

    blocks = posexplode(array(*map(build_block_key, rules))).alias("rule", "block")
    return (
        df.withColumns(title_attributes)
        .withColumn("writer", explode_with_null("names"))
        .withColumn("act", explode_with_null("acts"))
        .select(*df.columns, blocks)
        .filter(col("block").isNotNull())
    )


def _build_song_keys(songs: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Return the distinct blocking keys of each song.

    Rows are repartitioned by song before key generation, except for skewed songs too large for one task.
    """

    def get_distinct_keys(df: DataFrame) -> DataFrame:
        return _keys(df, rules).select("song_code", "rule", "block").distinct()

    row_count = songs.count()
    num_partitions = max(
        get_parallelism(songs.sparkSession), row_count // _SONG_ROWS_PER_TASK
    )
    if row_count <= _SONG_ROWS_PER_TASK:
        return get_distinct_keys(songs.repartition(num_partitions, "song_code"))
    rows_per_song = songs.groupBy("song_code").count()
    hot_keys = materialize(rows_per_song.filter(col("count") > _SONG_ROWS_PER_TASK))
    regular_rows = lookup_join(
        songs, hot_keys, "song_code", how="left_anti"
    ).repartition(num_partitions, "song_code")
    skewed_rows = lookup_join(songs, hot_keys, "song_code", how="left_semi")
    return get_distinct_keys(regular_rows).union(get_distinct_keys(skewed_rows))


def _compute_rule_costs(records: DataFrame, song_keys: DataFrame) -> DataFrame:
    """Count the record-song pairs that each rule's join would generate."""
    record_blocks = (
        _keys(records, BLOCKING_RULES).groupBy("block").agg(count("*").alias("records"))
    )
    song_blocks = song_keys.groupBy("block").agg(
        F.min("rule").alias("rule"), count("*").alias("songs")
    )
    blocks = song_blocks.join(disable_broadcast(record_blocks), "block")
    return blocks.groupBy("rule").agg(F.sum(col("records") * col("songs")))


def _compute_rule_coverage(
    records: DataFrame, songs: DataFrame, matchable_labels: DataFrame
) -> DataFrame:
    """Count identifiers by split and by the bitmask of rules that pair them with a true song.

    With n rules there are at most 2**n bitmasks, regardless of the number of identifiers.
    """
    labelled = sparse_lookup_join(records, matchable_labels, "record_id", how="inner")
    true_songs, _ = split_by_key_filter(songs, matchable_labels, "known_code")
    true_blocks = (
        _keys(true_songs, BLOCKING_RULES).select("block", "known_code").distinct()
    )
    hits = lookup_join(
        _keys(labelled, BLOCKING_RULES),
        true_blocks,
        "block",
        "known_code",
        how="left_semi",
    )
    return (
        hits.select("record_id", "split_name", single_bit("rule").alias("rules"))
        .union(matchable_labels.select("record_id", "split_name", lit(0)))
        .groupBy("record_id", "split_name")
        .agg(bit_or("rules").alias("rules"))
        .groupBy("split_name", "rules")
        .count()
    )


def _count_covered(coverage: Mapping[int, int], rules: Sequence[int]) -> int:
    selected_mask = sum(1 << rule for rule in set(rules))
    return sum(
        id_count
        for rule_mask, id_count in coverage.items()
        if rule_mask & selected_mask
    )


def _greedy_set_cover(
    coverage: Mapping[int, int], costs: Mapping[int, int], budget: float
) -> list[int]:
    """Repeatedly select the rule within budget that covers the most new identifiers per candidate pair."""
    selected: list[int] = []
    while True:
        covered_count = _count_covered(coverage, selected)
        gain_per_pair = {
            rule: (_count_covered(coverage, [*selected, rule]) - covered_count) / cost
            for rule, cost in sorted(costs.items())
            if cost <= budget
        }
        best_rule = max(gain_per_pair, key=gain_per_pair.get, default=None)
        if best_rule is None or not gain_per_pair[best_rule]:
            return selected
        selected.append(best_rule)
        budget -= costs[best_rule]
