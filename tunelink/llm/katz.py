"""An n-gram language model with Katz backoff (Katz, 1987), stored in hash-partitioned tables.

    P(word | context) = discount(count) * count / total(context)    if the n-gram was seen
                      = weight(context) * P(word | shorter context)   otherwise

Nothing is pruned, so the tables grow with the corpus, but no task ever holds more than one shard.
Texts are therefore scored by batched lookups, as in Brants et al., "Large Language Models in
Machine Translation" (2007): each chunk of texts requests its distinct n-grams from the shards, then
runs the backoff recursion on the responses. Even frequent n-grams are requested once per chunk.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
)

from tunelink.filesystem import Location
from tunelink.llm.arrays import (
    combine_hashes,
    distinct,
    list_array,
    concat_ranges,
    factorize_hashes,
    row_sums,
    find_runs,
)
from tunelink.llm.shards import (
    REQUEST_SCHEMA,
    SHARD_SCHEMA,
    Sharding,
    partition_by_shard,
    deal_sums,
    pack,
    sum_by_key,
    unpack,
    decode_values,
)
from tunelink.llm.tasks import Columns, map_batches, map_groups, map_texts
from tunelink.llm.words import between_spaces, tokenize_in_slices
from tunelink.scaling.scratch import materialize, materialize_with_metrics, release

CHUNK_BYTES = 6 << 20
# Lookups for large corpora run in sequential waves, so only one wave's requests are on disk at once.
MOST_WAVES = 4

# Serves as both the end-of-text token and the start-of-text padding in a context.
_BOUNDARY = np.uint64(1)
# Table part n stores the count of each n-gram. Part -n stores the total and backoff weight of each
# n-gram context. These two parts are keyed directly by token hash:
_SINGLE_TOKEN_PARTS = (1, -2)
_COUNT_SCHEMA = f"{SHARD_SCHEMA}, spectrum array<long>"
_MODEL_PARAMS_FILE = "_model.json"


def good_turing_discounts(count_of_counts: Sequence[int]) -> list[float]:
    """Return Katz discount factors indexed by count; the last one, 1, applies to all higher counts.

    ``count_of_counts`` holds the number of n-grams seen once, twice and so on. If it is too noisy
    for all factors to lie in (0, 1], fewer counts are discounted, possibly none.
    """
    for cutoff in range(len(count_of_counts) - 1, 1, -1):
        mass = np.arange(1, cutoff + 2) * np.array(count_of_counts[: cutoff + 1], float)
        if mass.all() and mass[-1] < mass[0]:
            cutoff_ratio = mass[-1] / mass[0]
            factors = (mass[1:] / mass[:-1] - cutoff_ratio) / (1 - cutoff_ratio)
            if ((factors > 0) & (factors <= 1)).all():
                return [1.0, *factors.tolist(), 1.0]
    return [1.0]


@dataclass(frozen=True)
class Tokenized:
    """Materialized ``chunks`` of tokenized texts, reusable for fitting and scoring.

    ``tokens`` is the total token count. Each text is split on ASCII whitespace, has A-Z lowercased,
    and ends with an end-of-text token. A null or empty text yields only that token. Columns other
    than the id and the text are dropped.
    """

    chunks: DataFrame
    tokens: int
    id_column: str

    @classmethod
    def of(
        cls, docs: DataFrame, id_column: str = "doc_id", text: str = "text"
    ) -> "Tokenized":
        schema = (
            f"ids array<{docs.schema[id_column].dataType.simpleString()}>,"
            " counts binary, vocabulary binary, tokens binary, size long"
        )
        chunks = map_texts(
            docs, _encode, schema, text, id_column, chunk_bytes=CHUNK_BYTES
        )
        chunks_with_ids = chunks.withColumn("asker", monotonically_increasing_id())
        materialized, (num_tokens,) = materialize_with_metrics(
            chunks_with_ids, F.sum("size")
        )
        return cls(materialized, num_tokens or 0, id_column)

    def union(self, other: "Tokenized") -> "Tokenized":
        even_chunks = self.chunks.withColumn("asker", 2 * col("asker"))
        odd_chunks = other.chunks.withColumn("asker", 2 * col("asker") + 1)
        return Tokenized(
            even_chunks.union(odd_chunks), self.tokens + other.tokens, self.id_column
        )


class TokenChunk:
    """A chunk of tokenized texts and its lookup responses from the model tables."""

    def __init__(self, row: dict, answers: pa.Table | None = None):
        self.ids = row["ids"]
        self.counts, _ = unpack([row["counts"]], np.int64)
        self._vocabulary, _ = unpack([row["vocabulary"]], np.uint64)
        self._tokens, _ = unpack([row["tokens"]], np.int64)
        self._answers = answers
        self._found = {}
        self._ranked = {}

    def keys(self, part: int) -> np.ndarray:
        """Return the key of the n-gram ending at each token, or of its context if ``part < 0``."""
        tokens = self._vocabulary.take(self._tokens)
        start_lag = int(part < 0)
        keys = np.roll(tokens, start_lag)
        for lag in range(start_lag + 1, abs(part)):
            within_text = concat_ranges(0, self.counts) >= lag
            keys = combine_hashes(
                keys, np.where(within_text, np.roll(tokens, lag), _BOUNDARY)
            )
        return keys

    def different_keys(self, part: int) -> np.ndarray:
        return distinct(
            self._vocabulary if part in _SINGLE_TOKEN_PARTS else self.keys(part)
        )

    def ranked_keys(self, part: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct keys, as in ``different_keys``, and each token's index into them."""
        if part not in self._ranked:
            if part in _SINGLE_TOKEN_PARTS:
                keys, indices = factorize_hashes(self._vocabulary)
                self._ranked[part] = keys, np.roll(
                    indices.take(self._tokens), int(part < 0)
                )
            else:
                self._ranked[part] = factorize_hashes(self.keys(part))
        return self._ranked[part]

    def found(self, part: int) -> np.ndarray:
        """Return a table part's value columns for each token, with zeros for missing keys."""
        if part not in self._found:
            values = decode_values(
                self._answers.filter(pc.field("part") == part).sort_by("shard")
            )
            keys, indices = self.ranked_keys(part)
            self._found[part] = values.reshape(len(keys), -1).take(indices, axis=0).T
        return self._found[part]


@dataclass(frozen=True)
class SmoothingParams:
    """Smoothing parameters stored separately from the model tables.

    ``unknown`` is the portion of the unigram ``total`` reserved for out-of-vocabulary words, which
    are treated as a single token.
    """

    discounts: list[list[float]]
    tokens: int
    vocabulary: int
    total: float
    unknown: float

    def discount(self, order: int, counts: np.ndarray) -> np.ndarray:
        return np.take(self.discounts[order - 1], counts.astype(np.int64), mode="clip")

    def probabilities(self, chunk: TokenChunk, order: int) -> np.ndarray:
        """Return the probability of each token given the preceding ``order - 1`` tokens."""
        (counts,) = chunk.found(order)
        discounted = self.discount(order, counts) * counts
        if order == 1:
            return np.where(counts > 0, discounted, self.unknown) / self.total
        totals, weights = chunk.found(-order)
        backoff_probs = np.where(totals > 0, weights, 1) * self.probabilities(
            chunk, order - 1
        )
        return np.where(counts > 0, discounted / np.maximum(totals, 1), backoff_probs)


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model stored in materialized tables, sharded by 64-bit n-gram hash."""

    order: int
    tables: DataFrame
    sharding: Sharding
    smoothing: SmoothingParams

    @classmethod
    def fit(
        cls, texts: Tokenized, order: int = 2, most_discounted: int = 5
    ) -> "KatzModel":
        """Fit a model on all n-grams up to ``order`` in ``texts``, including duplicate texts.

        Counts up to ``most_discounted`` are discounted. If that leaves a context no mass for
        backoff, its total is incremented by one to avoid zero probabilities. The backoff weights
        normalize each context's probabilities to sum to exactly 1.
        """
        chunks = texts.chunks
        num_tokens = texts.tokens
        orders = range(1, order + 1)
        sharding = Sharding.for_records(chunks.sparkSession, num_tokens)
        partial_counts = map_batches(
            chunks, partial(_partition_counts, orders, sharding.first), SHARD_SCHEMA
        )
        merge_counts = partial(_merge_counts, sharding.shards, most_discounted)
        counts = materialize(
            sharding.map_shards(partial_counts, merge_counts, _COUNT_SCHEMA)
        )
        model = cls(
            1,
            counts.drop("spectrum"),
            sharding,
            _fit_smoothing(counts, orders, num_tokens),
        )
        while model.order < order:
            model = model._with_next_order(texts)
        return model

    def save(self, path: str) -> None:
        """Save the model to a new directory. An unsaved model is lost when the application ends."""
        self.tables.write.partitionBy("part").parquet(path)
        params_json = json.dumps(
            [self.order, self.sharding.hops, asdict(self.smoothing)]
        )
        Location(self.tables.sparkSession, f"{path}/{_MODEL_PARAMS_FILE}").write_bytes(
            params_json.encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        order, hops, smoothing = json.loads(
            Location(spark, f"{path}/{_MODEL_PARAMS_FILE}").read_bytes()
        )
        tables = spark.read.schema(SHARD_SCHEMA).parquet(path)
        return cls(order, tables, Sharding(tuple(hops)), SmoothingParams(**smoothing))

    def score(self, texts: Tokenized) -> DataFrame:
        """Return one row of scores per text, with its id; null and duplicate ids are preserved.

        ``score`` is the log10 probability of the full text, regardless of length, and ``base_score``
        is the same under a unigram model with add-one smoothing. ``n_tokens`` is the token count and
        ``n_known`` the in-vocabulary token count. A model fitted on an empty corpus has an empty
        vocabulary and scores every text 0.
        """
        schema = (
            f"id {texts.chunks.schema['ids'].dataType.elementType.simpleString()},"
            " n_tokens long, n_known long, base_score double, score double"
        )
        score_chunk = partial(_score_chunk, self.smoothing, self.order)
        wave_scores = map(
            materialize, self._in_waves(texts, self._parts(), score_chunk, schema)
        )
        return reduce(DataFrame.union, wave_scores).withColumnRenamed(
            "id", texts.id_column
        )

    def _parts(self) -> list[int]:
        return [*range(1, self.order + 1), *range(-self.order, -1)]

    def _with_next_order(self, texts: Tokenized) -> "KatzModel":
        order, sharding = self.order + 1, self.sharding
        sum_contexts = partial(
            _partition_context_sums, self.smoothing, order, sharding.first
        )
        subtotals = [
            materialize(
                sharding.map_shards(partial_sums, partial(deal_sums, sharding.shards))
            )
            for partial_sums in self._in_waves(
                texts, [*self._parts(), order], sum_contexts, SHARD_SCHEMA
            )
        ]
        totals = reduce(DataFrame.union, subtotals)
        compute_weights = partial(_backoff_weights, sharding.shards)
        weights = materialize(
            map_groups(totals, ["shard"], compute_weights, SHARD_SCHEMA)
        )
        release(*subtotals)
        return replace(self, order=order, tables=self.tables.union(weights))

    def _in_waves(
        self,
        texts: Tokenized,
        parts: list[int],
        chunk_fn: Callable[[TokenChunk], Columns],
        schema: str,
    ) -> Iterator[DataFrame]:
        """Look up each chunk's keys in ``parts``, apply ``chunk_fn`` and yield a DataFrame per wave."""

        def process_chunk(rows: pa.Table) -> Columns:
            (chunk,) = rows.filter(pc.field("part").is_null()).to_pylist()
            return chunk_fn(TokenChunk(chunk, rows))

        spark = self.tables.sparkSession
        widths = {part: 1 if part > 0 else 2 for part in parts}
        tables = self.tables.where(col("part").isin(parts))
        num_tasks = Sharding.for_records(spark, texts.tokens).shards
        num_waves = min(MOST_WAVES, num_tasks // spark.sparkContext.defaultParallelism)
        num_replicas = -(-num_tasks // (num_waves * self.sharding.shards))
        for wave in range(num_waves):
            wave_chunks = texts.chunks.where(
                pmod(F.hash("asker"), lit(num_waves)) == wave
            )
            requests = map_batches(
                wave_chunks,
                partial(_emit_lookup_requests, parts, self.sharding.first),
                REQUEST_SCHEMA,
            )
            responses = self.sharding.look_up(requests, tables, widths, num_replicas)
            responses_and_chunks = responses.unionByName(
                wave_chunks, allowMissingColumns=True
            )
            yield map_groups(responses_and_chunks, ["asker"], process_chunk, schema)


def _encode(texts: Sequence[str], ids: pa.Array) -> Columns:
    terminated_slices = (
        (np.insert(words.hashes, np.cumsum(words.counts), _BOUNDARY), words.counts + 1)
        for words in tokenize_in_slices(texts, between_spaces)
    )
    tokens, counts = map(np.concatenate, zip(*terminated_slices))
    codes, vocabulary = pd.factorize(tokens)
    packed = (
        pack(values, np.array([len(values)])) for values in (counts, vocabulary, codes)
    )
    return list_array(ids, np.array([len(ids)])), *packed, [len(tokens)]


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, TokenChunk]]:
    for batch in batches:
        for row in batch.to_struct_array():
            yield row["asker"].as_py(), TokenChunk(row.as_py())


def _partition_counts(
    orders: range, cuts: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    for _, chunk in _iter_chunks(batches):
        for order in orders:
            keys = np.sort(chunk.keys(order))
            run_starts, counts = find_runs(keys)
            yield partition_by_shard(
                keys[run_starts], counts.astype(float), cuts, order
            )


def _merge_counts(shards: int, most_discounted: int, rows: pa.Table) -> Columns:
    """Merge a shard's partial counts and append their count-of-counts histogram.

    The histogram has bins for counts 1 to ``most_discounted + 1``, plus an overflow bin.
    """
    (keys, counts), num_bins = sum_by_key(rows), most_discounted + 2
    count_of_counts = np.bincount(
        np.minimum(counts[:, 0], num_bins).astype(int) - 1, minlength=num_bins
    )
    return *partition_by_shard(keys, counts, shards, rows["part"][0].as_py()), [
        count_of_counts
    ]


def _fit_smoothing(
    counts: DataFrame, orders: range, num_tokens: int
) -> SmoothingParams:
    bins = (
        counts.select("part", posexplode("spectrum")).groupBy("part", "pos").sum("col")
    )
    bins = sorted(bins.collect())  # Safe to collect: only a few rows per order
    histograms = [
        [num_ngrams for part, _, num_ngrams in bins if part == order]
        for order in orders
    ]
    discounts = [good_turing_discounts(histogram[:-1]) for histogram in histograms]
    leftover_mass = sum(
        (1 - factor) * count * num_words
        for count, (factor, num_words) in enumerate(
            zip(discounts[0][1:], histograms[0]), 1
        )
    )
    return SmoothingParams(
        discounts,
        num_tokens,
        sum(histograms[0]),
        num_tokens + (leftover_mass == 0),
        leftover_mass or 1.0,
    )


def _emit_lookup_requests(
    parts: list[int], cuts: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk_id, chunk in _iter_chunks(batches):
        for part in parts:
            yield partition_by_shard(
                chunk.different_keys(part), None, cuts, chunk_id, part
            )


def _partition_context_sums(
    smoothing: SmoothingParams, order: int, cuts: int, chunk: TokenChunk
) -> Columns:
    """Sum the count, leftover mass and lower-order probability of observed words per context.

    Each occurrence contributes a fraction, so the merged sums include each n-gram exactly once.
    """
    (counts,) = chunk.found(order)
    leftover_mass = 1 - smoothing.discount(order, counts)
    lower_order_mass = smoothing.probabilities(chunk, order - 1) / counts
    keys, contexts = chunk.ranked_keys(-order)
    sums = np.column_stack(
        [
            np.bincount(contexts, weights)
            for weights in (None, leftover_mass, lower_order_mass)
        ]
    )
    return partition_by_shard(keys, sums, cuts, -order)


def _backoff_weights(shards: int, rows: pa.Table) -> Columns:
    keys, sums = sum_by_key(rows)
    counts, leftover_mass, lower_order_mass = sums.T
    pseudocount = leftover_mass == 0
    totals = counts + pseudocount
    weights = (leftover_mass + pseudocount) / totals / (1 - lower_order_mass)
    return partition_by_shard(
        keys, np.column_stack([totals, weights]), shards, rows["part"][0].as_py()
    )


def _score_chunk(smoothing: SmoothingParams, order: int, chunk: TokenChunk) -> Columns:
    (unigram_counts,) = chunk.found(1)
    add_one_probs = (unigram_counts + 1) / (smoothing.tokens + smoothing.vocabulary + 1)
    metrics = (
        unigram_counts > 0,
        np.log10(add_one_probs),
        np.log10(smoothing.probabilities(chunk, order)),
    )
    return (
        chunk.ids,
        chunk.counts,
        *(row_sums(values, chunk.counts) for values in metrics),
    )
