"""Benchmark decontamination: find short items in long documents using only DataFrame functions.

The search follows LSH Ensemble (Zhu et al., 2016) with bottom-k MinHash signatures. For a fixed
containment, Jaccard similarity falls as the document grows, so no single signature length suits
all sizes. Items and documents are therefore partitioned by size, in powers of two, and the length
is tuned for each pair of partitions from their bounds.

Suppose a document contains a fraction t of an item's shingles, and take the smallest shared hash.
It is guaranteed to be among the item's first (1 - t) * size + 1 hashes. It falls outside the first
fraction f of the document's hashes with probability at most (1 - f) ** (t * size), and f is chosen
to keep that below ``miss_rate``. Every candidate is then verified against the actual shingles.

Benchmarks are full of common phrases such as "which of the following is", each of which would pair
every item containing it with every document containing it. These are dropped from an item's
signature, provided a matching document must still contain one of the remaining shingles, and f is
increased to compensate.

An item shorter than the shingle width is treated as a single shingle. It needs no signature and is
matched directly against all document n-grams of the same length.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tunelink.functions.columns import let, with_column_once
from tunelink.llm.rows import filter_by_keys, text_key
from tunelink.scaling.joins import lookup_join, materialize_join_side, disable_broadcast
from tunelink.scaling.scratch import materialize

# Shingles found in more items than this count as common. Affects performance, not results.
MAX_ITEMS_PER_RARE_SHINGLE = 2

_PAIR_COLUMNS = ("text_key", "item_key")
_SCREEN_CELL_BITS, _SCREEN_PROBES = 20, 4
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    containment: float = 0.8,
    width: int = 5,
    miss_rate: float = 1e-6,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return (document, item) pairs sharing at least ``containment`` of the item's shingles.

    ``items`` must have ``item_id`` and ``text`` columns. Shingles are n-grams of ``width`` words,
    ignoring case and punctuation, and texts may be any length. The result has the document id,
    ``item_id`` and the exact ``containment``.

    An item with fewer than ``width`` words has containment 1.0 in every text that includes all its
    words consecutively. Texts and items that are null or have no words never match. Duplicate rows
    yield one pair, and an id with several texts gets its maximum containment. Null ids are treated
    like any other id, extra columns are ignored, and empty input yields no pairs.
    """
    matches = _find_verified_pairs(
        docs, items, containment, width, miss_rate, id_column, text
    )
    by_pair = matches.groupBy(col("id").alias(id_column), "item_id")
    return by_pair.agg(F.max("containment").alias("containment"))


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    containment: float = 0.8,
    width: int = 5,
    miss_rate: float = 1e-6,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns."""
    matches = _find_verified_pairs(
        docs, items, containment, width, miss_rate, id_column, text
    )
    contaminated_keys = materialize_join_side(
        matches.select("id", "text_key").distinct()
    )
    return filter_by_keys(docs, contaminated_keys, id_column, text, "left_anti")


def _find_verified_pairs(
    docs: DataFrame,
    items: DataFrame,
    containment: float,
    width: int,
    miss_rate: float,
    id_column: str,
    text: str,
) -> DataFrame:
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    threshold = Fraction(containment).limit_denominator(10_000)
    texts = docs.select(col(id_column).alias("id"), col(text).alias("text"))
    texts = texts.withColumn("text_key", text_key("text"))
    shingled_items = with_column_once(
        items.select("item_id", "text").distinct(),
        "item_shingles",
        array_distinct(_shingles(width, hashed=False)),
    )
    item_sets = materialize_join_side(
        shingled_items.filter(F.size("item_shingles") > 0).select(
            "item_id",
            text_key("text").alias("item_key"),
            "item_shingles",
            _min_hashes(width),
        )
    )
    collisions = _collisions(texts, _index(item_sets, threshold, miss_rate), width)
    candidates = materialize(collisions.select("id", *_PAIR_COLUMNS).distinct())
    overlaps = _count_shared_shingles(
        texts, item_sets, candidates.select(*_PAIR_COLUMNS).distinct(), width
    )
    size, shared = col("size"), col("shared")
    verified = overlaps.filter(shared >= _min_overlap(size, threshold))
    matches = lookup_join(candidates, verified, *_PAIR_COLUMNS, how="inner").select(
        "id", "text_key", "item_id", (shared / size).alias("containment")
    )
    return _with_short_items(matches, texts, items, width)


def _with_short_items(
    matches: DataFrame, texts: DataFrame, items: DataFrame, width: int
) -> DataFrame:
    """Add exact matches for items with fewer than ``width`` words, in one pass for all lengths."""
    length = F.size(_tokenize()).alias("length")
    shingle = array_join(_tokenize(), " ").alias("shingle")
    short_items = items.select("item_id", length, shingle).filter(
        col("length").between(1, width - 1)
    )
    lengths = [
        row.length for row in short_items.select("length").distinct().collect()
    ]  # < width rows
    if not lengths:
        return matches

    def build_ngrams(words: Column) -> Column:
        return flatten(
            array_compact(array(*(_sliding_shingles(words, n, False) for n in lengths)))
        )

    short_items, shingle_hash = materialize_join_side(
        short_items.drop("length").distinct()
    ), xxhash64("shingle")
    ngrams = texts.select(
        "id", "text_key", explode_outer(let(_tokenize(), build_ngrams)).alias("shingle")
    )
    filtered = _apply_bloom_filter(
        ngrams.withColumn("hash", shingle_hash),
        short_items.select(shingle_hash.alias("hash")),
    )
    exact_matches = filtered.drop("hash").distinct().join(short_items, "shingle")
    return matches.union(exact_matches.select("id", "text_key", "item_id", lit(1.0)))


def _count_shared_shingles(
    texts: DataFrame, item_sets: DataFrame, pairs: DataFrame, width: int
) -> DataFrame:
    """Return the item's ``size`` and the number of ``shared`` shingles for each of the ``pairs``.

    The join is on individual shingles, so each text is scanned once even if it contains the whole
    benchmark, and copies of a text are deduplicated before the shuffle.
    """
    candidate_texts = texts.join(
        materialize_join_side(pairs.select("text_key").distinct()), "text_key"
    )
    text_shingles = candidate_texts.select(
        "text_key", explode_outer(_shingles(width, False)).alias("shingle")
    )
    item_shingle = explode("item_shingles").alias("shingle")
    shingle_hash = xxhash64("shingle")
    item_hashes = item_sets.select(item_shingle).select(shingle_hash.alias("hash"))
    filtered = (
        _apply_bloom_filter(text_shingles.withColumn("hash", shingle_hash), item_hashes)
        .drop("hash")
        .distinct()
    )
    pair_shingles = lookup_join(pairs, item_sets, "item_key", how="inner").select(
        *_PAIR_COLUMNS, "item_id", F.size("item_shingles").alias("size"), item_shingle
    )
    shared = pair_shingles.join(
        disable_broadcast(filtered), ["text_key", "shingle"], "left_semi"
    )
    return shared.groupBy(*_PAIR_COLUMNS, "item_id", "size").agg(
        count("*").alias("shared")
    )


def _tokenize() -> Column:
    return regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)


def _sliding_shingles(tokens: Column, width: int, hashed: bool) -> Column:
    def build_shingle(start: Column) -> Column:
        ngram = [get(tokens, start + offset) for offset in range(width)]
        return xxhash64(*ngram) if hashed else concat_ws(" ", *ngram)

    starts = when(F.size(tokens) >= width, sequence(lit(0), F.size(tokens) - width))
    return transform(starts, build_shingle)


def _shingles(width: int, hashed: bool) -> Column:
    """Return the ``width``-word shingles of ``text`` as strings or hashes, or null if none."""
    tokens = (
        transform(_tokenize(), lambda word: xxhash64(word)) if hashed else _tokenize()
    )
    return let(
        tokens, lambda bound_tokens: _sliding_shingles(bound_tokens, width, hashed)
    )


def _min_hashes(width: int) -> Column:
    """Return a text's sorted distinct shingle hashes. The first k form its bottom-k signature."""
    return sort_array(array_distinct(_shingles(width, hashed=True))).alias("hashes")


def _min_overlap(size: Column, threshold: Fraction) -> Column:
    return ceil(size.cast("long") * threshold.numerator / threshold.denominator)


def _partition_bounds(size: Column) -> tuple[Column, Column]:
    """Return the inclusive lower and upper bounds of a set's size partition."""
    min_size = F.pow(lit(2), F.length(F.bin(size)) - 1).cast("long")
    return min_size, 2 * min_size - 1


def _drop_common_shingles(item_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each distinct item's ``size``, dropped count (``left_out``) and remaining ``hashes``.

    The most frequent hashes are dropped first. Ties drop the largest hash, which never increases
    a minimum hash.
    """
    item_hashes = item_sets.select(
        "item_key", explode("hashes").alias("hash")
    ).distinct()
    items = (
        lookup_join(item_hashes, item_hashes.groupBy("hash").count(), "hash")
        .groupBy("item_key")
        .agg(
            sort_array(collect_list(struct("count", "hash")))["hash"].alias(
                "rarest_first"
            ),
            count_if(col("count") > MAX_ITEMS_PER_RARE_SHINGLE).alias("stock"),
        )
    )
    size = F.size("rarest_first")
    num_dropped = least("stock", _min_overlap(size, threshold) - 1).cast("int")
    hashes = sort_array(F.slice("rarest_first", 1, size - num_dropped))
    return items.select("item_key", size, num_dropped, hashes).toDF(
        "item_key", "size", "left_out", "hashes"
    )


def _index(item_sets: DataFrame, threshold: Fraction, miss_rate: float) -> DataFrame:
    """Index the item signatures. ``reach`` is the fraction f of a document's hashes to probe."""
    min_size, max_size = _partition_bounds(col("size"))
    signature_length = max_size - _min_overlap(max_size, threshold) + 1
    min_shared = greatest(_min_overlap(min_size, threshold) - col("left_out"), lit(1))
    probe_fraction = (1 - F.pow(lit(miss_rate), 1 / min_shared)).alias("reach")
    signature = explode(F.slice("hashes", 1, signature_length.cast("int"))).alias(
        "hash"
    )
    items = _drop_common_shingles(item_sets, threshold)
    return materialize_join_side(items.select("item_key", probe_fraction, signature))


def _apply_bloom_filter(df: DataFrame, index: DataFrame) -> DataFrame:
    """Keep the rows whose ``hash`` is in the index, plus a few false positives.

    A blocked Bloom filter avoids shuffling the whole corpus if the index is too large to broadcast.
    """
    # Use only the low bits, since the high bits of min-hashes have little entropy.
    block = col("hash").bitwiseAND((1 << _SCREEN_CELL_BITS) - 1)
    mask = lit(0)
    for probe in range(_SCREEN_PROBES):
        bit = (
            shiftright("hash", _SCREEN_CELL_BITS + 6 * probe).bitwiseAND(63).cast("int")
        )
        mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), bit))
    bloom_filter = index.groupBy(block.alias("cell")).agg(bit_or(mask).alias("bits"))
    might_contain = (block == col("cell")) & (mask.bitwiseAND(bitwise_not("bits")) == 0)
    return df.join(
        broadcast(bloom_filter), might_contain, "left_semi"
    )  # two longs per block


def _collisions(texts: DataFrame, index: DataFrame, width: int) -> DataFrame:
    max_probe_fraction = index.agg(F.max("reach")).first()[0] or 0.0
    _, max_size = _partition_bounds(F.size("hashes"))
    signatures = texts.select("id", "text_key", _min_hashes(width)).select(
        "id",
        "text_key",
        max_size.alias("greatest"),
        F.slice("hashes", 1, ceil(max_size * max_probe_fraction).cast("int")).alias(
            "signature"
        ),
    )
    # An inner explode would compute the signature a second time to filter out empty arrays.
    hashes = posexplode_outer("signature").alias("rank", "hash")
    ranked = signatures.select("id", "text_key", "greatest", hashes)
    collisions = _apply_bloom_filter(ranked, index).join(index, "hash")
    return collisions.filter(col("rank") < col("greatest") * col("reach"))
