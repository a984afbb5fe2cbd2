"""Find each query name's best match within edit distance 2 without comparing all pairs.

Two edits affect at most six of a name's trigrams. Under a global trigram ordering, names within
two edits therefore share one of their first seven trigrams, their *prefix*. Ordering by ascending
frequency keeps common beginnings and endings out of the prefixes, so prefix filtering usually
leaves few candidates per name.

A name without enough rare trigrams would produce many candidates. When that costs more than
enumerating its variants with up to two characters deleted, it is matched on those variants instead,
each of which joins to one candidate per pair of deletion positions. Both strategies are exact, and
the work per name is bounded regardless of the number of names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    levenshtein,
    lit,
    overlay,
    sequence,
    split,
    transform,
    when,
    xxhash64,
)

from tallylake.operators.dedupe import first_per_key
from tallylake.session import materialize

MAX_EDIT_DISTANCE = 2
GRAM_LENGTH = 3

_PREFIX_GRAMS = MAX_EDIT_DISTANCE * GRAM_LENGTH + 1
# After padding, a name of this length keeps at least one trigram intact under any two edits.
MIN_NAME_LENGTH = _PREFIX_GRAMS - (GRAM_LENGTH - 1)


def best_within_two_edits(names: DataFrame) -> DataFrame:
    """Return each query ``number`` with ``best``, the lowest number of any name within two edits.

    ``names`` is a materialized table of distinct ``name`` and ``number`` values, with ``is_asking``
    marking the queries. A name matches itself and must have at least ``MIN_NAME_LENGTH``
    characters.
    """
    name_lookup = names.select("number", "name")
    return (
        find_candidate_pairs(names)
        .join(name_lookup, "number")
        .join(name_lookup.toDF("other", "other_name"), "other")
        .filter(levenshtein("name", "other_name", MAX_EDIT_DISTANCE) >= 0)
        .groupBy("number")
        .agg(F.min("other").alias("best"))
    )


def find_candidate_pairs(names: DataFrame) -> DataFrame:
    """Pair each query ``number`` with candidates (``other``) that always include its best match."""
    prefixes = materialize(_prefix_gram_hashes(names), "prefixes")
    length = col("length")
    join_keys = ["gram", "length"]
    prefix_index = prefixes.select(*join_keys, col("number").alias("other"))
    probes = prefixes.filter("is_asking").select(
        "number",
        "gram",
        (length.cast("long") * length / 2).alias("deletions"),
        explode(sequence(length - MAX_EDIT_DISTANCE, length + MAX_EDIT_DISTANCE)).alias(
            "length"
        ),
    )
    key_counts = materialize(prefix_index.groupBy(join_keys).count(), "prefix-sizes")
    probe_costs = materialize(probes.join(key_counts, join_keys), "asked-prefixes")
    query_costs = probe_costs.groupBy("number", "deletions").agg(
        F.sum("count").alias("meetings")
    )
    high_fanout_ids = materialize(
        query_costs.filter("meetings > deletions").select("number"), "crowded-names"
    )

    pairs = probe_costs.join(high_fanout_ids, "number", "left_anti").join(
        prefix_index, join_keys
    )
    pairs = pairs.select("number", "other")
    if not high_fanout_ids.isEmpty():
        high_fanout_keys = (
            probe_costs.join(high_fanout_ids, "number").select(join_keys).distinct()
        )
        candidate_ids = (
            prefix_index.join(materialize(high_fanout_keys, "crowds"), join_keys)
            .select("other")
            .toDF("number")
        )
        queries, candidates = (
            names.join(ids, "number", "left_semi")
            for ids in (high_fanout_ids, candidate_ids)
        )
        pairs = pairs.union(_match_by_deletions(queries, candidates))
    return pairs.filter(col("other") <= col("number")).distinct()


def _prefix_gram_hashes(names: DataFrame) -> DataFrame:
    """Return the hashes of each name's rarest trigrams, padding both ends for boundary trigrams."""
    padding = lit(" " * (GRAM_LENGTH - 1))
    starts = sequence(lit(1), col("length") + (GRAM_LENGTH - 1))
    hashes = transform(
        starts, lambda start: xxhash64(F.slice("letters", start, GRAM_LENGTH))
    )
    grams = names.select(
        "number",
        "is_asking",
        F.length("name").alias("length"),
        # Explode a single-element array so the name is not split again for every trigram.
        explode(array(split(concat(padding, "name", padding), ""))).alias("letters"),
    ).select(
        "number", "is_asking", "length", explode(array_distinct(hashes)).alias("gram")
    )
    # Materialize the counts so Spark can split a join that is skewed by a very common trigram.
    with_counts = grams.join(
        materialize(grams.groupBy("gram").count(), "gram-counts"), "gram"
    )
    rarest = first_per_key(
        with_counts, ["number"], ["count", "gram"], _PREFIX_GRAMS, "rank"
    )
    return rarest.drop("count", "rank")


def _match_by_deletions(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pair each query with its best candidates within two edits by joining on deletion variants."""
    # Candidates with the same variant and positions match the same queries, so keep only the best.
    variant_index = (
        _deletion_variants(candidates)
        .groupBy("hash", col("first").alias("one"), col("second").alias("two"))
        .agg(F.min("number").alias("other"))
    )
    pos1, pos2, other_pos1, other_pos2 = map(col, ("first", "second", "one", "two"))
    deletion_count = sum(
        (pos > 0).cast("int") for pos in (pos1, pos2, other_pos1, other_pos2)
    )
    # Deleting at the same position in both names counts as one substitution, not two edits.
    shares_position = pos1.isin(other_pos1, other_pos2) | (
        (pos2 > 0) & pos2.isin(other_pos1, other_pos2)
    )
    within_two_edits = (
        (deletion_count <= 2)
        | ((deletion_count == 3) & shares_position)
        | ((pos1 == other_pos1) & (pos2 == other_pos2))
    )
    return (
        _deletion_variants(queries)
        .join(variant_index, "hash")
        .filter(within_two_edits)
        .select("number", "other")
    )


def _deletion_variants(names: DataFrame) -> DataFrame:
    """Return the ``hash`` of every variant of each name with up to two characters deleted.

    ``first`` and ``second`` are the 1-based deletion positions, in order, each relative to the
    string remaining at that step. 0 means no deletion.
    """
    pos1 = col("first")
    pos2 = col("second")
    length = F.length("name")

    def delete_char(text: Column, pos: Column) -> Column:
        return when(pos > 0, overlay(text, lit(""), pos, 1)).otherwise(text)

    later_positions = when((pos1 > 0) & (pos1 < length), sequence(pos1, length - 1))
    second_positions = array_append(
        coalesce(later_positions, array().cast("array<int>")), 0
    )
    variant_hash = xxhash64(delete_char(col("rest"), pos2)).alias("hash")
    return (
        names.withColumn("first", explode(sequence(lit(0), length)))
        .withColumns(
            {"rest": delete_char(col("name"), pos1), "places": second_positions}
        )
        .withColumn("second", explode("places"))
        .select("number", "first", "second", variant_hash)
    )
