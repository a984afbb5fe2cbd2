"""Find likely duplicate customers by tax id or, if it is missing, by fuzzy name matching.

Only the best match is proposed for each customer, so the output grows linearly. Names one edit
apart are found by joining on hashes of their deletion variants, names two edits apart by their
rarest trigrams, and names with a different word order by their sorted tokens.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    greatest,
    inline,
    length,
    levenshtein,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    nullif,
    overlay,
    regexp_replace,
    replace,
    reverse,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    trim,
    when,
    xxhash64,
)

from tallylake.functions.text import tax_id
from tallylake.jobs.silver.entities import CUSTOMERS
from tallylake.operators.edit_search import (
    MAX_EDIT_DISTANCE,
    MIN_NAME_LENGTH,
    best_within_two_edits,
)
from tallylake.operators.skew import lookup
from tallylake.operators.tabulate import union_batches
from tallylake.session import materialize

# Accented characters and the ASCII equivalents used for comparison.
ACCENTED_CHARS = "áàâãäçéèêëíìîïñóòôõöúùûü"
UNACCENTED_CHARS = "aaaaaceeeeiiiinooooouuuu"
# Legal forms and other name suffixes that do not distinguish entities.
COMPANY_SUFFIXES = (
    "ltda",
    "s a",
    "sa",
    "me",
    "epp",
    "eireli",
    "filial",
    "matriz",
    "em recuperacao",
)

# Both names need this many characters to allow one edit, and twice as many to allow two.
CHARS_PER_EDIT = 6

# Sentinel positions for the unedited name and for a transposition. Deletion variants use the
# one-based position of the deleted character.
_WHOLE, _SWAPPED = 0, -1


def comparable_name(name: Column | str) -> Column:
    """Reduce a name to lowercase alphanumerics without accents or suffixes; null if empty."""
    return nullif(replace(_normalize_company_name(name), lit(" ")), lit(""))


def propose_matches(
    bronze: DataFrame, letters_per_error: int = CHARS_PER_EDIT
) -> DataFrame:
    """Return one row per customer that is a likely duplicate of another, given by ``match_id``.

    ``basis`` is ``tax_id`` for customers that share a valid tax id. A customer without one is
    matched by ``name`` (exact, reordered or within a few edits), to a customer with a tax id if
    possible and otherwise to an older id. Customers with different tax ids are never matched.
    ``similarity`` scores the names from 0 to 1, and is null if either is missing.
    Both names need ``letters_per_error`` characters per edit, for up to two edits.
    """
    if MAX_EDIT_DISTANCE * letters_per_error < MIN_NAME_LENGTH:
        raise ValueError(
            f"Names with {MAX_EDIT_DISTANCE} errors must have at least {MIN_NAME_LENGTH} letters"
        )
    customers = materialize(
        CUSTOMERS.newest(bronze).select(
            "id",
            CUSTOMERS.read("nome"),
            tax_id("cpf_cnpj").alias("tax_id"),
            comparable_name(CUSTOMERS.read("nome")).alias("name"),
            sort_array(
                split(_normalize_company_name(CUSTOMERS.read("nome")), " ")
            ).alias("words"),
        ),
        "customers",
    )
    match_struct = struct(
        col("tax_id").isNull().alias("is_unknown"), "id", "nome", "tax_id", "name"
    )
    with_tax_id = customers.dropna(subset="tax_id")
    master_records = with_tax_id.groupBy("tax_id").agg(
        F.min(match_struct).alias("match")
    )
    tax_id_matches = lookup(
        with_tax_id,
        _flatten_matches(master_records, "tax_id"),
        ["tax_id"],
        spread_by=["id"],
    )

    with_name = customers.dropna(subset="name")
    without_tax_id = with_name.filter(col("tax_id").isNull())
    best_matches = _find_best_name_matches(
        with_name.withColumn("match", match_struct), letters_per_error
    )
    name_matches = lookup(
        without_tax_id,
        _flatten_matches(best_matches, "name"),
        ["name"],
        spread_by=["id"],
    )

    max_length = greatest(length("name"), length("match_name"))
    return (
        tax_id_matches.unionByName(name_matches)
        .filter(col("match_id") != col("id"))
        .select(
            "id",
            "nome",
            "tax_id",
            "match_id",
            "match_nome",
            "match_tax_id",
            when(col("tax_id").isNull(), "name").otherwise("tax_id").alias("basis"),
            (1 - levenshtein("name", "match_name") / max_length).alias("similarity"),
        )
    )


def _flatten_matches(matches: DataFrame, key: str) -> DataFrame:
    fields = ("id", "nome", "tax_id", "name")
    return matches.select(
        key, *(col("match")[name].alias(f"match_{name}") for name in fields)
    )


def _normalize_company_name(name: Column | str) -> Column:
    normalized = regexp_replace(
        translate(lower(name), ACCENTED_CHARS, UNACCENTED_CHARS), r"[^\p{L}\p{N}]+", " "
    )
    return regexp_replace(
        trim(normalized), rf"( ({'|'.join(COMPANY_SUFFIXES)})\b)++\z", ""
    )


def _find_best_name_matches(customers: DataFrame, letters_per_error: int) -> DataFrame:
    """Return the best ``match`` for each name that lacks a tax id.

    Candidates with a tax id rank first, ordered by match tier. Remaining ties go to the lowest id.
    """
    needs_match = bool_or("match.is_unknown").alias("is_asking")
    # Number names in the order of their best-ranked customer, so that only numbers are shuffled.
    names = materialize(
        customers.groupBy("name")
        .agg(F.min("match").alias("match"), needs_match)
        .orderBy("match.is_unknown", "match.id")
        .withColumn("number", monotonically_increasing_id()),
        "names",
    )

    def find_fuzzy_matches(
        max_edits: int, search: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        matches = search(names.filter(length("name") >= max_edits * letters_per_error))
        match_records = names.select(col("number").alias("best"), "match")
        return matches.join(names.select("number", "name"), "number").join(
            match_records, "best"
        )

    token_matches = customers.groupBy("words").agg(F.min("match").alias("match"))
    tiers = [
        names.filter("is_asking"),
        customers.filter("match.is_unknown")
        .select("name", "words")
        .distinct()
        .join(token_matches, "words"),
        find_fuzzy_matches(1, _match_within_one_edit),
        find_fuzzy_matches(2, best_within_two_edits),
    ]
    candidates = union_batches(
        pairs.select("name", "match", lit(tier).alias("tier"))
        for tier, pairs in enumerate(tiers)
    )
    lacks_tax_id = col("match.is_unknown")
    priority = struct(lacks_tax_id, when(~lacks_tax_id, col("tier")), "match.id")
    best_matches = candidates.groupBy("name").agg(
        min_by("match", priority).alias("match")
    )
    return materialize(best_matches, "nearest-holders")


def _match_within_one_edit(names: DataFrame) -> DataFrame:
    """Return the ``best`` match within one edit for each ``number`` flagged ``is_asking``.

    An edit is a deletion, insertion, substitution or adjacent transposition.
    """
    # Only a variant's best-ranked name can be selected, which limits the join fan-out to one row
    # per character position.
    variant_index = (
        names.select("number", inline(_edit_variants(with_swaps=False)))
        .groupBy("hash", col("position").alias("offered_position"))
        .agg(F.min("number").alias("best"))
    )
    query_variants = names.filter("is_asking").select(
        "number", inline(_edit_variants(with_swaps=True))
    )
    query_pos = col("position")
    candidate_pos = col("offered_position")
    matches = query_variants.join(variant_index, "hash").filter(
        (query_pos == _WHOLE) | (candidate_pos == _WHOLE) | (query_pos == candidate_pos)
    )
    return matches.groupBy("number").agg(F.min("best").alias("best"))


def _edit_variants(*, with_swaps: bool) -> Column:
    name = col("name")

    def build_variant(text: Column, position: Column) -> Column:
        return struct(xxhash64(text).alias("hash"), position.alias("position"))

    def build_deletion(position: Column) -> Column:
        return build_variant(overlay(name, lit(""), position, 1), position)

    def build_transposition(position: Column) -> Column:
        swapped_pair = reverse(substr(name, position, lit(2)))
        return build_variant(overlay(name, swapped_pair, position), lit(_SWAPPED))

    positions = sequence(lit(1), length(name))
    edits = [build_deletion, build_transposition] if with_swaps else [build_deletion]
    return concat(
        array(build_variant(name, lit(_WHOLE))),
        *[transform(positions, edit) for edit in edits],
    )
