"""Fuzzy matching of merchant names to brands. Encoding uses exact matches, so each spelling variant loses volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    exists,
    explode,
    get,
    least,
    left,
    length,
    levenshtein,
    lit,
    min_by,
    overlay,
    posexplode,
    regexp_extract,
    regexp_replace,
    reverse,
    right,
    sequence,
    split,
    struct,
    substring,
    transform,
    trim,
    when,
    xxhash64,
)

from brandwise.config import SEPARATOR
from brandwise.functions.names import canonicalize_name, normalize_name
from brandwise.functions.numbers import total
from brandwise.functions.parsing import split_fields
from brandwise.operators.skew import lookup, lookup_totals
from brandwise.sources.scratch import materialize

# Match methods, from highest to lowest confidence.
METHODS = (
    "exact",
    "spelling",
    "line_layout",
    "outlet_number",
    "typo",
    "two_edits",
    "three_edits",
)
# Below this length, a single edit too often produces a different valid name.
_MIN_TYPO_LENGTH = 6
# Extra characters required for each additional edit.
_LENGTH_PER_EDIT = 4
_MAX_AFFIX_LENGTH = 12
# Distinct outlet numbers required to identify a chain; one or two shops may share a known name by chance.
_MIN_OUTLETS = 3
_OUTLET_NUMBER_PATTERN = r"(?i)(?:#|\bno\.?|\bstore|\boutlet|\bbranch)\s*[0-9]+\s*$"


def find_spelling_variants(df: DataFrame) -> DataFrame:
    """Return (brand, main_brand, n_rows, n_spellings) for names that differ only in case, whitespace or encoding."""
    names = materialize(
        _count_names(df).withColumn("plain", normalize_name("brand")), "names"
    )
    name_groups = names.groupBy("plain").agg(
        min_by("brand", struct(-col("n_rows"), "brand")).alias("main_brand"),
        count("*").alias("n_spellings"),
    )
    variants = lookup_totals(names, name_groups.where(col("n_spellings") > 1), "plain")
    return variants.select("brand", "main_brand", "n_rows", "n_spellings")


def get_names_to_match(
    feed_df: DataFrame, allow_list_lines: DataFrame, separator: str = SEPARATOR
) -> DataFrame:
    """Return (source, name, n_rows, is_field, rereadings) for each feed name and allow-list entry.

    An allow-list line may omit the separator, use a different one, or contain it within the brand name, which
    truncates the second field. ``rereadings`` holds alternative parses of such lines. A line without a second
    field selects no brand as written: the full line is used as its name and ``is_field`` is false.
    """
    line = col("line")
    reparsed = coalesce(
        get(split_fields(line, separator, 2), 1), get(split(line, "[;,\t]", 2), 1), line
    )
    name = coalesce(get(split_fields(line, separator), 1), line)
    allow_list_names = (
        allow_list_lines.where(trim(line) != "")
        .groupBy(lit("allow_list").alias("source"), name.alias("name"))
        .agg(
            count("*").alias("n_rows"),
            bool_or(line.contains(separator)).alias("is_field"),
            collect_set(reparsed).alias("rereadings"),
        )
    )
    feed_names = _count_names(feed_df).select(
        lit("feed").alias("source"), col("brand").alias("name"), "n_rows"
    )
    return allow_list_names.unionByName(
        feed_names.withColumn("is_field", lit(True)), allowMissingColumns=True
    )


def match_names(
    names: DataFrame, brand_map: DataFrame, typed_by_hand: bool = False
) -> DataFrame:
    """Match the output of :func:`get_names_to_match` to known brands.

    Returns (source, name, n_rows, method, ambiguous, brand_id, brand). ``method`` is the highest-confidence
    method that finds a brand, or ``unmatched``:

    ``exact``          identical to a known brand name
    ``spelling``       equal ignoring case, character width, accents, whitespace and punctuation
    ``line_layout``    as ``spelling``, after reparsing a malformed allow-list line
    ``outlet_number``  as ``spelling``, after stripping a trailing outlet number such as ``#12``, if three or more occur
    ``typo``           one insertion, deletion, substitution or adjacent transposition; all digits must match
    ``two_edits``      only if ``typed_by_hand``: Levenshtein distance 2, for names of ten or more characters
    ``three_edits``    likewise distance 3, for fourteen or more characters; a transposition counts as two edits

    If the method finds several brands, the match is flagged ``ambiguous`` and uses the lowest brand id.
    """
    names = materialize(names, "names")
    known_forms = (
        brand_map.withColumn("known_form", canonicalize_name("brand"))
        .groupBy("known_form")
        .agg(
            F.min("brand_id").alias("lowest_id"), F.max("brand_id").alias("highest_id")
        )
    )
    known_forms = materialize(known_forms, "known").where(col("known_form") != "")
    name_lookup = brand_map.select(
        col("brand").alias("name"), lit(True).alias("is_field"), "brand_id"
    )
    name_forms = materialize(
        _readings(names.join(name_lookup, ["name", "is_field"], "left_anti")),
        "readings",
    )

    exact_matches = names.join(name_lookup, ["name", "is_field"]).select(
        "source", "name", _method_priority("exact"), "brand_id", "brand_id"
    )
    columns = ("source", "name", "method", "lowest_id", "highest_id")
    canonical_matches = lookup(
        name_forms, known_forms.withColumnRenamed("known_form", "form"), "form"
    ).select(*columns)
    candidates = canonical_matches.union(exact_matches).union(
        _match_single_edit(name_forms, known_forms).select(*columns)
    )
    if typed_by_hand:
        candidates = candidates.union(
            _match_multiple_edits(name_forms, known_forms).select(*columns)
        )
    best_matches = (
        candidates.groupBy("source", "name", "method")
        .agg(
            F.min("lowest_id").alias("brand_id"),
            (F.min("lowest_id") != F.max("highest_id")).alias("ambiguous"),
        )
        .groupBy("source", "name")
        .agg(F.min(struct("method", "brand_id", "ambiguous")).alias("match"))
    )
    results = names.join(best_matches, ["source", "name"], "left").select(
        "source",
        "name",
        "n_rows",
        coalesce(get(lit(list(METHODS)), "match.method"), lit("unmatched")).alias(
            "method"
        ),
        coalesce("match.ambiguous", lit(False)).alias("ambiguous"),
        "match.brand_id",
    )
    return lookup(results, brand_map, "brand_id", "left").select(
        *results.columns, "brand"
    )


def aggregate_by_matched_brand(feed_df: DataFrame, matches: DataFrame) -> DataFrame:
    """(split, party_id, brand_id, txn, recovered_txn) of the usable feed rows whose name means exactly one brand."""
    unambiguous = matches.where(
        (col("source") == "feed") & col("brand_id").isNotNull() & ~col("ambiguous")
    )
    brand_lookup = unambiguous.select(
        col("name").alias("brand"),
        "brand_id",
        (col("method") != "exact").alias("stray"),
    )
    return (
        lookup(feed_df, materialize(brand_lookup, "meanings"), "brand")
        .groupBy("split", "party_id", "brand_id")
        .agg(
            F.sum("txn").alias("txn"),
            total(when(col("stray"), col("txn"))).alias("recovered_txn"),
        )
    )


def _count_names(df: DataFrame) -> DataFrame:
    return (
        df.where(col("brand").isNotNull())
        .groupBy("brand")
        .agg(count("*").alias("n_rows"))
    )


def _method_priority(method: str) -> Column:
    return lit(METHODS.index(method)).alias("method")


def _readings(names: DataFrame) -> DataFrame:
    """Return (source, name, method, form) with each name's candidate canonical forms."""
    original = names.where("is_field").select(
        "source", "name", _method_priority("spelling"), col("name").alias("text")
    )
    reparsed = names.select(
        "source",
        "name",
        _method_priority("line_layout"),
        explode("rereadings").alias("text"),
    )
    canonical = original.union(reparsed).select(
        "source", "name", "method", canonicalize_name("text").alias("form")
    )
    outlets = names.where(col("name").rlike(_OUTLET_NUMBER_PATTERN))
    outlets = outlets.withColumn(
        "text", regexp_replace("name", _OUTLET_NUMBER_PATTERN, "")
    )
    outlets = outlets.withColumn("form", canonicalize_name("text"))
    outlet_count = count_distinct(regexp_extract("name", r"0*([0-9]+)\s*$", 1))
    chains = (
        outlets.groupBy("form")
        .agg(outlet_count.alias("outlets"))
        .where(col("outlets") >= _MIN_OUTLETS)
    )
    chain_outlets = lookup_totals(outlets, chains, "form")
    return canonical.union(
        chain_outlets.select(
            "source", "name", _method_priority("outlet_number"), "form"
        )
    )


def _match_single_edit(name_forms: DataFrame, known_forms: DataFrame) -> DataFrame:
    """Match canonical forms that are one typo apart, using symmetric deletion.

    Such forms become equal after deleting at most one character from each. Using the deletions as join keys
    finds every such pair, and only near-identical forms share a key.
    """
    full_names = name_forms.where(col("method") != METHODS.index("outlet_number"))
    eligible = full_names.where(length("form") >= _MIN_TYPO_LENGTH)
    candidates = lookup(
        eligible.select("form")
        .distinct()
        .withColumn("key", explode(_deletion_keys(col("form")))),
        known_forms.withColumn("key", explode(_deletion_keys(col("known_form")))),
        "key",
    )
    matched_pairs = (
        candidates.drop("key")
        .distinct()
        .where(_is_one_typo_apart(col("form"), col("known_form")))
    )
    return lookup(eligible, matched_pairs, "form").withColumn(
        "method", _method_priority("typo")
    )


def _match_multiple_edits(name_forms: DataFrame, known_forms: DataFrame) -> DataFrame:
    """Match canonical forms that are two or three edits apart, blocking on prefixes and suffixes.

    With up to three edits, either the prefix or the suffix of a known form has at most one, so these can be
    joined on deletion keys as in :func:`_match_single_edit`.
    """

    def add_blocking_keys(df: DataFrame, form: Column, tolerance: int) -> DataFrame:
        min_length, max_length = (
            least((length(form) + delta) / 2, lit(_MAX_AFFIX_LENGTH))
            for delta in (-tolerance, tolerance)
        )
        with_sizes = df.withColumn(
            "size", explode(sequence(min_length.cast("int"), max_length.cast("int")))
        )
        affixes = posexplode(array(left(form, "size"), right(form, "size"))).alias(
            "side", "end"
        )
        return (
            with_sizes.select("*", affixes)
            .withColumn("key", explode(_deletion_keys(col("end"))))
            .drop("end")
        )

    form = col("form")
    known_form = col("known_form")
    max_edits = least(1 + (length(form) - _MIN_TYPO_LENGTH) / _LENGTH_PER_EDIT, lit(3))
    eligible = name_forms.where(
        (col("method") != METHODS.index("outlet_number")) & (max_edits >= 2)
    )
    input_keys = add_blocking_keys(eligible.select("form").distinct(), form, 3)
    known_keys = add_blocking_keys(known_forms, known_form, 0)
    candidates = lookup(input_keys, known_keys, ["side", "size", "key"]).withColumn(
        "edits", levenshtein(form, known_form, 3)
    )
    matched_pairs = candidates.where(
        col("edits").between(2, max_edits) & _has_same_digits(form, known_form)
    )
    matched = lookup(
        eligible, matched_pairs.drop("side", "size", "key").distinct(), "form"
    )
    return matched.withColumn("method", METHODS.index("typo") + col("edits") - 1)


def _deletion_keys(form: Column) -> Column:
    """Hash each single-character deletion of ``form``, plus ``form`` itself (a deletion past its end)."""
    positions = sequence(lit(1), length(form) + 1)
    return array_distinct(
        transform(positions, lambda pos: xxhash64(overlay(form, lit(""), pos, lit(1))))
    )


def _is_one_typo_apart(form: Column, other: Column) -> Column:
    def is_transposed_at(pos: Column) -> Column:
        return overlay(form, reverse(substring(form, pos, 2)), pos) == other

    is_single_edit = (levenshtein(form, other, 1) == 1) | exists(
        sequence(lit(1), length(form) - 1), is_transposed_at
    )
    return is_single_edit & _has_same_digits(form, other)


def _has_same_digits(form: Column, other: Column) -> Column:
    """Check that the digits match, since names like Studio 54 and Studio 55 are different businesses."""
    return regexp_replace(form, "[^0-9]", "") == regexp_replace(other, "[^0-9]", "")
