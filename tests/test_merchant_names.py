"""Tests for fuzzy matching of merchant names to known brands. All names and misspellings are synthetic."""

import random

import pytest
from pyspark.sql.functions import expr

from brandwise.operators.merchant_names import (
    match_names,
    get_names_to_match,
    aggregate_by_matched_brand,
)
from brandwise.queries.common_sql import USABLE_ROWS
from brandwise.queries.feeds import (
    match_merchant_names,
    match_typed_names,
    matched_ratings,
)
from tests import brute_force
from tests.support import assert_rows, create_df, sql_rows

KNOWN_BRANDS = [
    "Café Olivo",
    "Bus|Rail",
    "Harbour Books",
    "Marbour Books",
    "Ｚip Taxi",
    "",
    "Noodle Bar",
    "Gym",
    "x" * 1200,
]


def matches(spark, known_brands, feed_names=(), allow_list_lines=(), **options):
    names = get_names_to_match(
        create_df(spark, zip(feed_names), "brand string"),
        create_df(spark, zip(allow_list_lines), "line string"),
    )
    result = match_names(
        names, create_df(spark, enumerate(known_brands), "brand_map"), **options
    )
    return result.select("name", "method", "brand", "ambiguous")


def single_typo_variants(name: str, alphabet: str) -> set[str]:
    splits = [(name[:i], name[i:]) for i in range(len(name) + 1)]
    variants = {
        head + letter + tail[skip:]
        for head, tail in splits
        for letter in ["", *alphabet]
        for skip in (0, 1)
    }
    return (variants | {head + tail[1::-1] + tail[2:] for head, tail in splits}) - {
        name
    }


def test_each_name_gets_highest_confidence_match(spark):
    expected_feed = [
        ("", "exact", "", False),
        ("Café Olivo", "exact", "Café Olivo", False),
        ("CAFE-OLIVO.", "spelling", "Café Olivo", False),
        ("ziptaxi", "spelling", "Ｚip Taxi", False),
        ("Noodle Bar #7", "outlet_number", "Noodle Bar", False),
        ("noodle bar store 12 ", "outlet_number", "Noodle Bar", False),
        ("Noodle Bar No. 3", "outlet_number", "Noodle Bar", False),
        ("Café Olivo #4", "unmatched", None, False),
        ("Café Olivo #04", "unmatched", None, False),
        ("Café Olivo #5", "unmatched", None, False),
        ("Nodole Bar", "typo", "Noodle Bar", False),
        ("Barbour Books", "typo", "Harbour Books", True),
        ("x" * 1199 + "y", "typo", "x" * 1200, False),
        ("Gem", "unmatched", None, False),
        ("???", "unmatched", None, False),
        ("Nodole Baz", "unmatched", None, False),
    ]
    lines = [
        "G1|Bus|Rail",
        "G1;Noodle Bar",
        "Gym",
        "G2|harbour books|renewed",
        "  ",
        "checked by hand",
    ]
    expected_allow_list = [
        ("Bus", "line_layout", "Bus|Rail", False),
        ("G1;Noodle Bar", "line_layout", "Noodle Bar", False),
        ("Gym", "line_layout", "Gym", False),
        ("harbour books", "spelling", "Harbour Books", False),
        ("checked by hand", "unmatched", None, False),
    ]
    assert_rows(
        matches(spark, KNOWN_BRANDS, [None, *[row[0] for row in expected_feed]], lines),
        expected_feed + expected_allow_list,
    )


def test_matches_all_single_typos_and_rejects_larger_edit_distances(spark):
    rng = random.Random(11)
    words = sorted(
        {"".join(rng.choices("abc", k=rng.randint(6, 8))) for _ in range(500)}
    )
    known_brands = words[::8]
    expected = []
    for name in set(words) - set(known_brands):
        candidates = sorted(single_typo_variants(name, "abc") & set(known_brands))
        expected.append(
            (name, "typo", candidates[0], len(candidates) > 1)
            if candidates
            else (name, "unmatched", None, False)
        )
    assert_rows(matches(spark, known_brands, [row[0] for row in expected]), expected)


def test_hand_typed_names_match_nearest_brand_within_length_based_edit_threshold(spark):
    rng = random.Random(12)
    known_brands = [
        "".join(rng.choices("abcde", k=length))
        for length in [*range(9, 20), 30, 60] * 3
    ]
    typed_names = set()
    for name in known_brands * 12:
        for _ in range(rng.randint(2, 4)):
            pos = rng.randrange(len(name))
            name = name[:pos] + rng.choice(["", "x", f"x{name[pos]}"]) + name[pos + 1 :]
        typed_names.add(name)
    expected = []
    for name in typed_names - set(known_brands):
        distance, brand = min(
            (brute_force.edit_distance(name, brand), brand) for brand in known_brands
        )
        within_threshold = distance <= 3 and len(name) >= 2 + 4 * distance
        method = (
            ["typo", "two_edits", "three_edits"][distance - 1]
            if within_threshold
            else "unmatched"
        )
        expected.append((name, method, brand if within_threshold else None, False))
    assert_rows(
        matches(spark, known_brands, [row[0] for row in expected], typed_by_hand=True),
        expected,
    )


def test_most_feed_typos_and_draft_allow_list_entries_are_matched(spark, medium_tables):
    match_rate_expr = (
        "sum(IF(brand_id IS NOT NULL AND NOT ambiguous, n_rows, 0)) / sum(n_rows)"
    )
    match_rates = dict(
        match_typed_names(spark, medium_tables)
        .groupBy("source")
        .agg(expr(match_rate_expr))
        .collect()
    )
    assert (
        match_rates.keys() == {"feed", "allow_list"} and min(match_rates.values()) > 0.7
    )


def test_different_number_is_not_matched_as_typo(spark):
    result = matches(
        spark, ["Studio 54"], ["Studio 55", "Studio 45", "Studoi 54"]
    ).select("name", "method")
    assert_rows(
        result,
        [("Studio 55", "unmatched"), ("Studio 45", "unmatched"), ("Studoi 54", "typo")],
    )


def test_totals_include_fuzzy_matches_unless_ambiguous(spark):
    purchases = [
        ("Noodle Bar", 2.0),
        ("NOODLE BAR", 3.0),
        ("Nodole Bar", -1.0),
        ("Gym", 1.0),
        ("Barbour Books", 5.0),
    ]
    schema = "split string, party_id string, brand string, txn double"
    txns_df = create_df(spark, [("train", "a", *row) for row in purchases], schema)
    names = get_names_to_match(txns_df, create_df(spark, [("G|Gym",)], "line string"))
    totals = aggregate_by_matched_brand(
        txns_df,
        match_names(names, create_df(spark, enumerate(KNOWN_BRANDS), "brand_map")),
    )
    expected = [
        (KNOWN_BRANDS.index("Noodle Bar"), 4.0, 2.0),
        (KNOWN_BRANDS.index("Gym"), 1.0, 0.0),
    ]
    assert_rows(totals, [("train", "a", *row) for row in expected])


def test_each_feed_name_appears_exactly_once(spark, odd_tables):
    feed_names_sql = """SELECT brand, count(*), brand IN (SELECT brand FROM brand_map)
        FROM (SELECT brand FROM credit_txns UNION ALL SELECT brand FROM debit_txns)
        WHERE brand IS NOT NULL GROUP BY 1"""
    result = match_merchant_names(spark, odd_tables).where("source = 'feed'")
    assert_rows(
        result.selectExpr("name", "n_rows", "method = 'exact'"),
        sql_rows(feed_names_sql, odd_tables),
    )


def test_matched_totals_equal_exact_match_totals_plus_recovered_txns(
    spark, medium_tables
):
    exact_match_sql = f"""WITH {USABLE_ROWS} SELECT split, party_id, brand_id, sum(txn) FROM usable JOIN brand_map USING (brand)
        GROUP BY ALL"""
    expected = {row[:3]: row[3] for row in sql_rows(exact_match_sql, medium_tables)}
    actual = {row[:3]: row for row in matched_ratings(spark, medium_tables).collect()}
    assert actual.keys() > expected.keys()
    assert all(
        row.txn == pytest.approx(expected.get(key, 0) + row.recovered_txn)
        for key, row in actual.items()
    )
