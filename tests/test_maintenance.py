"""Tests that updates to stored state are idempotent and atomic."""

from datetime import date

import pytest
from pyspark.sql.functions import raise_error

from brandwise.config import ModelParams
from brandwise.model import FactorModel
from brandwise.plans import maintenance
from tests.support import assert_rows, create_df

ROWS = "split string, party_id string, brand string, txn double"


def test_extend_id_maps_is_idempotent(spark, workspace):
    output = workspace.output("maps")
    maintenance.bootstrap_output(
        output,
        party_map=create_df(spark, [(-5, "m")], "party_map"),
        brand_map=create_df(spark, [], "brand_map"),
    )
    credit_df = create_df(
        spark,
        [("train", "z", "", 0.0), ("train", "a", "", 1.0), ("valid", "v", "V", 1.0)],
        ROWS,
    )
    added_counts = [
        maintenance.extend_id_maps(credit_df, output).notes["added_to_party_map"]
        for _ in range(2)
    ]
    assert added_counts == [2, 0]
    assert_rows(output.current().read("party_map"), [(-5, "m"), (-4, "a"), (-3, "z")])
    assert_rows(output.current().read("brand_map"), [(1, "")])


def test_merge_into_matrix_is_atomic_and_idempotent(spark, workspace):
    output = workspace.output("matrix")
    maintenance.bootstrap_output(
        output, matrix=create_df(spark, [("train", 1, 1, 5.0)], "interactions")
    )
    id_maps = create_df(spark, [(1, "a")], "party_map"), create_df(
        spark, [(1, "x")], "brand_map"
    )
    rows = [
        ("train", "a", "x", 2.0),
        ("valid", "a", "x", 1.0),
        ("train", "b", "x", 1.0),
    ]
    delivery_df = create_df(spark, [*rows, ("train", "a", "x", None)], ROWS)

    failing_df = delivery_df.repartition(2).withColumn(
        "txn", raise_error("lost file").cast("double")
    )
    with pytest.raises(Exception, match="lost file"):
        maintenance.merge_into_matrix(failing_df, "monday", *id_maps, output)
    assert_rows(output.current().read("matrix"), [("train", 1, 1, 5.0)])

    for delivery_id in ("monday", "monday", "tuesday", "monday"):
        merged = maintenance.merge_into_matrix(
            delivery_df, delivery_id, *id_maps, output
        )
    assert_rows(
        merged.read("matrix"),
        [("train", 1, 1, 9.0, "updated"), ("valid", 1, 1, 2.0, "updated")],
    )
    reasons = [
        (day, reason)
        for day in ("monday", "tuesday")
        for reason in ("party_unmapped", "unusable")
    ]
    assert_rows(merged.read("quarantine").select("delivery", "reason"), reasons)


def test_refresh_is_atomic_and_idempotent(spark, workspace, monkeypatch):
    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    state = workspace.output("state")
    before = maintenance.bootstrap_output(
        state,
        party_map=create_df(spark, [(1, "a")], "party_map"),
        brand_map=create_df(spark, [(1, "x")], "brand_map"),
        matrix=create_df(spark, [("train", 1, 1, 5.0)], "interactions"),
        brands=create_df(spark, [(1, [1.0])], "brand_factors"),
        rankings=create_df(spark, [(1, 7, 0)], "saved_rankings"),
    )
    credit_df = create_df(
        spark,
        [("train", "b", "x", 3.0), ("train", "b", "y", 9.0), ("train", "b", None, 1.0)],
        ROWS,
    )
    args = (
        credit_df,
        create_df(spark, [], ROWS),
        "monday",
        create_df(spark, [("y",)], "brand string"),
        state,
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(maintenance, "rank_brands", raise_interrupt)
        maintenance.refresh_from_delivery(
            *args, params=ModelParams(rank=1, iterations=1)
        )
    assert state.current().number == before.number
    first_run, rerun = (
        maintenance.refresh_from_delivery(*args, params=ModelParams(1, 1))
        for _ in range(2)
    )
    assert first_run.number == rerun.number and rerun.notes["quarantined_rows"] == 1
    assert_rows(rerun.read("party_map"), [(1, "a"), (2, "b")])
    assert_rows(
        rerun.read("rankings").select("cust_id", "brand_id", "pos"),
        [(1, 7, 0), (2, 2, 0)],
    )


def test_upsert_rankings_is_idempotent(spark, workspace):
    output = workspace.output("rankings")
    existing_rows = [(cust_id, 10 + pos, pos) for cust_id in (1, 2) for pos in range(3)]
    maintenance.bootstrap_output(
        output, rankings=create_df(spark, existing_rows, "saved_rankings")
    )
    brands = create_df(spark, [(7, [1.0]), (8, [3.0]), (9, [2.0])], "brand_factors")
    model = FactorModel(create_df(spark, [(1, [1.0])], "customer_factors"), brands, 1)
    for _ in range(2):
        published = maintenance.upsert_rankings(model, output, length=2).read(
            "rankings"
        )
        assert_rows(
            published,
            [
                (1, 8, 0, True),
                (1, 9, 1, True),
                *[(*row, False) for row in existing_rows[3:]],
            ],
        )


def test_late_rows_rewrite_only_affected_date_partitions(spark, workspace):
    day1, day2, day3, day4 = (date(2024, 3, day) for day in (1, 2, 3, 4))
    schema = "party_id string, brand string, txn double, txn_day date"
    on_time_df = create_df(
        spark,
        [("a", "x", 1.0, day1), ("a", "y", 1.0, day1), ("a", "x", 1.0, day2)],
        schema,
    )
    late_df = create_df(
        spark,
        [("a", "x", 2.0, day1), ("b", "x", 1.0, day3), ("b", None, 1.0, day4)],
        schema,
    )
    output = workspace.output("volumes")
    before = maintenance.load_daily_volumes(on_time_df, "march", output)
    after = maintenance.load_daily_volumes(late_df, "april", output)
    expected = [
        (day1, "x", 3.0, 1, True),
        (day1, "y", 1.0, 1, True),
        (day2, "x", 1.0, 1, False),
    ]
    assert_rows(after.read("volumes"), [*expected, (day3, "x", 1.0, 1, False)])
    (unchanged_file,) = set(before.read("volumes").inputFiles()) & set(
        after.read("volumes").inputFiles()
    )
    assert str(day2) in unchanged_file
    assert (
        maintenance.load_daily_volumes(late_df, "april", output).number == after.number
    )
