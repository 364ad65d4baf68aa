"""Tests for how shuffle volume, partition size and state scale with input size. All data is synthetic."""

import random
from datetime import date, datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, size

from brandwise.config import ModelParams
from brandwise.model import FactorModel
from brandwise.operators import graph, link_sums, neighbours, overlaps
from brandwise.operators.link_sums import EdgeTiles, SourceVectors
from brandwise.operators.training import build_training_ratings, fit_warm_start
from brandwise.plans import maintenance, model_selection, training
from brandwise.queries import streams
from brandwise.queries.index import discover_queries
from brandwise.session import BROADCAST_ROWS, GROUP_ROWS, overridden
from brandwise.sources.model_store import load_model
from brandwise.sources.tables import Tables
from brandwise.streaming import learning
from tests import brute_force
from tests.support import (
    arrow_table,
    assert_rows,
    create_df,
    collect_vectors,
    write_tables,
)

LINKS = [
    (cust_id, brand_id)
    for cust_id in range(60)
    for brand_id in random.Random(cust_id).sample(range(9), 3)
]
PARAMS = ModelParams(rank=2, iterations=2)


@pytest.fixture
def matrix(spark):
    rows = [("train", *edge, 1.0) for edge in LINKS] + [
        ("valid", cust_id, 0, 1.0) for cust_id in range(60)
    ]
    return create_df(spark, rows, "interactions")


@pytest.fixture
def selected(spark):
    return create_df(spark, [(0,), (1,)], "brand_id bigint")


@pytest.fixture
def brands(spark):
    return create_df(spark, [(n, [1.0, n / 8]) for n in range(9)], "brand_factors")


@pytest.fixture
def routed(spark, monkeypatch):
    """Record the sizes of vector tables materialized for a shuffle to tiles, when only brands can be broadcast."""

    def spy_init(vectors, *args):
        original_init(vectors, *args)
        if vectors.stored:
            sizes.append(vectors.stored.count)

    sizes, original_init = [], SourceVectors.__init__
    monkeypatch.setattr(SourceVectors, "__init__", spy_init)
    with overridden(spark, {BROADCAST_ROWS.key: 20}):
        yield sizes


def test_random_walk_does_not_shuffle_customer_probability_mass(
    matrix, selected, routed
):
    assert_rows(
        graph.random_walk_partners(matrix, selected, steps=2),
        brute_force.random_walk(LINKS, [0, 1], steps=2),
    )
    assert routed == []


def test_tuning_does_not_shuffle_customer_vectors(matrix, selected, workspace, routed):
    (trial,) = model_selection.tune(
        matrix, selected, [PARAMS], workspace.output("model")
    ).collect()
    assert (trial.customers, routed) == (60, [])


def test_rating_scale_comparison_does_not_shuffle_customer_vectors(
    matrix, selected, routed
):
    trials = model_selection.compare_rating_scales(matrix, selected, PARAMS).collect()
    assert ([trial.customers for trial in trials], routed) == ([60] * 3, [])


def test_retraining_does_not_shuffle_customer_vectors(
    spark, matrix, selected, brands, workspace, routed
):
    customers = create_df(
        spark, [(n, [0.0, 1.0]) for n in range(60)], "customer_factors"
    )
    registry = model_selection.ModelRegistry(workspace)
    registry.promote(registry.add(FactorModel(customers, brands, 2)))
    trials = model_selection.retrain_and_promote(
        matrix, selected, registry, PARAMS
    ).collect()
    assert ([trial.customers for trial in trials], routed) == ([60] * 2, [])


def test_extra_als_iteration_is_exact_and_does_not_shuffle_customer_vectors(
    matrix, workspace, routed
):
    first, second = (
        load_model(training.train(matrix, workspace, ModelParams(rank=2, iterations=n)))
        for n in (1, 2)
    )
    ratings = {
        (brand_id, cust_id): brute_force.log_rating(1.0) for cust_id, brand_id in LINKS
    }
    expected = brute_force.solve_least_squares(
        ratings, collect_vectors(first.customers)
    )
    assert_rows(
        second.brands,
        [(brand_id, vector.tolist()) for brand_id, vector in expected.items()],
        1e-4,
    )
    assert routed == []


def test_train_and_rank_does_not_shuffle_customer_vectors(spark, tmp_path, routed):
    data_dir = write_tables(
        tmp_path,
        interactions=[("train", *edge, 1.0) for edge in LINKS],
        brand_map=[(n, f"Shop {n}") for n in range(9)],
        allow_list=[(n, f"G|Shop {n}") for n in range(2)],
    )
    rankings = discover_queries()["train_and_rank"](spark, data_dir)
    assert_rows(
        rankings.select("cust_id", "n_brands"), [(cust_id, 2) for cust_id in range(60)]
    )
    assert routed == []


def test_end_to_end_run_does_not_shuffle_customer_vectors(spark, tmp_path, routed):
    lines = [
        (split, f"p{cust_id}|5411|Shop {brand}|1")
        for split in ("train", "valid")
        for cust_id, brand in LINKS
    ]
    data_dir = write_tables(
        tmp_path,
        feed_lines=[
            (n, "credit", split, f"{split}.txt", line)
            for n, (split, line) in enumerate(lines)
        ],
        allow_list=[(n, f"G|Shop {n}") for n in range(9)],
    )
    (rank_metric,) = (
        discover_queries()["recommender_end_to_end"](spark, data_dir)
        .where("metric = 'model_rank'")
        .collect()
    )
    assert (rank_metric.customers, routed) == (60, [])


def assert_matches_two_dense_iterations(model: FactorModel, brands) -> None:
    ratings = dict.fromkeys(LINKS, brute_force.log_rating(1.0))
    brands = collect_vectors(brands)
    for _ in range(2):
        customers = brute_force.solve_least_squares(ratings, brands)
        brands = brute_force.solve_least_squares(
            brute_force.transpose_ratings(ratings), customers
        )
    for actual, expected in ((model.customers, customers), (model.brands, brands)):
        assert_rows(
            actual, [(key, vector.tolist()) for key, vector in expected.items()]
        )


def test_refresh_does_not_shuffle_customer_vectors(matrix, brands, workspace, routed):
    assert_matches_two_dense_iterations(
        load_model(training.refresh(matrix, brands, workspace, PARAMS, "monday")),
        brands,
    )
    assert routed == []


def test_warm_start_does_not_shuffle_customer_vectors(matrix, brands, routed):
    assert_matches_two_dense_iterations(
        fit_warm_start(build_training_ratings(matrix), brands, PARAMS), brands
    )
    assert routed == []


def test_als_iteration_shuffles_ratings_instead_of_normal_equations_for_rare_brands(
    spark, monkeypatch
):
    def spy_received(tiles, partials, aggregation):
        value_counts.append(
            partials.where("source >= 9").agg(F.sum(size("sums"))).first()[0]
        )
        return original_received(tiles, partials, aggregation)

    value_counts = []
    original_received = EdgeTiles._received
    monkeypatch.setattr(EdgeTiles, "_received", spy_received)
    ratings = {
        edge: 1.0 + sum(edge) % 3
        for edge in LINKS + [(cust_id, 9 + cust_id // 2) for cust_id in range(60)]
    }
    ratings_df = create_df(
        spark,
        [(*edge, r) for edge, r in ratings.items()],
        "cust_id bigint, brand_id bigint, rating double",
    )
    initial_factors = create_df(
        spark,
        enumerate(np.random.default_rng(5).normal(size=(39, 8)).tolist()),
        "brand_factors",
    )
    model = fit_warm_start(
        ratings_df, initial_factors, ModelParams(rank=8, iterations=1)
    )
    customers = brute_force.solve_least_squares(
        ratings, collect_vectors(initial_factors)
    )
    expected = brute_force.solve_least_squares(
        brute_force.transpose_ratings(ratings), customers
    )
    assert_rows(
        model.brands,
        [(brand_id, vector.tolist()) for brand_id, vector in expected.items()],
    )
    assert value_counts == [60 * 8]


def test_brand_rare_per_tile_but_frequent_per_task_is_pre_aggregated():
    def repeat_weighted_sums(weights, vectors):
        return np.tile(link_sums.weighted_sums(weights, vectors), 6)

    vector = np.ones((1, 1))
    tiles = [
        (pa.table({"source": [[0, n]], "weight": [[1.0, 2.0]]}), vector, vector)
        for n in range(1, 8)
    ]
    schema = arrow_table(
        [], "bucket int, source bigint, sums array<double>, weight double"
    ).schema
    batches = link_sums._sums_by_source(
        tiles,
        link_sums.ReverseAggregation(repeat_weighted_sums, link_sums.as_vectors, ""),
        1,
        schema,
    )
    assert_rows(
        pa.Table.from_batches(batches),
        [(0, 0, [7.0] * 6, None), *[(0, n, [1.0], 2.0) for n in range(1, 8)]],
    )


def test_ivf_cell_count_stays_constant_as_customer_count_grows(spark, monkeypatch):
    def record_and_abort(_, vectors, rank, cell_size):
        cell_counts.append(vectors.count() / cell_size)
        raise InterruptedError

    cell_counts = []
    features = array(lit(1.0), col("id") / 1000).cast("array<float>").alias("features")
    monkeypatch.setattr(neighbours._IvfIndex, "__init__", record_and_abort)
    for n_customers in (30_000, 60_000):
        with pytest.raises(InterruptedError):
            neighbours.find_lookalike_customers(
                spark.range(n_customers).select(col("id").alias("cust_id"), features)
            )
    assert cell_counts[1] == pytest.approx(cell_counts[0], rel=0.01)


def test_ivf_cell_spanning_multiple_tiles_is_fully_searched(spark, tight_limits):
    vectors = (
        np.random.default_rng(3).normal(size=(300, 4)).astype(np.float32).astype(float)
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest = np.argsort(-unit_vectors @ unit_vectors.T)[:, 1:4].tolist()
    result = neighbours.find_lookalike_customers(
        create_df(spark, enumerate(vectors.tolist()), "customer_factors"), 3, 1.0, 10**6
    )
    assert_rows(
        result.drop("cosine"),
        [
            (n, *entry)
            for n, neighbour_ids in enumerate(nearest)
            for entry in enumerate(neighbour_ids)
        ],
    )


def test_online_updates_store_normal_equations_only_for_keys_with_many_ratings(
    spark, brands, workspace, either_limits
):
    customers = create_df(
        spark, [(n, [n / 64, 1.0]) for n in range(60)], "customer_factors"
    )
    id_maps = [
        create_df(spark, [(n, str(n)) for n in range(60)], name)
        for name in ("party_map", "brand_map")
    ]
    refunded = LINKS[:4]
    output = workspace.output("live")
    rows = [
        (str(c), str(b), txn)
        for edges, txn in ((LINKS, 1.0), (refunded, -1.0))
        for c, b in edges
    ]
    batches = [
        create_df(spark, chunk, "party_id string, brand string, txn double")
        for chunk in (rows[:100], rows[100:])
    ]
    job = learning.update_factors_online(
        batches[0], *id_maps, FactorModel(customers, brands, 2), PARAMS, memory=4.0
    )
    with overridden(spark, {GROUP_ROWS.key: 8}):
        for batch_id, batch in enumerate(batches):
            job.publish_batch(batch, batch_id, output)

    base_factors = (collect_vectors(customers), collect_vectors(brands))
    rating = brute_force.log_rating(1.0)
    for side, table in enumerate(
        (learning.ONLINE_CUSTOMER_FACTORS, learning.ONLINE_BRAND_FACTORS)
    ):
        prior_gram = 4 * sum(np.outer(v, v) for v in base_factors[1 - side].values())
        expected = []
        for key, prior_vector in base_factors[side].items():
            fixed_factors = np.reshape(
                [
                    base_factors[1 - side][edge[1 - side]]
                    for edge in LINKS[4:]
                    if edge[side] == key
                ],
                (-1, 2),
            )
            lhs = (
                prior_gram
                + rating * fixed_factors.T @ fixed_factors
                + 0.1 * max(1, len(fixed_factors)) * np.eye(2)
            )
            vector = np.linalg.solve(
                lhs,
                prior_gram @ prior_vector + (1 + rating) * fixed_factors.sum(axis=0),
            )
            expected.append(
                (key, 7 if side else 0, len(fixed_factors), vector.tolist())
            )
        updated_factors = table.read(output.current())
        assert_rows(
            updated_factors.select(*table.keys, size("sums"), "n_ratings", "features"),
            expected,
            1e-5,
        )


def test_merge_task_count_scales_with_delivery_size(spark, tmp_path, workspace):
    data_dir = write_tables(
        tmp_path,
        debit_txns=[
            (str(n), "x", 1.0, "train", date(2024, 3, 1), datetime(2024, 3, 2))
            for n in range(8000)
        ],
        party_map=[(n, str(n)) for n in range(8000)],
        brand_map=[(1, "x")],
    )
    tables = Tables(spark, data_dir)
    output = workspace.output("matrix")
    maintenance.bootstrap_output(output, matrix=tables["interactions"])
    with overridden(spark, {"spark.brandwise.taskBytes": 3000}):
        maintenance.merge_into_matrix(
            tables["debit_txns"],
            "monday",
            tables["party_map"],
            tables["brand_map"],
            output,
        )
    merged = output.current().read("matrix")
    assert_rows(merged, [("train", n, 1, 1.0, "inserted") for n in range(8000)])
    assert len(merged.inputFiles()) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_replay_state_partition_count_scales_with_archive_size(spark, tmp_path):
    rows = [(str(n), "5411", "x", 1.0, "train", date(2024, 3, 1)) for n in range(500)]
    data_dir = write_tables(
        tmp_path,
        credit_txns=[(*row, datetime(2024, 3, day)) for row in rows for day in (2, 30)],
    )
    size_bytes = Tables(spark, data_dir).location("credit_txns").size_in_bytes()
    with overridden(
        spark,
        {
            "spark.brandwise.taskBytes": size_bytes // 5,
            "spark.sql.shuffle.partitions": 2,
        },
    ):
        deduplicated_df = streams.stream_drop_resent_rows(spark, data_dir)
    assert_rows(deduplicated_df, rows)
    assert (
        max(
            row["count"]
            for row in deduplicated_df.groupBy("_metadata.file_path").count().collect()
        )
        < 150
    )


def test_product_count_per_brand_tile_is_bounded(spark):
    edges = spark.range(3000).select(
        col("id").alias("cust_id"), (col("id") % 100).alias("brand_id")
    )
    baskets = edges.select("cust_id", array("brand_id").alias("partners"))
    with overridden(spark, {GROUP_ROWS.key: 10}):
        tiles, has_hot_keys = overlaps._assign_tiles(edges, baskets)
    product_counts = [
        total for _, total in tiles.groupBy("tile").sum("buyers").collect()
    ]
    assert (
        not has_hot_keys and sum(product_counts) == 3000 and max(product_counts) <= 40
    )
