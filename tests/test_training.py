"""Test fitted factors against the ALS objective and evaluate models on held-out purchases."""

import math
import sys
from itertools import product

import numpy as np
import pytest
from pyspark.mllib.recommendation import ALS
from pyspark.sql.functions import col, transform

from brandwise.config import CUTOFFS, ModelParams
from brandwise.functions.numbers import log_rating
from brandwise.model import FactorModel
from brandwise.operators.least_squares import SideSolver
from brandwise.operators.scoring import rank_brands
from brandwise.operators.training import TrainingSet, build_training_ratings
from brandwise.plans import model_selection
from brandwise.plans.training import MODEL, refresh, train
from brandwise.queries import evaluation, maintenance, training
from brandwise.queries.common_sql import SELECTED_BRANDS, USABLE_ROWS
from brandwise.queries.inputs import QueryInputs
from brandwise.queries.maintenance_sql import EXTEND_ID_MAPS, MERGE_FEEDS_INTO_MATRIX
from brandwise.queries.preparation_sql import (
    ENCODED_FEEDS,
    FILTER_LOW_ACTIVITY_CUSTOMERS,
    FILTER_STAGES,
)
from brandwise.session import BROADCAST_ROWS, GROUP_ROWS, overridden
from brandwise.sources.model_store import load_model
from tests import brute_force
from tests.support import (
    assert_rows,
    create_df,
    collect_rows,
    sql_rows,
    collect_vectors,
    write_tables,
)

VALID_PAIRS = "SELECT cust_id, brand_id FROM interactions WHERE split = 'valid'"


def load_ratings(folder: str, condition: str = "txn >= 0") -> dict[tuple, float]:
    rows = sql_rows(
        f"SELECT cust_id, brand_id, txn FROM interactions WHERE split = 'train' AND {condition}",
        folder,
    )
    return {
        (cust_id, brand_id): brute_force.log_rating(txn)
        for cust_id, brand_id, txn in rows
    }


def load_selected_brand_ids(folder: str) -> set[int]:
    return {
        brand_id
        for (brand_id,) in sql_rows(
            f"WITH {SELECTED_BRANDS} SELECT brand_id FROM selected", folder
        )
    }


def split_factors_by_side(factors_df) -> list[dict]:
    rows = factors_df.collect()
    return [
        {row.id: np.array(row.features) for row in rows if row.side == side}
        for side in ("customer", "brand")
    ]


def assert_close(actual: dict, expected: dict, tolerance: float) -> None:
    assert actual.keys() == expected.keys()
    assert all(
        np.linalg.norm(actual[key] - vec) <= tolerance * np.linalg.norm(vec)
        for key, vec in expected.items()
    )


def assert_fitted(ratings: dict, customers: dict, brands: dict) -> None:
    assert brands.keys() == {brand_id for _, brand_id in ratings}
    assert_close(customers, brute_force.solve_least_squares(ratings, brands), 1e-3)
    assert brute_force.objective(ratings, customers, brands) < sum(
        1 + r for r in ratings.values() if r > 0
    )


def run_warm_start(
    folder: str, initial_factors: dict, iterations: int
) -> tuple[dict, dict]:
    ratings = load_ratings(folder, "txn > 0")
    brands = {
        brand_id: initial_factors.get(brand_id, np.zeros(16)) for _, brand_id in ratings
    }
    for _ in range(iterations):
        customers = brute_force.solve_least_squares(ratings, brands)
        brands = brute_force.solve_least_squares(
            brute_force.transpose_ratings(ratings), customers
        )
    return customers, brands


def test_log_rating_is_monotonic_and_finite(spark):
    counts = [0.0, 5e-324, 1e-20, 1.0, 1e300, 1.0000001e300, 1e305, sys.float_info.max]
    ratings = [
        row[0]
        for row in create_df(spark, zip(counts), "txn double")
        .select(log_rating(col("txn")))
        .collect()
    ]
    assert (
        ratings == sorted(ratings)
        and ratings[0] == 0
        and ratings[3] == pytest.approx(math.log(10001))
    )
    assert ratings[-1] == pytest.approx(math.log(counts[-1]) + math.log(10000))


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_trained_factors_minimise_objective(spark, request, tables):
    folder = request.getfixturevalue(tables)
    ratings = load_ratings(folder)
    factors_df = training.train_implicit_model(spark, folder)
    assert_fitted(ratings, *split_factors_by_side(factors_df))
    counts = {(row.side, row.id): row.n_ratings for row in factors_df.collect()}
    assert all(
        n == sum(pair[side == "brand"] == id_ for pair in ratings)
        for (side, id_), n in counts.items()
    )


def test_rankings_are_independent_of_row_limits_and_partitioning(spark, small_tables):
    def fit_and_rank(matrix):
        model = TrainingSet(build_training_ratings(matrix)).fit(ModelParams())
        return model, collect_rows(
            rank_brands(model.customers, model.brands, top=10, with_scores=False)
        )

    matrix = QueryInputs(spark, small_tables).matrix
    model, rankings = fit_and_rank(matrix)
    with overridden(
        spark,
        {
            GROUP_ROWS.key: 40,
            BROADCAST_ROWS.key: 120,
            "spark.sql.shuffle.partitions": 3,
        },
    ):
        salted_model, salted_rankings = fit_and_rank(matrix.repartition(5))
    assert (
        salted_model.customers.dtypes
        == [("cust_id", "bigint"), ("features", "array<float>")]
        and salted_rankings == rankings
    )
    assert_close(
        collect_vectors(salted_model.customers), collect_vectors(model.customers), 1e-6
    )
    assert_fitted(
        load_ratings(small_tables),
        collect_vectors(salted_model.customers),
        collect_vectors(salted_model.brands),
    )


def test_training_with_mostly_hot_keys_minimises_objective(spark, odd_tables):
    with overridden(spark, {GROUP_ROWS.key: 3}):
        model = TrainingSet(
            build_training_ratings(QueryInputs(spark, odd_tables).matrix)
        ).fit(ModelParams(rank=4, iterations=2))
    assert_fitted(
        load_ratings(odd_tables),
        collect_vectors(model.customers),
        collect_vectors(model.brands),
    )


def test_training_uses_mllib_objective_and_reaches_comparable_loss(spark, small_tables):
    ratings = load_ratings(small_tables, "txn > 0")
    ratings_rdd = spark.sparkContext.parallelize(
        [(*pair, rating) for pair, rating in ratings.items()]
    )
    mllib_model = ALS.trainImplicit(
        ratings_rdd, rank=16, iterations=10, lambda_=0.1, alpha=1.0, blocks=1, seed=17
    )
    mllib_factors = [
        {key: np.array(vector) for key, vector in factors_rdd.collect()}
        for factors_rdd in (mllib_model.userFeatures(), mllib_model.productFeatures())
    ]
    assert_fitted(ratings, *mllib_factors)
    actual_factors = split_factors_by_side(
        training.train_implicit_model(spark, small_tables)
    )
    assert brute_force.objective(
        ratings, *actual_factors
    ) < 1.01 * brute_force.objective(ratings, *mllib_factors)


def test_raw_scaling_fits_unscaled_counts_and_rejects_extreme_values(spark):
    def fit_raw_counts(max_count: float) -> tuple[dict, FactorModel]:
        ratings = {
            (n // 5, n % 7): [1.0, 3.0, max_count][n % 3] for n in range(100)
        } | {(50, 5): 1e-300}
        matrix = create_df(
            spark,
            [("train", *pair, txn) for pair, txn in ratings.items()],
            "interactions",
        )
        return ratings, TrainingSet(build_training_ratings(matrix, "raw")).fit(
            ModelParams(rank=2, iterations=2)
        )

    ratings, model = fit_raw_counts(1e12)
    assert_close(
        collect_vectors(model.customers),
        brute_force.solve_least_squares(ratings, collect_vectors(model.brands)),
        1e-3,
    )
    with pytest.raises(ValueError, match="too heavy to fit"):
        fit_raw_counts(sys.float_info.max)


def test_training_ignores_validation_rows_and_refunds(spark, workspace):
    train_rows = [
        ("train", 1, 1, 2.0),
        ("train", 1, 2, 1.0),
        ("train", 2, 2, 5.0),
        ("train", 3, 3, 0.0),
    ]
    factors_by_run = []
    for rows in (
        train_rows,
        [*train_rows, ("valid", 2, 1, 9.0), ("train", 4, 1, -1.0)],
    ):
        version = train(
            create_df(spark, rows, "interactions"), workspace, ModelParams(iterations=2)
        )
        factors_by_run.append(collect_vectors(load_model(version).customers))
    assert_close(*factors_by_run, 0)
    assert (
        not factors_by_run[0][3].any()
        and version.notes["unrated_rows"] == 1
        and version.notes["params"]["iterations"] == 2
    )


def test_warm_start_matches_dense_als(spark, small_tables):
    actual = split_factors_by_side(
        training.continue_training_from_saved_model(spark, small_tables)
    )
    expected = run_warm_start(
        small_tables,
        collect_vectors(QueryInputs(spark, small_tables)["brand_factors"]),
        3,
    )
    for side in range(2):
        assert_close(actual[side], expected[side], 1e-8)


def test_interrupted_refresh_resumes_from_last_iteration(
    spark, odd_tables, tight_limits, workspace, monkeypatch
):
    def solve_with_interrupt(solver, vectors):
        solve_calls.append(solver)
        if len(solve_calls) == 4:
            raise KeyboardInterrupt
        return original_solve(solver, vectors)

    solve_calls, original_solve = [], SideSolver.solve
    monkeypatch.setattr(SideSolver, "solve", solve_with_interrupt)
    inputs = QueryInputs(spark, odd_tables)
    refresh_args = (
        inputs.matrix,
        inputs["brand_factors"],
        workspace,
        ModelParams(iterations=2),
        "monday",
    )
    with pytest.raises(KeyboardInterrupt):
        refresh(*refresh_args)
    assert workspace.output(MODEL).latest() is None
    model = load_model(refresh(*refresh_args))
    customers, brands = run_warm_start(
        odd_tables, collect_vectors(inputs["brand_factors"]), 2
    )
    assert len(solve_calls) == 4 + 2
    assert_close(collect_vectors(model.customers), customers, 1e-8)
    assert_close(collect_vectors(model.brands), brands, 1e-8)


def test_fold_in_matches_dense_least_squares(spark, odd_tables, either_limits):
    txn_totals = sql_rows(
        f"""WITH {USABLE_ROWS}
        SELECT party_id, brand_id, sum(txn) FROM usable JOIN brand_map USING (brand) JOIN brand_factors USING (brand_id)
        WHERE split = 'train' AND party_id NOT IN (SELECT party_id FROM party_map JOIN customer_factors USING (cust_id))
        GROUP BY ALL HAVING sum(txn) > 0""",
        odd_tables,
    )
    ratings = {
        (party_id, brand_id): brute_force.log_rating(txn)
        for party_id, brand_id, txn in txn_totals
    }
    rows = training.fold_in_new_customers(spark, odd_tables).collect()
    expected = brute_force.solve_least_squares(
        ratings, collect_vectors(QueryInputs(spark, odd_tables)["brand_factors"])
    )
    assert_close({row.party_id: np.array(row.features) for row in rows}, expected, 1e-9)
    assert len(rows) > 10 and all(
        row.n_brands == sum(party == row.party_id for party, _ in ratings)
        for row in rows
    )


def collect_and_check_ranked_lists(spark, folder: str) -> tuple[dict, set[int]]:
    """Assert each training customer has a complete, sorted ranking; return rankings by customer and ranked brand IDs."""
    rankings = {
        row.cust_id: row for row in training.train_and_rank(spark, folder).collect()
    }
    matrix = sql_rows(FILTER_LOW_ACTIVITY_CUSTOMERS, folder)
    train_pairs = [
        (cust_id, brand_id)
        for split, cust_id, brand_id, txn in matrix
        if split == "train" and txn >= 0
    ]
    ranked_brands = {brand_id for _, brand_id in train_pairs} & load_selected_brand_ids(
        folder
    )
    assert rankings.keys() == {cust_id for cust_id, _ in train_pairs}
    for row in rankings.values():
        sort_keys = [
            (-score, brand_id)
            for score, brand_id in zip(row.scores, row.brands, strict=True)
        ]
        assert (
            sort_keys == sorted(sort_keys)
            and set(row.brands) == ranked_brands
            and row.n_brands == len(ranked_brands)
        )
    return rankings, ranked_brands


def test_rankings_are_complete_for_edge_case_rows_and_64_bit_ids(spark, odd_tables):
    rankings, ranked_brands = collect_and_check_ranked_lists(spark, odd_tables)
    assert max(rankings) > 2**31 and max(ranked_brands) > 2**53


def test_rankings_are_complete_and_rank_held_out_purchases_highly(spark, medium_tables):
    rankings, ranked_brands = collect_and_check_ranked_lists(spark, medium_tables)
    held_out = sql_rows(VALID_PAIRS, medium_tables)
    positions = [
        rankings[cust_id].brands.index(brand)
        for cust_id, brand in held_out
        if cust_id in rankings and brand in ranked_brands
    ]
    assert np.mean(positions) < 0.35 * len(ranked_brands)


def collect_and_check_scorecard(spark, folder: str) -> dict:
    """Run the pipeline end to end, assert model-independent invariants and return metrics keyed by (metric, n)."""
    metrics = {
        (row.metric, row.n): row
        for row in evaluation.recommender_end_to_end(spark, folder).collect()
    }
    (benchmark,) = sql_rows(
        f"""WITH {ENCODED_FEEDS}, {FILTER_STAGES},
        history AS (SELECT cust_id, brand_id, row_number() OVER (PARTITION BY cust_id ORDER BY txn, brand_id) - 1 AS pos
                    FROM customer_filtered WHERE split = 'train'),
        ranks AS (SELECT avg(coalesce(pos, k / 2) / k) AS rank
                  FROM (SELECT count(*) AS k FROM selected), customer_filtered SEMI JOIN selected USING (brand_id)
                  LEFT JOIN history USING (cust_id, brand_id) WHERE split = 'valid' GROUP BY cust_id)
        SELECT avg(rank), count(*) FROM ranks""",
        folder,
    )
    assert len(metrics) == 38 and metrics["benchmark_rank", 0][2:] == pytest.approx(
        benchmark
    )
    for metric in ("new_rate", "repeat_rate", "all_rate"):
        rates = [0, *[metrics[metric, n].metric_value for n in CUTOFFS], 1]
        assert rates == sorted(rates)
    return metrics


def test_end_to_end_run_outperforms_history_benchmark(spark, medium_tables):
    metrics = collect_and_check_scorecard(spark, medium_tables)
    assert metrics["model_rank", 0].metric_value < min(
        0.35, metrics["benchmark_rank", 0].metric_value
    )


def test_end_to_end_run_handles_malformed_lines_and_edge_case_names(spark, odd_tables):
    assert (
        collect_and_check_scorecard(spark, odd_tables)["model_rank", 0].customers > 10
    )


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_tuning_saves_model_with_lowest_validation_rank(
    spark, request, tables, workspace
):
    folder = request.getfixturevalue(tables)
    inputs = QueryInputs(spark, folder)
    selected_brands = load_selected_brand_ids(folder)
    grid = model_selection.build_parameter_grid([2, 8], [0.1], [0.1, 1])
    trials = model_selection.tune(
        inputs.matrix, inputs.selected, grid, workspace.output(MODEL)
    ).collect()
    (best_trial,) = [trial for trial in trials if trial.is_best]
    version = workspace.output(MODEL).current()
    model = load_model(version).for_brands(inputs.selected)
    expected = brute_force.mean_rank(
        collect_vectors(model.customers),
        collect_vectors(model.brands),
        sql_rows(VALID_PAIRS, folder),
        len(selected_brands),
    )
    assert [trial[:4] for trial in trials] == [
        (1, 2, 0.1, 0.1),
        (2, 2, 0.1, 1),
        (3, 8, 0.1, 0.1),
        (4, 8, 0.1, 1),
    ]
    assert best_trial.model_rank == min(trial.model_rank for trial in trials)
    assert (version.notes["params"]["rank"], version.notes["params"]["alpha"]) == (
        best_trial.n_factors,
        best_trial.alpha,
    )
    assert (best_trial.customers, best_trial.model_rank) == pytest.approx(expected)


def test_tuning_query_searches_full_grid_and_selects_accurate_model(
    spark, medium_tables
):
    trials = sorted(training.tune_model_parameters(spark, medium_tables).collect())
    selected_brands = load_selected_brand_ids(medium_tables)
    brand_coverage = len(
        selected_brands & {brand_id for _, brand_id in load_ratings(medium_tables)}
    ) / len(selected_brands)
    assert [trial[1:4] for trial in trials] == list(
        product((8, 16), (0.01, 0.1), (0.1, 1.0))
    )
    (best_trial,) = [trial for trial in trials if trial.is_best]
    assert (
        best_trial.model_rank
        == min(trial.model_rank for trial in trials)
        < 0.35 * brand_coverage
    )


def test_retraining_query_promotes_better_model(spark, medium_tables):
    saved, retrained = training.retrain_and_promote(spark, medium_tables).collect()
    assert (saved.candidate, retrained.candidate) == (
        "saved",
        "retrained",
    ) and saved.customers == retrained.customers
    assert retrained.model_rank < 0.35
    assert (
        (retrained.model_rank < saved.model_rank)
        == retrained.in_service
        != saved.in_service
    )


def test_incremental_refresh_rankings_match_dense_als_on_merged_matrix(
    spark, odd_tables, tmp_path
):
    def collect_table(name: str) -> list[tuple]:
        return collect_rows(QueryInputs(spark, odd_tables)[name])

    tables = {
        name: collect_table(name)
        for name in ("credit_txns", "debit_txns", "interactions", "allow_list")
    }
    for name, side in (("party_map", "customer"), ("brand_map", "brand")):
        tables[name] = [
            (id_, key)
            for kind, key, id_, _ in sql_rows(EXTEND_ID_MAPS, odd_tables)
            if kind == side
        ]
    for query in (MERGE_FEEDS_INTO_MATRIX, FILTER_LOW_ACTIVITY_CUSTOMERS):
        tables["interactions"] = [
            row[:4] for row in sql_rows(query, write_tables(tmp_path, **tables))
        ]
    folder = write_tables(tmp_path, **tables)
    party_map = dict(tables["party_map"])
    customers, brands = run_warm_start(
        folder,
        {key: np.array(vector) for key, vector in collect_table("brand_factors")},
        3,
    )
    expected = [
        (c, pos, party_map.get(c), b, None)
        for c, b, pos in collect_table("saved_rankings")
        if c not in customers
    ]
    ranked_brands = load_selected_brand_ids(folder) & brands.keys()
    for c, vector in customers.items():
        top_brands = sorted(
            ranked_brands, key=lambda b: (-round(vector @ brands[b], 6), b)
        )[:20]
        expected += [
            (c, pos, party_map.get(c), b, float(vector @ brands[b]))
            for pos, b in enumerate(top_brands)
        ]
    assert_rows(maintenance.refresh_from_deliveries(spark, odd_tables), expected, 1e-6)


def test_all_rating_scales_rank_held_out_purchases_highly(spark, medium_tables):
    ranks = {
        row.scaling: row.model_rank
        for row in training.compare_rating_scales(spark, medium_tables).collect()
    }
    selected_brands = load_selected_brand_ids(medium_tables)
    brand_coverage = len(
        selected_brands
        & {brand_id for _, brand_id in load_ratings(medium_tables, "txn > 0")}
    ) / len(selected_brands)
    assert ranks.keys() == {"log", "raw", "binary"} and len(set(ranks.values())) == 3
    assert max(ranks.values()) < 0.35 * brand_coverage


def test_model_is_promoted_only_after_ranking_strictly_better(
    spark, small_tables, workspace, monkeypatch
):
    def retrain() -> list:
        return model_selection.retrain_and_promote(
            inputs.matrix, inputs.selected, registry, params
        ).collect()

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    inputs = QueryInputs(spark, small_tables)
    registry = model_selection.ModelRegistry(workspace)
    params = ModelParams(rank=4, iterations=3)
    negated_factors_df = inputs.model.customers.withColumn(
        "features", transform("features", lambda x: -x)
    )
    registry.promote(
        registry.add(FactorModel(negated_factors_df, inputs.model.brands, 16))
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(model_selection.Trial, "of", raise_interrupt)
        retrain()
    assert registry.in_service().number == 1

    saved, retrained = retrain()
    ratings = load_ratings(small_tables)
    rated_customers, rated_brands = map(set, zip(*ratings))
    customers = {
        c: vector
        for c, vector in collect_vectors(negated_factors_df).items()
        if c in rated_customers
    }
    brands = {
        b: vector
        for b, vector in collect_vectors(inputs.selected_model.brands).items()
        if b in rated_brands
    }
    expected = brute_force.mean_rank(
        customers, brands, sql_rows(VALID_PAIRS, small_tables), len(brands)
    )
    assert (saved.customers, saved.model_rank) == pytest.approx(
        expected
    ) and retrained.customers == saved.customers
    assert (saved.in_service, retrained.in_service, registry.in_service().number) == (
        False,
        True,
        3,
    )

    assert [row.in_service for row in retrain()] == [
        True,
        False,
    ] and registry.in_service().number == 3
