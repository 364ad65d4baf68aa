"""Training, refreshing, selecting and inspecting factor models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from brandwise.config import ModelParams
from brandwise.operators import least_squares
from brandwise.operators.encoding import union_by_side
from brandwise.operators.filters import is_valid
from brandwise.operators.scoring import score_pairs
from brandwise.operators.training import build_training_ratings
from brandwise.plans import model_selection, training
from brandwise.plans.preparation import MatrixPaths
from brandwise.queries.inputs import QueryInputs
from brandwise.queries.preparation import filtered_matrix
from brandwise.sources.model_store import load_model


def log_scaled_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute ratings from the training rows as ln(1 + 10000 * txn).

    Log scaling keeps frequent purchases from dominating infrequent ones. Rows with negative counts are quarantined.

    Columns: cust_id, brand_id, rating
    """
    inputs = QueryInputs(spark, sf_dir)
    training.quarantine_negative_counts(inputs.matrix, inputs.output("unrated"))
    return build_training_ratings(inputs.matrix)


def train_implicit_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a new model on the stored matrix, save it and return its factor vectors with their rating counts.

    Uses implicit-feedback ALS: a purchase indicates preference, and purchase frequency determines confidence.

    Columns: side, id, n_ratings, features
    """
    inputs = QueryInputs(spark, sf_dir)
    model_version, rating_counts = training.train_and_count(
        inputs.matrix, inputs.workspace
    )
    model = load_model(model_version)
    return rating_counts.join(
        union_by_side(model.customers, model.brands), ["side", "id"]
    )


def train_and_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a model on the filtered matrix, then score and rank the selected brands for each customer.

    Equivalent to ``brandwise train``. Rankings are computed from the saved model, so the two are always consistent.

    Columns: cust_id, n_brands, brands, scores
    """
    inputs = QueryInputs(spark, sf_dir)
    paths = MatrixPaths(
        filtered_matrix(inputs).path("matrix"), inputs.location("brand_map").path
    )
    ranked_lists = training.train_and_rank(
        paths, inputs.allow_list_file, inputs.workspace
    )
    return ranked_lists.select(
        "cust_id", size("brands").alias("n_brands"), "brands", "scores"
    )


def save_load_and_score_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the stored factors as a model, reload it and score every validation pair.

    The score is null if the customer or brand is not in the model.

    Columns: cust_id, brand_id, score
    """
    inputs = QueryInputs(spark, sf_dir)
    return score_pairs(
        inputs.matrix.where(is_valid()).select("cust_id", "brand_id"),
        load_model(inputs.saved_model),
    )


def continue_training_from_saved_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the factor vectors after three more ALS iterations, warm-started from the stored brand factors.

    This is cheaper than training from scratch and keeps old and new vectors in the same latent space.

    Columns: side, id, features
    """
    inputs = QueryInputs(spark, sf_dir)
    params = ModelParams(iterations=3)
    model = load_model(
        training.refresh(
            inputs.matrix, inputs["brand_factors"], inputs.workspace, params, "stored"
        )
    )
    return union_by_side(model.customers, model.brands)


def fold_in_new_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute factor vectors for parties missing from the stored model, using their purchases in the feeds.

    Brand factors stay fixed, so new customers can get personalized offers before the next training run.

    Columns: party_id, n_brands, features
    """
    inputs = QueryInputs(spark, sf_dir)
    params = ModelParams(rank=inputs.model.rank)
    return least_squares.fold_in(
        inputs.usable_rows,
        inputs["party_map"],
        inputs["brand_map"],
        inputs.model,
        params,
    )


def saved_model_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the stored model's loss per customer over all brands, to identify customers it fits poorly.

    Columns: cust_id, bought, bought_loss, loss
    """
    inputs = QueryInputs(spark, sf_dir)
    return least_squares.loss_by_customer(inputs.matrix, inputs.model)


def tune_model_parameters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grid-search eight combinations of rank, lambda and alpha and return the validation rank of each.

    The model with the lowest validation rank is saved with its hyperparameters.

    Columns: trial, n_factors, reg_lambda, alpha, customers, model_rank, is_best
    """
    inputs = QueryInputs(spark, sf_dir)
    grid = model_selection.build_parameter_grid(
        ranks=(8, 16), lambdas=(0.01, 0.1), alphas=(0.1, 1.0)
    )
    return model_selection.tune(
        inputs.matrix, inputs.selected, grid, inputs.output(training.MODEL)
    )


def compare_rating_scales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the validation rank of models trained on log-scaled counts, raw counts and binary purchase indicators.

    This checks whether log scaling is the right choice for the current data.

    Columns: scaling, customers, model_rank
    """
    inputs = QueryInputs(spark, sf_dir)
    return model_selection.compare_rating_scales(inputs.matrix, inputs.selected)


def retrain_and_promote(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the stored model and a retrained one under the same conditions and report which is in production.

    The comparison prevents scheduled retraining from promoting a worse model.

    Columns: candidate, customers, model_rank, in_service
    """
    inputs = QueryInputs(spark, sf_dir)
    registry = model_selection.ModelRegistry(inputs.workspace)
    registry.promote(registry.add(inputs.model))
    return model_selection.retrain_and_promote(inputs.matrix, inputs.selected, registry)
