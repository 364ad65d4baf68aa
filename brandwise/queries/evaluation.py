"""Queries that evaluate the saved model and the published rankings against validation purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from brandwise.config import CUTOFFS, EvaluationRules, MatrixFiles, Settings
from brandwise.operators import list_quality, measures, placements
from brandwise.operators.filters import is_train
from brandwise.operators.scoring import entries_to_lists
from brandwise.plans import evaluation, exchange
from brandwise.plans.end_to_end import run_recommender
from brandwise.plans.preparation import MatrixPaths
from brandwise.queries.inputs import QueryInputs
from brandwise.sources.model_store import load_model

TOP_N = 10


def recommender_end_to_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full pipeline on the raw feed files (prepare, train, rank, evaluate) and return the metrics.

    Equivalent to ``brandwise run``. Reports the same metrics as :func:`evaluate_saved_model`.

    Columns: metric, n, metric_value, customers
    """
    inputs = QueryInputs(spark, sf_dir)
    return run_recommender(
        spark,
        Settings(inputs.feed_files, inputs.allow_list_file, inputs.workspace.root.path),
    )


def evaluate_saved_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the saved model's metrics: mean normalised rank, history benchmark and all hit rates.

    Equivalent to ``brandwise evaluate``. Both rank metrics have n = 0; the new, repeat and overall hit rates
    each have one row per cut-off.

    Columns: metric, n, metric_value, customers
    """
    inputs = QueryInputs(spark, sf_dir)
    paths = MatrixPaths(
        inputs.location("interactions").path, inputs.location("brand_map").path
    )
    return evaluation.evaluate(
        inputs.saved_model.root.path, paths, inputs.allow_list_file, inputs.workspace
    )


def evaluate_mllib_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the saved model from an MLlib-format export and text exports of the matrix and brand map.

    Equivalent to ``brandwise evaluate-mllib``. Vectors whose ids exceed MLlib's 32-bit range are treated as missing.

    Columns: metric, n, metric_value, customers
    """
    inputs = QueryInputs(spark, sf_dir)
    model_path = exchange.export_mllib_model(inputs.model, inputs.output("mllib")).path(
        "model"
    )
    return exchange.evaluate_mllib_model(
        model_path,
        _export_matrix_as_text(inputs),
        inputs.allow_list_file,
        inputs.workspace,
    )


def rank_and_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the normalised rank of each customer's validation purchases under the model and the history benchmark.

    The model outperforms the benchmark when its rank is lower. The purchase history includes all of a customer's
    brands, so the benchmark rank can exceed 1.

    Columns: cust_id, n_valid, n_unscored, model_rank, benchmark_rank
    """
    inputs = QueryInputs(spark, sf_dir)
    model = load_model(inputs.saved_model)
    return evaluation.rank_and_benchmark(
        model, inputs.matrix, inputs.selected, inputs.workspace
    ).read("ranks")


def rank_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each selected-brand validation purchase in the saved model's ranking; null if unranked.

    A customer's model rank is aggregated from these positions.

    Columns: cust_id, brand_id, pos
    """
    inputs = QueryInputs(spark, sf_dir)
    return placements.locate_in_model_ranking(
        inputs.purchases, inputs.selected_model
    ).select("cust_id", "brand_id", "pos")


def benchmark_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position that the history benchmark assigns to each selected-brand validation purchase.

    Columns: cust_id, brand_id, in_history, pos
    """
    inputs = QueryInputs(spark, sf_dir)
    history_rankings = placements.rank_purchases(inputs.matrix.where(is_train()))
    purchase_positions = placements.locate_in_rankings(
        inputs.purchases, history_rankings, inputs.selected
    ).where("has_list")
    position = measures.benchmark_position("pos", inputs.selected.count())
    return purchase_positions.select(
        "cust_id",
        "brand_id",
        col("pos").isNotNull().alias("in_history"),
        position.alias("pos"),
    )


def recall_at_cutoffs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the new, repeat and overall hit rates of the published rankings at each cut-off.

    Repeat purchases are easy to predict, so the rate for brands that are new to the customer is reported separately.

    Columns: n, new_rate, repeat_rate, all_rate, new_customers, repeat_customers
    """
    inputs = QueryInputs(spark, sf_dir)
    rates = measures.hit_rates(_get_saved_hit_flags(inputs), EvaluationRules()).drop(
        "all_customers"
    )
    return evaluation.publish_report("hit_rates", rates, inputs.workspace)


def recall_from_text_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute hit rates from text exports of the published rankings and the matrix.

    Equivalent to ``brandwise recall``, which can evaluate any ranker's output without its model.

    Columns: n, new_rate, repeat_rate, all_rate, new_customers, repeat_customers
    """
    inputs = QueryInputs(spark, sf_dir)
    exported_lists = exchange.export_ranked_lists(
        entries_to_lists(inputs["saved_rankings"]), inputs.output("lists")
    )
    matrix_files = _export_matrix_as_text(inputs)
    rates = exchange.recall_from_text(
        exported_lists.path("lists"),
        matrix_files,
        inputs.allow_list_file,
        inputs.workspace,
    )
    return rates.drop("all_customers")


def popularity_baseline_recall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the hit rates of a global popularity ranking, the baseline that a personalised ranking must beat.

    Columns: n, new_rate, repeat_rate, all_rate, new_customers, repeat_customers
    """
    inputs = QueryInputs(spark, sf_dir)
    purchase_positions = placements.locate_in_global_ranking(
        inputs.purchases, placements.best_sellers(inputs.matrix, inputs.selected)
    )
    return measures.hit_rates(
        measures.hit_flags(purchase_positions), EvaluationRules()
    ).drop("all_customers")


def validation_hit_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each validation purchase's position in the customer's published ranking and whether the brand is new.

    As with all hit rates, only customers with a ranking and a training purchase of a selected brand are included.

    Columns: cust_id, brand_id, pos, is_new
    """
    return _get_saved_hit_flags(QueryInputs(spark, sf_dir))


def evaluation_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the validation purchases included in the hit rates, and those excluded by reason.

    Columns: outcome, purchases, customers
    """
    inputs = QueryInputs(spark, sf_dir)
    return list_quality.evaluation_coverage(
        _get_saved_placements(inputs), inputs.matrix, inputs.selected
    )


def hit_rates_by_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's new, repeat and overall hit rates for the top ten of their published ranking.

    Columns: cust_id, n_new, n_repeat, new_rate, repeat_rate, all_rate
    """
    hit_flags = _get_saved_hit_flags(QueryInputs(spark, sf_dir))
    return measures.hit_rates_by_customer(
        hit_flags, EvaluationRules(cutoffs=(TOP_N,))
    ).drop("n")


def recall_by_brand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the published rankings' top-ten hit rates for new and repeat buyers of each selected brand.

    Columns: brand_id, new_buyers, repeat_buyers, new_rate, repeat_rate
    """
    return list_quality.hit_rates_by_brand(
        _get_saved_hit_flags(QueryInputs(spark, sf_dir)), TOP_N
    )


def recall_by_activity_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return top-ten hit rates with customers bucketed by purchase history size.

    Band 4 contains customers with 4 to 7 training brands, band 8 those with 8 to 15, and so on.

    Columns: band, customers, new_rate, repeat_rate
    """
    inputs = QueryInputs(spark, sf_dir)
    return list_quality.hit_rates_by_activity(
        _get_saved_hit_flags(inputs), inputs.matrix, TOP_N
    )


def recall_confidence_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return 95% confidence intervals for the new and repeat hit rates of the published rankings.

    A change within the interval may be due to customer sampling noise.

    Columns: kind, n, customers, rate, low, high
    """
    return list_quality.hit_rate_intervals(
        _get_saved_hit_flags(QueryInputs(spark, sf_dir)), CUTOFFS
    )


def ranking_quality_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return precision, reciprocal rank, average precision and NDCG of the published rankings at each cut-off.

    Unlike hit rate, the last three give more weight to hits near the top of the ranking.

    Columns: n, customers, precision_at_n, reciprocal_rank, average_precision, ndcg
    """
    return list_quality.ranking_quality(
        _get_saved_placements(QueryInputs(spark, sf_dir)), CUTOFFS
    )


def history_benchmark_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the history benchmark by ascending and descending purchase count, over all or only selected brands.

    The standard evaluation uses (``asc``, ``all``). The other three variants show how sensitive the model's lift
    over the benchmark is to that choice.

    Columns: direction, brand_scope, benchmark_rank, customers
    """
    inputs = QueryInputs(spark, sf_dir)
    return measures.benchmark_variants(inputs.matrix, inputs.selected)


def compare_model_with_saved_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the recall of the saved model and the published rankings on the same customers.

    ``std_error`` is the standard error of the mean per-customer difference.

    Columns: n, customers, model_recall, saved_recall, wins, losses, std_error
    """
    inputs = QueryInputs(spark, sf_dir)
    model_positions = placements.locate_in_model_ranking(
        inputs.purchases, inputs.selected_model
    )
    return list_quality.paired_recall(
        model_positions, _get_saved_placements(inputs), CUTOFFS
    )


def ranking_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the drift between each customer's published ranking and the saved model's ranking.

    Columns: cust_id, common_brands, mean_shift, top10_overlap, same_first
    """
    inputs = QueryInputs(spark, sf_dir)
    return list_quality.ranking_drift(
        inputs.model, inputs["saved_rankings"], inputs.selected
    )


def brand_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare how often each selected brand appears in a published top ten with how often it is purchased.

    Columns: brand_id, shown, mean_pos, buyers, shown_share, buyer_share
    """
    inputs = QueryInputs(spark, sf_dir)
    return list_quality.brand_exposure(
        inputs["saved_rankings"], inputs.matrix, inputs.selected, TOP_N
    )


def catalogue_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how many selected brands the published rankings cover at each cut-off, and how evenly.

    Rankings can achieve high hit rates by recommending the same few brands to everyone, giving the rest no exposure.

    Columns: n, entries, brands, coverage, effective_brands
    """
    inputs = QueryInputs(spark, sf_dir)
    return list_quality.catalogue_coverage(
        inputs["saved_rankings"], inputs.selected, CUTOFFS
    )


def purchase_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each customer's brands by ascending purchase count: all in training, only selected ones in validation.

    Columns: split, cust_id, brands
    """
    inputs = QueryInputs(spark, sf_dir)
    brand_lists = placements.purchase_lists(
        placements.filter_purchase_list_rows(inputs.matrix, inputs.selected)
    )
    return inputs.output("purchase_lists").replace("lists", brand_lists, ["split"])


def _get_saved_placements(inputs: QueryInputs) -> DataFrame:
    return placements.locate_in_rankings(
        inputs.purchases, inputs["saved_rankings"], inputs.selected
    )


def _get_saved_hit_flags(inputs: QueryInputs) -> DataFrame:
    return measures.hit_flags(_get_saved_placements(inputs))


def _export_matrix_as_text(inputs: QueryInputs) -> MatrixFiles:
    id_maps = inputs["party_map"], inputs["brand_map"]
    return exchange.matrix_files(
        exchange.export_matrix(inputs.matrix, *id_maps, inputs.output("text"))
    )
