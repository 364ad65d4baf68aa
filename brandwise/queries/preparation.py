"""Queries that load the feeds and build the filtered purchase matrix."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from brandwise.config import CREDIT, DEBIT, PreparationRules
from brandwise.operators import audits, filters
from brandwise.operators.encoding import attach_names, union_id_maps
from brandwise.operators.skew import broadcast_if_small
from brandwise.plans import loading, maintenance, preparation
from brandwise.queries.inputs import QueryInputs
from brandwise.sources.outputs import Version

RULES = PreparationRules()


def read_credit_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the four-field credit feed from text files into a typed table.

    Names are preserved verbatim because they are join keys. Lines without a parseable count are dropped and counted.

    Columns: split, party_id, brand, txn
    """
    return _load_feed_rows(QueryInputs(spark, sf_dir), CREDIT)


def read_debit_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the three-field debit feed from text files, skipping header lines.

    Debit files are often concatenated, so headers are detected by their first field rather than their position.

    Columns: split, party_id, brand, txn
    """
    return _load_feed_rows(QueryInputs(spark, sf_dir), DEBIT)


def quarantine_feed_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine every line of the raw extract that cannot be loaded, with its rejection reason.

    The reason (``blank``, ``header``, ``too_few_fields`` or ``bad_txn``) can be reported to the feed's supplier.

    Columns: line_id, file_name, reason, line
    """
    inputs = QueryInputs(spark, sf_dir)
    quarantine = loading.quarantine_lines(
        inputs["feed_lines"], inputs.output("quarantine")
    )
    return quarantine.read("refused").select("line_id", "file_name", "reason", "line")


def merged_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum transactions per split, party and brand across both typed feeds.

    Totals are net of refunds, so they may be zero or negative. The id maps are not used.

    Columns: split, party_id, brand, txn
    """
    inputs = QueryInputs(spark, sf_dir)
    return loading.merge_ratings(inputs.feed_rows, inputs.output("ratings")).read(
        "totals"
    )


def build_id_maps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign consecutive ids to the customers and brands in the credit training rows.

    Ids start at 1 and follow name order, so the maps are deterministic across reruns and clusters.

    Columns: kind, name, id
    """
    inputs = QueryInputs(spark, sf_dir)
    id_maps = preparation.build_id_maps(inputs["credit_txns"], inputs.output("id_maps"))
    return union_id_maps(id_maps.read("party_map"), id_maps.read("brand_map"))


def encode_feeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge and encode both raw feeds into the training and validation matrices, with both names and ids.

    The id maps are built from the credit training lines; pairs with an unmapped party or brand are dropped.

    Columns: split, party_id, brand, cust_id, brand_id, txn
    """
    inputs = QueryInputs(spark, sf_dir)
    encoded = preparation.encode(inputs.feed_files, inputs.output(preparation.ENCODED))
    return _with_names(encoded.read("matrix"), encoded)


def resolve_allow_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve allow-listed names to brand ids and report their training volume and whether they can be ranked.

    The list is entered manually and matched exactly, so a typo would otherwise silently drop a brand.

    Columns: brand, n_lines, brand_id, has_vector, train_customers, train_txn
    """
    inputs = QueryInputs(spark, sf_dir)
    return audits.resolve_allow_list(
        inputs.names_from_file,
        inputs["brand_map"],
        inputs["brand_factors"],
        inputs.matrix,
    )


def brand_totals_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each brand's training volume and whether it exceeds the threshold or is allow-listed.

    Columns: brand_id, brand, txn, over_threshold, allow_listed, kept
    """
    inputs = QueryInputs(spark, sf_dir)
    report = preparation.report_brand_totals(
        inputs.matrix,
        inputs["brand_map"],
        inputs.selected,
        RULES.brand_threshold,
        inputs.output("brand_totals"),
    )
    return report.read("brand_totals")


def kept_brands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ids that pass the brand filter, including allow-listed brands with no training purchases.

    Columns: brand_id
    """
    return _get_kept_brands(QueryInputs(spark, sf_dir))


def filter_low_volume_brands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop brands with few training transactions from the matrix, unless they are allow-listed.

    The model cannot learn a reliable vector for a low-volume brand, but a promoted brand still needs one.

    Columns: split, cust_id, brand_id, txn
    """
    inputs = QueryInputs(spark, sf_dir)
    selected_brands = filters.select_brands(inputs["brand_map"], inputs.names_from_file)
    output = inputs.output(preparation.BRAND_FILTERED)
    return preparation.filter_brands(
        inputs.matrix, selected_brands, RULES.brand_threshold, output
    ).read("matrix")


def customer_brand_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the retained brands each customer bought in training and flag customers who pass the filter.

    Columns: cust_id, n_brands, kept
    """
    inputs = QueryInputs(spark, sf_dir)
    output = inputs.output("customer_counts")
    report = preparation.report_customer_counts(
        _apply_brand_filter(inputs), RULES.customer_threshold, output
    )
    return report.read("customer_counts")


def filter_low_activity_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop customers who bought too few brands in training from the brand-filtered matrix.

    A customer with a single brand provides no co-occurrence signal. Each filter runs once, brands first.

    Columns: split, cust_id, brand_id, txn
    """
    return filtered_matrix(QueryInputs(spark, sf_dir)).read("matrix")


def prepare_matrix_from_feeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prepare the input matrix for training from the raw feed files, with both names and ids.

    Equivalent to ``brandwise prepare``: encoding, the brand filter and the customer filter, each stored as a stage.

    Columns: split, party_id, brand, cust_id, brand_id, txn
    """
    inputs = QueryInputs(spark, sf_dir)
    stages = preparation.prepare(
        inputs.feed_files, inputs.allow_list_file, inputs.workspace, RULES
    )
    return _with_names(
        stages[preparation.CUSTOMER_FILTERED].read("matrix"),
        stages[preparation.ENCODED],
    )


def refilter_stored_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter the stored matrix with the default thresholds, then with thresholds of 3 transactions and 5 brands.

    Equivalent to ``brandwise refilter``. Each run starts from the unfiltered matrix, so a row dropped by the first
    can be ``restored`` by the second.

    Columns: split, cust_id, brand_id, txn, restored
    """
    inputs = QueryInputs(spark, sf_dir)
    maintenance.bootstrap_output(
        inputs.output(preparation.ENCODED),
        matrix=inputs.matrix,
        brand_map=inputs["brand_map"],
    )
    first_run, second_run = (
        preparation.refilter(inputs.workspace, inputs.allow_list_file, *thresholds)[
            preparation.CUSTOMER_FILTERED
        ]
        for thresholds in ((RULES.brand_threshold, RULES.customer_threshold), (3, 5))
    )
    first_run_keys = (
        first_run.read("matrix").drop("txn").withColumn("restored", lit(False))
    )
    joined = second_run.read("matrix").join(
        first_run_keys.hint("merge"), ["split", "cust_id", "brand_id"], "left"
    )
    return joined.fillna(True, ["restored"])


def stage_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report rows, customers, brands and volume per split of the stored matrix, before and after each filter.

    Columns: stage, split, n_rows, customers, brands, txn
    """
    inputs = QueryInputs(spark, sf_dir)
    brand_filtered = _apply_brand_filter(inputs)
    customer_filtered = filters.filter_active_customers(
        brand_filtered, RULES.customer_threshold
    )
    stage_stats = [
        filters.describe_matrix(matrix).select(lit(stage).alias("stage"), "*")
        for stage, matrix in zip(
            preparation.STAGES, (inputs.matrix, brand_filtered, customer_filtered)
        )
    ]
    return reduce(DataFrame.unionByName, stage_stats)


def threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the size and density of the filtered matrix over a grid of brand and customer thresholds.

    Shows the effect of each threshold pair on customer and brand counts without preparing 25 matrices.

    Columns: brand_threshold, customer_threshold, customers, brands, train_rows, valid_rows, density
    """
    inputs = QueryInputs(spark, sf_dir)
    return filters.threshold_sweep(
        inputs.matrix, inputs.selected, (0, 7, 50, 500, 5000), (0, 1, 3, 7, 14)
    )


def filter_to_stable_core(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter until every brand is allow-listed or has over 50 transactions and every customer has over 14 brands.

    A single pass can leave a brand below its threshold once its low-activity customers are removed.

    Columns: split, cust_id, brand_id, txn
    """
    inputs = QueryInputs(spark, sf_dir)
    rules = PreparationRules(brand_threshold=50, customer_threshold=14)
    return preparation.filter_to_core(
        inputs.matrix, inputs.selected, rules, inputs.output("core")
    ).read("matrix")


def filtered_matrix(inputs: QueryInputs) -> Version:
    """Publish the stored matrix after one pass of both filters."""
    output = inputs.output(preparation.CUSTOMER_FILTERED)
    return preparation.filter_customers(
        _apply_brand_filter(inputs), RULES.customer_threshold, output
    )


def _load_feed_rows(inputs: QueryInputs, feed: str) -> DataFrame:
    return loading.load_feed(
        inputs.unpack_feeds([feed]), feed, inputs.output(feed)
    ).read("rows")


def _get_kept_brands(inputs: QueryInputs) -> DataFrame:
    totals = filters.brand_totals(inputs.matrix, inputs.selected, RULES.brand_threshold)
    return filters.kept_brands(totals, inputs.selected)


def _apply_brand_filter(inputs: QueryInputs) -> DataFrame:
    return filters.filter_by_brands(
        inputs.matrix, broadcast_if_small(_get_kept_brands(inputs))
    )


def _with_names(matrix: DataFrame, encoded: Version) -> DataFrame:
    decoded_matrix = attach_names(
        matrix, encoded.read("party_map"), encoded.read("brand_map")
    )
    return decoded_matrix.select(
        "split", "party_id", "brand", "cust_id", "brand_id", "txn"
    )
