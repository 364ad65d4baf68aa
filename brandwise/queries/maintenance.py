"""Validation, export, import and updates of stored state. Updates go to copies; the stored tables are read-only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, isnull, lit

from brandwise.operators.audits import find_integrity_violations
from brandwise.operators.encoding import CUSTOMER, ID_MAPS, union_by_side, union_id_maps
from brandwise.operators.scoring import entries_to_lists
from brandwise.operators.skew import lookup
from brandwise.plans import exchange, maintenance, preparation
from brandwise.queries.inputs import QueryInputs


def check_stored_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find ids with integrity violations across the stored matrix, id maps and model.

    These tables are written by different runs, and joining them would silently drop such ids.

    Columns: problem, id, n_rows
    """
    inputs = QueryInputs(spark, sf_dir)
    return find_integrity_violations(
        inputs.matrix,
        inputs["party_map"],
        inputs["brand_map"],
        inputs["customer_factors"],
        inputs["brand_factors"],
    )


def matrix_text_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the matrix and both id maps as delimited text, then read them back and decode the ids.

    The text format is for tools that cannot read Parquet. A name containing the delimiter is read back as null.

    Columns: split, cust_id, brand_id, txn, party_id, brand
    """
    inputs = QueryInputs(spark, sf_dir)
    exported = exchange.export_matrix(
        inputs.matrix, inputs["party_map"], inputs["brand_map"], inputs.output("text")
    )
    return exchange.import_matrix(exported)


def ranked_lists_text_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the published rankings as one line of text per customer, then parse them back.

    Columns: cust_id, line, brands
    """
    inputs = QueryInputs(spark, sf_dir)
    ranked_lists = entries_to_lists(inputs["saved_rankings"])
    return exchange.import_ranked_lists(
        exchange.export_ranked_lists(ranked_lists, inputs.output("text"))
    )


def extend_id_maps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extend both id maps with new names from the credit feed.

    Existing ids are unchanged, so the stored matrix and model stay valid.

    Columns: kind, name, id, is_new
    """
    inputs = QueryInputs(spark, sf_dir)
    output = inputs.output("id_maps")
    initial = maintenance.bootstrap_output(
        output, party_map=inputs["party_map"], brand_map=inputs["brand_map"]
    )
    extended = maintenance.extend_id_maps(inputs["credit_txns"], output)
    existing_ids = union_id_maps(initial.read("party_map"), initial.read("brand_map"))
    new_ids = union_id_maps(
        extended.read_added("party_map"), extended.read_added("brand_map")
    )
    return existing_ids.withColumn("is_new", lit(False)).unionByName(
        new_ids.withColumn("is_new", lit(True))
    )


def merge_feeds_into_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the delivered transactions into the stored matrix exactly once.

    Each row's outcome is ``inserted``, ``updated`` or ``untouched``.

    Columns: split, cust_id, brand_id, txn, outcome
    """
    inputs = QueryInputs(spark, sf_dir)
    output = inputs.output("matrix")
    maintenance.bootstrap_output(output, matrix=inputs.matrix)
    merged = maintenance.merge_into_matrix(
        inputs.feed_rows, sf_dir, inputs["party_map"], inputs["brand_map"], output
    )
    return merged.read("matrix")


def refresh_from_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the published rankings by applying the deliveries to the id maps, matrix and model in one update.

    Every trained customer gets a new top 20 with scores. All others keep their existing ranking, without scores.

    Columns: cust_id, pos, party_id, brand_id, score
    """
    inputs = QueryInputs(spark, sf_dir)
    state_output = inputs.output("state")
    id_maps = {name: inputs[name] for name in ID_MAPS}
    stored_tables = {
        "matrix": inputs.matrix,
        "brands": inputs["brand_factors"],
        "rankings": inputs["saved_rankings"],
    }
    maintenance.bootstrap_output(state_output, **id_maps, **stored_tables)
    feeds = inputs["credit_txns"], inputs["debit_txns"]
    refreshed = maintenance.refresh_from_delivery(
        *feeds, sf_dir, inputs.names_from_file, state_output
    )
    decoded_rankings = lookup(
        refreshed.read("rankings"), refreshed.read("party_map"), "cust_id", "left"
    )
    return decoded_rankings.select("cust_id", "pos", "party_id", "brand_id", "score")


def carry_model_to_new_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Migrate the stored model and rankings to rebuilt id maps and report the result for each old id.

    This keeps offers available between a full preparation and the next training run. A retired id has null
    ``new_id``, ``features`` and ``brands``.

    Columns: side, old_id, new_id, features, brands
    """
    inputs = QueryInputs(spark, sf_dir)
    old_maps = {name: inputs[name] for name in ID_MAPS}
    rankings = inputs["saved_rankings"]
    new_maps = preparation.build_id_maps(
        inputs["credit_txns"], inputs.output("id_maps")
    )
    migrated = maintenance.migrate_to_new_ids(
        old_maps, new_maps, inputs.model, rankings, inputs.output("carried")
    )
    vectors = union_by_side(
        migrated.read("customers"), migrated.read("brands")
    ).withColumnRenamed("id", "new_id")
    lists = (
        entries_to_lists(migrated.read("rankings"))
        .select(lit(CUSTOMER), "*")
        .toDF("side", "new_id", "brands")
    )
    empty_lists = rankings.where("pos = 0").select(
        lit(CUSTOMER), "cust_id", array().cast("array<bigint>")
    )
    id_changes = migrated.read("id_changes")
    remapped = (
        id_changes.dropna()
        .join(vectors, ["side", "new_id"], "left")
        .join(lists, ["side", "new_id"], "left")
    )
    remapped = remapped.join(
        empty_lists.toDF("side", "old_id", "emptied"), ["side", "old_id"], "left"
    )
    remapped = remapped.select(
        *id_changes.columns, "features", coalesce("brands", "emptied").alias("brands")
    )
    return remapped.unionByName(
        id_changes.where(isnull("new_id")), allowMissingColumns=True
    )


def upsert_saved_rankings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the top 20 brands for each customer in the stored model into the published rankings.

    Columns: cust_id, brand_id, pos, refreshed
    """
    inputs = QueryInputs(spark, sf_dir)
    output = inputs.output("rankings")
    maintenance.bootstrap_output(output, rankings=inputs["saved_rankings"])
    return maintenance.upsert_rankings(inputs.selected_model, output, length=20).read(
        "rankings"
    )


def restate_late_days(
    spark: SparkSession, sf_dir: str, first_load_at: str = "2024-10-01"
) -> DataFrame:
    """Load daily brand volumes in two batches: rows received before ``first_load_at``, then the rest.

    Days rewritten by the second batch are flagged ``restated`` to alert consumers of the original figures.

    Columns: txn_day, brand, txn, parties, restated
    """
    inputs = QueryInputs(spark, sf_dir)
    output = inputs.output("daily_volumes")
    in_first_load = col("received_at") < lit(first_load_at).cast("timestamp_ntz")
    maintenance.load_daily_volumes(
        inputs.feed_rows.where(in_first_load), f"before {first_load_at}", output
    )
    latest = maintenance.load_daily_volumes(
        inputs.feed_rows.where(~in_first_load), f"since {first_load_at}", output
    )
    return latest.read("volumes")
