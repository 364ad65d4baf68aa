"""Incremental updates to stored state between full runs. Each job is safe to rerun or interrupt."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from brandwise.config import ModelParams, PreparationRules
from brandwise.model import FactorModel
from brandwise.operators import filters
from brandwise.operators.encoding import (
    BRAND,
    CUSTOMER,
    ID_COLUMNS,
    ID_MAPS,
    MATRIX_COLUMNS,
    attach_ids,
    union_by_side,
    combine_feeds,
    assign_incremental_ids,
    is_valid_row,
    union_id_maps,
)
from brandwise.operators.ordering import add_group_positions
from brandwise.operators.scoring import explode_ranked_lists, rank_brands
from brandwise.operators.skew import (
    get_task_size_settings,
    broadcast_if_small,
    find_hot_groups,
    get_input_bytes,
    lookup,
    lookup_exceptions,
)
from brandwise.operators.training import build_training_ratings, fit_warm_start
from brandwise.session import BROADCAST_ROWS, run_concurrently, overridden
from brandwise.sources.outputs import PendingVersion, Output, Version
from brandwise.sources.scratch import ScratchTable, materialize


def bootstrap_output(output: Output, **tables: DataFrame) -> Version:
    """Initialize an output with copies of existing tables so that the jobs in this module can update them."""
    with output.publish() as draft:
        run_concurrently(
            output.spark,
            *[partial(draft.write, name, rows) for name, rows in tables.items()],
        )
    return draft


def extend_id_maps(credit: DataFrame, output: Output) -> Version:
    """Append new names from valid credit training rows to ``party_map`` and ``brand_map``.

    Existing ids never change, so the stored matrix and model stay valid.
    """
    with output.publish() as draft:
        _extend_maps(credit, draft)
    return draft


def merge_into_matrix(
    rows: DataFrame,
    delivery: str,
    party_map: DataFrame,
    brand_map: DataFrame,
    output: Output,
) -> Version:
    """Upsert a delivery of typed feed rows into the stored ``matrix``, summing counts and setting each ``outcome``.

    Rows that are invalid or have an unmapped name are appended to ``quarantine``.
    """
    return _apply_idempotently(
        delivery, output, partial(_merge_delivery, rows, delivery, party_map, brand_map)
    )


def refresh_from_delivery(
    credit: DataFrame,
    debit: DataFrame,
    delivery: str,
    allow_list: DataFrame,
    output: Output,
    rules: PreparationRules = PreparationRules(),
    params: ModelParams = ModelParams(iterations=3),
    length: int = 20,
) -> Version:
    """Update the id maps, matrix, model and published rankings from a delivery of both typed feeds.

    ``output`` contains ``party_map``, ``brand_map``, the unfiltered ``matrix``, the ``brands`` vectors and
    ``rankings``. The new version updates all of these and also includes ``filtered_matrix``, the ``customers``
    vectors and ``quarantine``. All tables are published atomically as a single version.
    """

    def refresh(draft: PendingVersion) -> None:
        _extend_maps(credit, draft)
        _merge_delivery(
            combine_feeds(credit, debit),
            delivery,
            draft.read("party_map"),
            draft.read("brand_map"),
            draft,
        )
        matrix = draft.read("matrix").select(*MATRIX_COLUMNS)
        selected = filters.select_brands(draft.read("brand_map"), allow_list)
        eligible_brands = filters.kept_brands(
            filters.brand_totals(matrix, selected, rules.brand_threshold), selected
        )
        brand_filtered = filters.filter_by_brands(
            matrix, materialize(eligible_brands, "kept-brands")
        )
        filtered = draft.write(
            "filtered_matrix",
            filters.filter_active_customers(brand_filtered, rules.customer_threshold),
        )

        trained = fit_warm_start(
            build_training_ratings(filtered.where("txn > 0")),
            draft.previous.read("brands"),
            params,
        )
        vectors = draft.write("customers", trained.customers), draft.write(
            "brands", trained.brands
        )
        draft.notes.update(rank=params.rank, params=asdict(params))
        model = FactorModel(*vectors, params.rank).for_brands(selected)
        new_rankings = explode_ranked_lists(
            rank_brands(model.customers, model.brands, length, decimals=6)
        )
        unchanged = lookup(
            draft.previous.read("rankings").drop("score"),
            model.customers,
            "cust_id",
            "left_anti",
        )
        draft.write(
            "rankings", new_rankings.unionByName(unchanged, allowMissingColumns=True)
        )

    return _apply_idempotently(delivery, output, refresh)


def migrate_to_new_ids(
    old_maps: Mapping[str, DataFrame],
    new_maps: Version,
    model: FactorModel,
    rankings: DataFrame,
    output: Output,
) -> Version:
    """Publish a model and its rankings remapped, by name, to the ids from a new preparation run.

    The result is a saved model that also contains ``rankings``, renumbered after dropping retired brands, and
    ``id_changes`` (side, old_id, new_id). An old id is retired (null new_id) if it has no name, if its name has no
    new id, or if a lower id has the same name. The version notes record the retired id counts.
    """

    def remap_ids(rows: DataFrame, side: str) -> DataFrame:
        id_col = ID_COLUMNS[side]
        id_mapping = (
            id_changes.where(col("side") == side)
            .select(col("old_id").alias(id_col), "new_id")
            .dropna()
        )
        return (
            lookup(rows, id_mapping, id_col)
            .withColumn(id_col, col("new_id"))
            .select(*rows.columns)
        )

    model_ids = union_by_side(
        model.customers.select("cust_id"), model.brands.select("brand_id")
    )
    used_ids = model_ids.union(
        union_by_side(rankings.select("cust_id"), rankings.select("brand_id"))
    ).distinct()
    canonical_ids = (
        union_id_maps(**old_maps)
        .groupBy("kind", "name")
        .agg(F.min("id").alias("old_id"))
    )
    old_to_new = canonical_ids.join(
        union_id_maps(*map(new_maps.read, ID_MAPS)), ["kind", "name"]
    )
    old_to_new = old_to_new.select("kind", "old_id", "id").toDF(
        "side", "old_id", "new_id"
    )
    retired_counts = {
        f"retired_{side}s": count_if((col("side") == side) & isnull("new_id"))
        for side in ID_COLUMNS
    }
    with output.publish(rank=model.rank) as draft:
        joined_ids = used_ids.toDF("side", "old_id").join(
            old_to_new, ["side", "old_id"], "left"
        )
        id_changes = draft.write("id_changes", joined_ids, **retired_counts)
        remapped = materialize(
            remap_ids(remap_ids(rankings, CUSTOMER), BRAND), "carried-lists"
        )
        renumbered = add_group_positions(
            remapped.withColumnRenamed("pos", "old_pos"),
            ["cust_id"],
            ["old_pos"],
            "pos",
        )
        run_concurrently(
            output.spark,
            partial(draft.write, "customers", remap_ids(model.customers, CUSTOMER)),
            partial(draft.write, "brands", remap_ids(model.brands, BRAND)),
            partial(
                draft.write,
                "rankings",
                renumbered.select("cust_id", "brand_id", col("pos").cast("int")),
            ),
        )
    return draft


def upsert_rankings(model: FactorModel, output: Output, length: int = 20) -> Version:
    """Upsert the stored ``rankings`` for the model's customers, leaving other customers' lists unchanged.

    Each list is replaced in full, so it never mixes old and new rows.
    """
    columns = ("cust_id", "brand_id", "pos")
    new_rankings = explode_ranked_lists(
        rank_brands(model.customers, model.brands, length)
    ).select(*columns)
    unchanged = lookup(
        output.current().read("rankings"), model.customers, "cust_id", "left_anti"
    ).select(*columns)
    merged = new_rankings.withColumn("refreshed", lit(True)).unionByName(
        unchanged.withColumn("refreshed", lit(False))
    )
    with output.publish() as draft:
        draft.write("rankings", merged, refreshed_rows=count_if("refreshed"))
    return draft


def load_daily_volumes(rows: DataFrame, delivery: str, output: Output) -> Version:
    """Load a delivery of typed feed rows into ``volumes`` (txn_day, brand, txn, parties, restated), partitioned by day.

    Only affected partitions are overwritten. Distinct party counts are not additive, so totals per day, brand and
    party are stored alongside the volumes and used to recompute the affected days.
    """

    def aggregate_volumes(
        detail: DataFrame, party_count: Column, restated: bool
    ) -> DataFrame:
        totals = detail.groupBy("txn_day", "brand").agg(
            F.sum("txn").alias("txn"), party_count.alias("parties")
        )
        return totals.withColumn("restated", lit(restated))

    def load(draft: PendingVersion) -> None:
        valid_rows = rows.where(is_valid_row() & col("txn_day").isNotNull())
        detail = valid_rows.groupBy("txn_day", "brand", "party_id").agg(
            F.sum("txn").alias("txn")
        )
        days = collect_set("txn_day").cast("array<string>")
        appended = draft.append(
            "detail", detail.sortWithinPartitions("txn_day"), days=days
        )
        incoming_days = set(draft.notes["days"])
        existing_days = set(draft.previous.notes["days"] if draft.previous else ())
        draft.notes["days"] = sorted(incoming_days | existing_days)
        new_volumes = aggregate_volumes(
            appended.where(_build_date_predicate(incoming_days - existing_days)),
            count("*"),
            restated=False,
        )
        restated_detail = draft.read("detail").where(
            _build_date_predicate(incoming_days & existing_days)
        )
        restated_volumes = aggregate_volumes(
            restated_detail, count_distinct("party_id"), restated=True
        )
        draft.replace_partitions(
            "volumes", new_volumes.unionByName(restated_volumes), col("txn_day")
        )

    return _apply_idempotently(delivery, output, load)


def _apply_idempotently(
    delivery: str, output: Output, update_fn: Callable[[PendingVersion], None]
) -> Version:
    """Apply a delivery at most once by committing its name atomically with its changes."""
    latest_version = output.latest()
    applied_deliveries = (
        latest_version.notes.get("deliveries", []) if latest_version else []
    )
    if delivery in applied_deliveries:
        return latest_version
    with output.publish(deliveries=[*applied_deliveries, delivery]) as draft:
        update_fn(draft)
    return draft


def _extend_maps(credit: DataFrame, draft: PendingVersion) -> None:
    def extend_map(table: str) -> None:
        new_entries = assign_incremental_ids(
            candidates, _stored(draft, table), *ID_MAPS[table]
        )
        draft.append(table, new_entries, **{f"added_to_{table}": count("*")})

    candidates = credit.where(filters.is_train() & is_valid_row())
    run_concurrently(draft.spark, *[partial(extend_map, table) for table in ID_MAPS])


def _merge_delivery(
    rows: DataFrame,
    delivery: str,
    party_map: DataFrame,
    brand_map: DataFrame,
    draft: PendingVersion,
) -> None:
    """Upsert a delivery into the matrix and quarantine invalid or unmapped rows.

    Rows are aggregated before joining the id maps. Individual rows are joined only against the unmapped names.
    """
    existing = _stored(draft, "matrix")
    with (
        overridden(
            draft.spark,
            get_task_size_settings(
                draft.spark, get_input_bytes(rows) + get_input_bytes(existing)
            ),
        ),
        ScratchTable(
            _aggregate_and_encode(rows, party_map, brand_map), "delivered"
        ) as encoded,
    ):
        flagged = rows
        for name_col, id_col in ID_MAPS.values():
            unmapped = (
                encoded.where(isnull(id_col))
                .select(name_col, lit(True).alias(f"no_{id_col}"))
                .distinct()
            )
            flagged = lookup_exceptions(flagged, unmapped, name_col, "left")
        reason = when(~is_valid_row(), "unusable").when(
            col("no_cust_id"), "party_unmapped"
        )
        rejected = flagged.select(
            *rows.columns,
            reason.when(col("no_brand_id"), "brand_unmapped").alias("reason"),
        )
        rejected = rejected.where(col("reason").isNotNull()).withColumn(
            "delivery", lit(delivery)
        )
        merged = _upsert_matrix(
            existing, encoded.dropna(subset=["cust_id", "brand_id"])
        )
        run_concurrently(
            draft.spark,
            partial(draft.write, "matrix", merged, ["split"]),
            partial(draft.append, "quarantine", rejected, quarantined_rows=count("*")),
        )


def _aggregate_and_encode(
    rows: DataFrame, party_map: DataFrame, brand_map: DataFrame
) -> DataFrame:
    """Sum valid rows by split, party and brand, and attach both ids. Rows with a null id retain the unmapped name.

    Local shops make the brand map too large to broadcast but account for few rows. The ids of frequent brands are
    therefore broadcast, and only the long-tail aggregates use a shuffle join with the full map.
    """

    def sum_and_attach_ids(df: DataFrame, brand_ids: DataFrame) -> DataFrame:
        totals = df.groupBy("split", "party_id", "brand").agg(F.sum("txn").alias("txn"))
        return attach_ids(totals, party_map, brand_ids, "left")

    valid_rows = rows.where(is_valid_row())
    if (broadcast_map := broadcast_if_small(brand_map)) is not brand_map:
        return sum_and_attach_ids(valid_rows, broadcast_map)
    hot_brands = find_hot_groups(
        valid_rows,
        ["brand"],
        rows.count() // max(1, BROADCAST_ROWS.of(rows.sparkSession)),
    )
    if hot_brands is None:
        return sum_and_attach_ids(valid_rows, brand_map)
    mapped_brands = brand_map.join(
        brand_map.where(isnull("brand_id")).select("brand"), "brand", "left_anti"
    )
    hot_brand_ids = broadcast_if_small(
        mapped_brands.join(hot_brands, "brand", "left_semi")
    )
    hot_totals = sum_and_attach_ids(
        lookup(valid_rows, hot_brand_ids, "brand", "left_semi"), hot_brand_ids
    ).drop("brand")
    long_tail_totals = sum_and_attach_ids(
        lookup(valid_rows, hot_brand_ids, "brand", "left_anti"), brand_map
    )
    return long_tail_totals.unionByName(hot_totals, allowMissingColumns=True)


def _stored(draft: PendingVersion, table: str) -> DataFrame:
    if draft.previous is None:
        raise FileNotFoundError(
            f"{draft.root.path} has no {table} to update; adopt one first"
        )
    return draft.previous.read(table)


def _build_date_predicate(days: Iterable[str]) -> Column:
    """Build a ``txn_day`` filter from date literals so that Parquet predicate pushdown can skip other days."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return expr(f"txn_day IN ({date_literals})" if date_literals else "false")


def _upsert_matrix(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    combined = existing.select(
        *MATRIX_COLUMNS, lit(False).alias("delivered")
    ).unionByName(incoming.select(*MATRIX_COLUMNS, lit(True).alias("delivered")))
    outcome = (
        when(bool_and("delivered"), "inserted")
        .when(bool_or("delivered"), "updated")
        .otherwise("untouched")
    )
    return combined.groupBy("split", "cust_id", "brand_id").agg(
        F.sum("txn").alias("txn"), outcome.alias("outcome")
    )
