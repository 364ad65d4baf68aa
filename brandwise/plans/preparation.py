"""Data preparation pipeline: encode the raw feeds, then filter brands and customers to build the training matrix."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, count_if, lit, xxhash64

from brandwise.config import CREDIT, AllowListFile, FeedFiles, PreparationRules
from brandwise.functions.numbers import total
from brandwise.operators import filters
from brandwise.operators.encoding import (
    ID_MAPS,
    MATRIX_COLUMNS,
    assign_ids,
    attach_ids,
    is_valid_row,
    aggregate_feed_lines,
)
from brandwise.session import run_concurrently
from brandwise.sources.allow_list import read_allow_list
from brandwise.sources.feed_files import (
    RejectedLinesError,
    is_rejected,
    parse_lines,
    read_lines,
)
from brandwise.sources.outputs import PendingVersion, Output, Version, Workspace
from brandwise.sources.scratch import ScratchTable

ENCODED = "encoded"
BRAND_FILTERED = "brand_filtered"
CUSTOMER_FILTERED = "customer_filtered"
STAGES = (ENCODED, BRAND_FILTERED, CUSTOMER_FILTERED)


@dataclass(frozen=True)
class MatrixPaths:
    """Parquet paths of a purchase matrix and its brand id map.

    ``ids`` is a checksum of both id maps, if known. It is saved with the model because encoding different feeds
    assigns the same ids to different names.
    """

    matrix: str
    brand_map: str
    ids: str | None = None

    @classmethod
    def prepared_in(cls, workspace: Workspace) -> MatrixPaths:
        """Return the paths from the workspace's latest completed preparation run."""
        final, encoded = get_last_prepared(workspace)
        ids_checksum = "/".join(
            str(encoded.notes[f"{table}_checksum"]) for table in ID_MAPS
        )
        return cls(final.path("matrix"), encoded.path("brand_map"), ids_checksum)


def get_last_prepared(workspace: Workspace) -> tuple[Version, Version]:
    """Return the latest final-stage version and its upstream encoded version, even if a newer run has started."""
    final = workspace.output(CUSTOMER_FILTERED).current()
    return final, workspace.output(ENCODED).version(final.notes["encoded_version"])


def prepare(
    feeds: FeedFiles,
    allow_list: AllowListFile,
    workspace: Workspace,
    rules: PreparationRules = PreparationRules(),
    resume: bool = False,
) -> dict[str, Version]:
    """Run the three stages, each writing to its own output, and return their versions keyed by stage name.

    With ``resume``, continue the workspace's latest run and reuse its completed stages unchanged, including
    their ids. Each stage records the ``attempt`` that completed it.
    """
    run_metadata = _begin_attempt(
        workspace.output("preparation"), repr((feeds, allow_list, rules)), resume
    )

    def run_stage(name: str, job: Callable[..., Version], **notes: Any) -> Version:
        output = workspace.output(name)
        latest_version = output.latest()
        if latest_version and latest_version.notes.get("run") == run_metadata["run"]:
            return latest_version
        return job(output=output, **run_metadata, **notes)

    allowed_brands = read_allow_list(workspace.spark, allow_list)
    encoded = run_stage(
        ENCODED, partial(encode, feeds, id_feeds=rules.id_feeds, strict=rules.strict)
    )
    selected = filters.select_brands(encoded.read("brand_map"), allowed_brands)
    brand_filtered = run_stage(
        BRAND_FILTERED,
        partial(filter_brands, encoded.read("matrix"), selected, rules.brand_threshold),
    )
    customer_filtered = run_stage(
        CUSTOMER_FILTERED,
        partial(
            filter_customers, brand_filtered.read("matrix"), rules.customer_threshold
        ),
        encoded_version=encoded.number,
    )
    return dict(zip(STAGES, (encoded, brand_filtered, customer_filtered)))


def refilter(
    workspace: Workspace,
    allow_list: AllowListFile,
    brand_threshold: float,
    customer_threshold: int,
) -> dict[str, Version]:
    """Rerun both filters on the encoded matrix and return all three versions keyed by stage name.

    Feeds are not reread and ids do not change. Uses the encoded version from the latest completed preparation
    run, or the latest encoded version if no run has completed.
    """
    latest_prepared = workspace.output(CUSTOMER_FILTERED).latest()
    encoded = (
        get_last_prepared(workspace)[1]
        if latest_prepared
        else workspace.output(ENCODED).current()
    )
    selected = filters.select_brands(
        encoded.read("brand_map"), read_allow_list(workspace.spark, allow_list)
    )
    notes = {
        "brand_threshold": brand_threshold,
        "customer_threshold": customer_threshold,
        "attempt": 1,
    }
    matrix = encoded.read("matrix")
    brand_filtered = filter_brands(
        matrix, selected, brand_threshold, workspace.output(BRAND_FILTERED), **notes
    )
    notes["encoded_version"] = encoded.number
    final = filter_customers(
        brand_filtered.read("matrix"),
        customer_threshold,
        workspace.output(CUSTOMER_FILTERED),
        **notes,
    )
    return dict(zip(STAGES, (encoded, brand_filtered, final)))


def describe_stages(stages: Mapping[str, Version]) -> DataFrame:
    """Summarise each stage's stored matrix as (stage, split, n_rows, customers, brands, txn, attempt)."""
    summaries = [
        filters.describe_matrix(stage.read("matrix")).select(
            lit(name).alias("stage"), "*", lit(stage.notes["attempt"]).alias("attempt")
        )
        for name, stage in stages.items()
    ]
    return reduce(DataFrame.unionByName, summaries)


def encode(
    feeds: FeedFiles,
    output: Output,
    id_feeds: Sequence[str] = (CREDIT,),
    strict: bool = False,
    **notes: Any,
) -> Version:
    """Encode both feeds and publish ``party_map``, ``brand_map``, ``matrix`` and ``quarantine`` (rejected lines).

    Ids are assigned only to names in the training split of ``id_feeds``. Customer-brand pairs missing either id
    are dropped. In ``strict`` mode, any rejected line fails the job and leaves the previous output in place.
    """
    parsed = parse_lines(read_lines(output.spark.read, feeds), feeds.separator)
    with ScratchTable(
        aggregate_feed_lines(parsed, id_feeds), "tally"
    ) as aggregated, output.publish(**notes) as draft:
        pairs = aggregated.where(col("party_id").isNotNull())
        rejected = aggregated.select("split", "refused.*", "copies").where(
            is_rejected()
        )
        run_concurrently(
            output.spark,
            *[
                partial(_write_id_map, draft, table, pairs.where("earns_ids"))
                for table in ID_MAPS
            ],
            partial(
                draft.write, "quarantine", rejected, rejected_lines=total("copies")
            ),
        )
        if strict and (n_rejected := draft.notes["rejected_lines"]):
            raise RejectedLinesError(
                f"{n_rejected} lines cannot be loaded; see {draft.path('quarantine')}"
            )
        write_matrix(
            draft, attach_ids(pairs, draft.read("party_map"), draft.read("brand_map"))
        )
    return draft


def build_id_maps(credit: DataFrame, output: Output) -> Version:
    """Build and publish ``party_map`` and ``brand_map`` from the valid training rows of a typed credit feed."""
    train_rows = credit.where(filters.is_train() & is_valid_row())
    with output.publish() as draft:
        run_concurrently(
            output.spark,
            *[partial(_write_id_map, draft, table, train_rows) for table in ID_MAPS],
        )
    return draft


def filter_brands(
    matrix: DataFrame,
    selected: DataFrame,
    threshold: float,
    output: Output,
    **notes: Any,
) -> Version:
    """Filter out low-volume brands and publish the resulting ``matrix`` and the ``brand_totals`` used to filter it.

    Also writes the totals as a report and records the total and retained brand counts in the version metadata.
    """
    with output.publish(**notes) as draft:
        totals = draft.write(
            "brand_totals",
            filters.brand_totals(matrix, selected, threshold),
            all_brands=count("*"),
            kept_brands=count_if(col("over_threshold") & ~col("allow_listed"))
            + selected.count(),
        )
        run_concurrently(
            output.spark,
            partial(
                write_matrix,
                draft,
                filters.filter_by_brands(matrix, filters.kept_brands(totals, selected)),
            ),
            partial(draft.write_report, "all_brands_report", totals),
        )
    return draft


def report_brand_totals(
    matrix: DataFrame,
    brand_map: DataFrame,
    selected: DataFrame,
    threshold: float,
    output: Output,
) -> Version:
    """Publish ``brand_totals`` and its report, including brand names, as a dry run of :func:`filter_brands`."""
    totals = filters.brand_totals(matrix, selected, threshold)
    totals_with_names = totals.join(brand_map, "brand_id", "left").select(
        "brand_id", "brand", *totals.columns[1:]
    )
    with output.publish() as draft:
        saved_totals = draft.write(
            "brand_totals", totals_with_names, all_brands=count("*")
        )
        draft.write_report("all_brands_report", saved_totals)
    return draft


def filter_customers(
    matrix: DataFrame, threshold: int, output: Output, **notes: Any
) -> Version:
    """Filter out low-activity customers and publish ``matrix`` plus the outputs of :func:`report_customer_counts`."""
    with output.publish(**notes) as draft:
        retained_customers = _write_customer_counts(draft, matrix, threshold).where(
            "kept"
        )
        run_concurrently(
            output.spark,
            partial(
                write_matrix,
                draft,
                filters.filter_by_customers(matrix, retained_customers),
            ),
            partial(_write_customer_reports, draft),
        )
    return draft


def report_customer_counts(
    matrix: DataFrame, threshold: int, output: Output
) -> Version:
    """Publish ``customer_counts`` and reports for all and retained customers, with row counts as version metadata."""
    with output.publish() as draft:
        _write_customer_counts(draft, matrix, threshold)
        _write_customer_reports(draft)
    return draft


def filter_to_core(
    matrix: DataFrame, selected: DataFrame, rules: PreparationRules, output: Output
) -> Version:
    """Publish the largest subset of ``matrix`` that satisfies both the brand and customer thresholds."""
    core = filters.filter_until_stable(
        matrix, selected, rules.brand_threshold, rules.customer_threshold
    )
    with output.publish() as draft:
        write_matrix(draft, core)
    return draft


def write_matrix(draft: PendingVersion, matrix: DataFrame) -> DataFrame:
    """Write ``matrix`` to a pending version, partitioned by split, and record each split's row count."""
    return draft.write(
        "matrix",
        matrix.select(*MATRIX_COLUMNS),
        ["split"],
        train_rows=count_if(filters.is_train()),
        valid_rows=count_if(filters.is_valid()),
    )


def _write_id_map(draft: PendingVersion, table: str, named: DataFrame) -> None:
    name_col, id_col = ID_MAPS[table]
    metrics = {
        f"{table}_rows": count("*"),
        f"{table}_checksum": F.hex(bit_xor(xxhash64(id_col, name_col))),
    }
    draft.write(table, assign_ids(named, name_col, id_col), **metrics)


def _write_customer_counts(
    draft: PendingVersion, matrix: DataFrame, threshold: int
) -> DataFrame:
    return draft.write(
        "customer_counts",
        filters.customer_brand_counts(matrix, threshold),
        all_customers=count("*"),
        kept_customers=count_if("kept"),
        excluded_customers=count_if(~col("kept")),
    )


def _write_customer_reports(draft: PendingVersion) -> None:
    counts = draft.read("customer_counts")
    run_concurrently(
        draft.spark,
        partial(draft.write_report, "all_customers_report", counts),
        partial(draft.write_report, "kept_customers_report", counts.where("kept")),
    )


def _begin_attempt(run_log: Output, settings: str, resume: bool) -> dict[str, Any]:
    """Record and return the run id and attempt number."""
    last_attempt = run_log.latest() if resume else None
    if last_attempt is None:
        run_metadata = {"run": uuid.uuid4().hex, "attempt": 1}
    elif last_attempt.notes["settings"] == settings:
        run_metadata = {
            "run": last_attempt.notes["run"],
            "attempt": last_attempt.notes["attempt"] + 1,
        }
    else:
        raise ValueError(
            f"the run to resume had other settings: {last_attempt.notes['settings']}"
        )
    with run_log.publish(settings=settings, **run_metadata):
        return run_metadata
