"""Import and export matrices, id maps and ranked lists as delimited text, and models in MLlib format."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from brandwise.config import (
    SEPARATOR,
    SPLITS,
    TRAIN,
    VALID,
    AllowListFile,
    EvaluationRules,
    MatrixFiles,
)
from brandwise.model import FactorModel
from brandwise.operators import measures, placements
from brandwise.operators.encoding import ID_MAPS, MATRIX_COLUMNS, attach_names
from brandwise.operators.filters import select_brands
from brandwise.plans.evaluation import RANK_MEASURES, evaluate_model, publish_report
from brandwise.plans.preparation import MatrixPaths, get_last_prepared
from brandwise.plans.training import RANKED_LISTS
from brandwise.session import run_concurrently
from brandwise.sources import text_exchange
from brandwise.sources.allow_list import read_allow_list
from brandwise.sources.model_store import read_mllib_model, write_mllib_model
from brandwise.sources.outputs import PendingVersion, Output, Version, Workspace


def export_workspace(workspace: Workspace, separator: str = SEPARATOR) -> Version:
    """Export the latest prepared matrix to the ``text`` output, in the same format as :func:`export_matrix`.

    Also exports ``lists``, ``model_rank`` and ``benchmark_rank`` if they were built with the same id maps.
    """
    matrix_version, encoded_version = get_last_prepared(workspace)
    ids = MatrixPaths.prepared_in(workspace).ids
    lists_version, metrics_version = (
        workspace.output(name).latest() for name in (RANKED_LISTS, RANK_MEASURES)
    )
    with workspace.output("text").publish(separator=separator) as draft:
        _write_matrix(
            draft,
            matrix_version.read("matrix"),
            encoded_version.read("party_map"),
            encoded_version.read("brand_map"),
        )
        if lists_version and lists_version.notes.get("ids") == ids:
            text_exchange.write_ranked_lists(
                lists_version.read("lists"), draft.path("lists"), separator
            )
        if metrics_version and metrics_version.notes.get("ids") == ids:
            for rank_col in ("model_rank", "benchmark_rank"):
                non_null_ranks = (
                    metrics_version.read("ranks").select("cust_id", rank_col).dropna()
                )
                text_exchange.write_delimited(
                    non_null_ranks, draft.path(rank_col), separator
                )
    return draft


def export_matrix(
    matrix: DataFrame,
    party_map: DataFrame,
    brand_map: DataFrame,
    output: Output,
    separator: str = SEPARATOR,
) -> Version:
    """Publish the text directories ``train``, ``valid``, ``party_map`` and ``brand_map``.

    The format does not support names that contain the separator; the version notes count such lines for each map.
    """
    with output.publish(separator=separator) as draft:
        _write_matrix(draft, matrix, party_map, brand_map)
    return draft


def import_matrix(version: Version) -> DataFrame:
    """Read an exported matrix and decode party_id and brand, which are null for unmapped ids."""
    spark = version.spark
    separator = version.notes["separator"]
    matrix = text_exchange.read_matrix(
        spark, version.path(TRAIN), version.path(VALID), separator
    )
    id_maps = [
        text_exchange.read_id_map(spark, version.path(name), *ID_MAPS[name], separator)
        for name in ID_MAPS
    ]
    return attach_names(matrix, *id_maps).select(*MATRIX_COLUMNS, "party_id", "brand")


def export_ranked_lists(
    lists: DataFrame, output: Output, separator: str = SEPARATOR
) -> Version:
    """Publish (cust_id, brands) rows to the text directory ``lists``."""
    with output.publish(separator=separator) as draft:
        text_exchange.write_ranked_lists(lists, draft.path("lists"), separator)
    return draft


def import_ranked_lists(version: Version) -> DataFrame:
    """Read exported ranked lists as (cust_id, line, brands)."""
    return text_exchange.read_ranked_lists(
        version.spark, version.path("lists"), version.notes["separator"]
    )


def export_mllib_model(model: FactorModel, output: Output) -> Version:
    """Publish ``model`` in MLlib format, dropping and counting vectors whose ids exceed MLlib's 32-bit limit."""
    valid_vectors, dropped_counts = {}, {}
    for name, id_col in (("customers", "cust_id"), ("brands", "brand_id")):
        vectors = getattr(model, name)
        in_range = col(id_col).try_cast("int").isNotNull()
        valid_vectors[name], dropped_counts[f"left_out_{name}"] = (
            vectors.where(in_range),
            vectors.where(~in_range).count(),
        )
    with output.publish(**dropped_counts) as draft:
        write_mllib_model(replace(model, **valid_vectors), draft.path("model"))
    return draft


def matrix_files(version: Version) -> MatrixFiles:
    """Return the matrix paths, brand map path and separator of an export."""
    return MatrixFiles(
        *map(version.path, (TRAIN, VALID, "brand_map")), version.notes["separator"]
    )


def evaluate_mllib_model(
    model_path: str,
    files: MatrixFiles,
    allow_list: AllowListFile,
    workspace: Workspace,
    rules: EvaluationRules = EvaluationRules(),
) -> DataFrame:
    """Run :func:`evaluate_model` on an MLlib model and a matrix stored as text.

    The number of malformed brand map lines is recorded in the notes of the ranked lists and the rank measures.
    """
    spark = workspace.spark
    matrix, selected = _read_text_matrix_and_selection(spark, files, allow_list)
    n_malformed = text_exchange.count_unreadable_map_lines(
        spark, files.brand_map, files.separator
    )
    model = read_mllib_model(spark, model_path)
    return evaluate_model(
        model, matrix, selected, workspace, rules, ignored_map_lines=n_malformed
    )


def recall_from_text(
    lists_path: str,
    files: MatrixFiles,
    allow_list: AllowListFile,
    workspace: Workspace,
    rules: EvaluationRules = EvaluationRules(),
) -> DataFrame:
    """Publish and return the ``hit_rates`` of precomputed ranked lists stored as text. No model is required."""
    matrix, selected = _read_text_matrix_and_selection(
        workspace.spark, files, allow_list
    )
    lists = text_exchange.read_ranked_lists(
        workspace.spark, lists_path, files.separator
    )
    positions = placements.locate_in_lists(
        placements.get_selected_purchases(matrix, selected), lists
    )
    return publish_report(
        "hit_rates", measures.hit_rates(measures.hit_flags(positions), rules), workspace
    )


def _read_text_matrix_and_selection(
    spark: SparkSession, files: MatrixFiles, allow_list: AllowListFile
) -> tuple[DataFrame, DataFrame]:
    brand_map = text_exchange.read_id_map(
        spark, files.brand_map, *ID_MAPS["brand_map"], files.separator
    )
    selected = select_brands(brand_map, read_allow_list(spark, allow_list))
    return (
        text_exchange.read_matrix(spark, files.train, files.valid, files.separator),
        selected,
    )


def _write_matrix(
    draft: PendingVersion, matrix: DataFrame, party_map: DataFrame, brand_map: DataFrame
) -> None:
    separator = draft.notes["separator"]

    def write_split(split: str) -> None:
        rows = matrix.where(col("split") == split).select("cust_id", "brand_id", "txn")
        text_exchange.write_delimited(rows, draft.path(split), separator)

    def write_map(name: str, id_map: DataFrame) -> None:
        text_exchange.write_delimited(
            id_map.select(*ID_MAPS[name]), draft.path(name), separator
        )
        n_malformed = text_exchange.count_unreadable_map_lines(
            draft.spark, draft.path(name), separator
        )
        draft.notes[f"unreadable_{name}_lines"] = n_malformed

    run_concurrently(
        draft.spark,
        *[partial(write_split, split) for split in SPLITS],
        partial(write_map, "party_map", party_map),
        partial(write_map, "brand_map", brand_map),
    )
