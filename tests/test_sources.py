"""Tests for feed parsing, text import/export, published outputs and scratch tables. All test data is synthetic."""

import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.mllib.recommendation import MatrixFactorizationModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from brandwise.functions.parsing import parse_decimal, split_fields
from brandwise.model import FactorModel
from brandwise.plans import exchange, loading
from brandwise.session import overridden
from brandwise.sources.feed_files import (
    RejectedLinesError,
    read_lines,
    write_feed_files,
)
from brandwise.sources.model_store import (
    load_model,
    read_mllib_model,
    save_model,
    write_mllib_model,
)
from brandwise.sources.outputs import Workspace
from brandwise.sources.scratch import ScratchTable, get_checkpoint_dir
from brandwise.sources.text_exchange import read_id_map, write_delimited
from tests.odd_tables import VALID_COUNT_STRINGS, INVALID_COUNT_STRINGS
from tests.support import assert_rows, data_files, create_df, collect_rows

LINES = "feed string, split string, line string"


def test_parse_decimal_accepts_only_plain_finite_decimals(spark):
    df = create_df(
        spark,
        [(text,) for text in VALID_COUNT_STRINGS + INVALID_COUNT_STRINGS],
        "text string",
    )
    expected = [(text, float(text)) for text in VALID_COUNT_STRINGS] + [
        (text, None) for text in INVALID_COUNT_STRINGS
    ]
    assert_rows(df.withColumn("value", parse_decimal(col("text"))), expected)


@pytest.mark.parametrize("separator", ["|", ".", "\\", "\t", "^|^", "d", "¦"])
def test_split_fields_uses_literal_separator_and_preserves_empty_fields(
    spark, separator
):
    fields = ["", 'a"b', "", "1", ""]
    assert (
        spark.range(1)
        .select(split_fields(lit(separator.join(fields)), separator))
        .first()[0]
        == fields
    )


def test_load_feed_counts_headers_and_rejected_lines(spark, workspace):
    lines = [
        '007|"Quoted"|2',
        "party_id|brand|txn",
        "|NULL|-1|extra",
        "party_id|brand|txn",
        "",
        "cut|short",
    ]
    files = write_feed_files(
        create_df(spark, [("debit", "train", line) for line in lines], LINES),
        workspace.root / "in",
    )
    loaded = loading.load_feed(files, "debit", workspace.output("debit"))
    assert_rows(
        loaded.read("rows"),
        [("train", "007", '"Quoted"', 2.0), ("train", "", "NULL", -1.0)],
    )
    assert loaded.notes == {"loaded": 2, "headers": 2, "rejected": 2}


def test_strict_mode_allows_headers_but_fails_on_rejected_lines(spark, workspace):
    valid_lines = [
        ("debit", "train", "party_id|brand|txn"),
        ("credit", "train", "1|5411|Shop|2"),
    ]
    output = workspace.output("quarantine")
    assert (
        loading.quarantine_lines(
            create_df(spark, valid_lines, LINES), output, strict=True
        ).notes["headers"]
        == 1
    )
    mismatched_header = ("credit", "train", "party_id|brand|txn")
    with pytest.raises(RejectedLinesError, match="1 lines"):
        loading.quarantine_lines(
            create_df(spark, [*valid_lines, mismatched_header], LINES),
            output,
            strict=True,
        )
    assert (*mismatched_header, "too_few_fields") in collect_rows(
        output.current().read("refused")
    )


def test_merge_ratings_counts_skipped_rows(spark, workspace):
    rows = [
        ("a", "", 2.0),
        ("a", "", -2.0),
        (None, "x", 1.0),
        ("a", None, 1.0),
        ("a", "", None),
        ("a", "", math.nan),
    ]
    df = create_df(spark, rows, "party_id string, brand string, txn double").withColumn(
        "split", lit("train")
    )
    merged = loading.merge_ratings(df, workspace.output("ratings"))
    assert_rows(merged.read("totals"), [("train", "a", "", 0.0)])
    assert merged.notes == {"skipped": 4}


def test_matrix_export_preserves_precision_and_counts_unreadable_names(
    spark, workspace
):
    matrix_df = create_df(
        spark,
        [("train", 2**62 + 1, 1, 0.1 + 0.2), ("valid", -4, 2, 1.7e308)],
        "interactions",
    )
    party_map_df = create_df(spark, [(2**62 + 1, "")], "party_map")
    brand_map_df = create_df(spark, [(1, ' "A", \\ '), (2, "B|C")], "brand_map")
    exported = exchange.export_matrix(
        matrix_df, party_map_df, brand_map_df, workspace.output("text")
    )
    expected = [
        ("train", 2**62 + 1, 1, 0.1 + 0.2, "", ' "A", \\ '),
        ("valid", -4, 2, 1.7e308, None, None),
    ]
    assert collect_rows(exchange.import_matrix(exported)) == expected
    assert (
        exported.notes["unreadable_party_map_lines"],
        exported.notes["unreadable_brand_map_lines"],
    ) == (0, 1)


@pytest.mark.parametrize("separator", ["|", ","])
def test_ranked_lists_round_trip_even_when_empty_or_comma_separated(
    spark, workspace, separator
):
    lists_df = create_df(
        spark,
        [(7, [3, -6, 2**62 + 1]), (8, [])],
        "cust_id bigint, brands array<bigint>",
    )
    imported_df = exchange.import_ranked_lists(
        exchange.export_ranked_lists(lists_df, workspace.output("text"), separator)
    )
    expected = [
        (7, f"7{separator}[3, -6, {2**62 + 1}]", [3, -6, 2**62 + 1]),
        (8, f"8{separator}[]", []),
    ]
    assert_rows(imported_df, expected)


def test_save_model_rejects_short_vector_and_preserves_previous_version(
    spark, workspace
):
    customers_df = create_df(spark, [(2**40, [0.1, 3e38])], "customer_factors")
    brands_df = create_df(spark, [(-1, [0.0, -0.7])], "brand_factors")
    output = workspace.output("model")
    save_model(FactorModel.from_vectors(customers_df, brands_df), output)
    with pytest.raises(Exception, match="has 1 elements, but the model's rank is 2"):
        save_model(
            FactorModel(
                create_df(spark, [(1, [1.0])], "customer_factors"), brands_df, 2
            ),
            output,
        )
    loaded = load_model(output.current())
    assert (
        collect_rows(loaded.customers),
        collect_rows(loaded.brands),
        loaded.rank,
    ) == (collect_rows(customers_df), collect_rows(brands_df), 2)


def test_model_round_trips_through_mllib(spark, tmp_path):
    customers_df = create_df(
        spark, [(1, [0.5, 2.0]), (-2, [0.0, 0.0])], "customer_factors"
    )
    brands_df = create_df(spark, [(2**31 - 1, [4.0, -0.25])], "brand_factors")
    write_mllib_model(FactorModel(customers_df, brands_df, 2), str(tmp_path / "ours"))
    mllib_model = MatrixFactorizationModel.load(
        spark.sparkContext, str(tmp_path / "ours")
    )
    assert mllib_model.predict(1, 2**31 - 1) == 1.5
    mllib_model.save(spark.sparkContext, str(tmp_path / "theirs"))
    loaded = read_mllib_model(spark, str(tmp_path / "theirs"))
    assert (
        collect_rows(loaded.customers),
        collect_rows(loaded.brands),
        loaded.rank,
    ) == (collect_rows(customers_df), collect_rows(brands_df), 2)


def test_mllib_export_fails_on_id_overflow(spark, tmp_path):
    model = FactorModel(
        create_df(spark, [(2**31, [1.0])], "customer_factors"),
        create_df(spark, [], "brand_factors"),
        1,
    )
    with pytest.raises(Exception, match="cust_id 2147483648 does not fit"):
        write_mllib_model(model, str(tmp_path / "model"))


def test_open_reader_sees_versions_published_by_other_runs(spark, workspace):
    reader = workspace.output("pointer")
    assert reader.latest() is None
    for writer in ("first", "second"):
        with Workspace(spark, workspace.root.path).output("pointer").publish(
            writer=writer
        ):
            pass
    assert reader.current().notes == {"writer": "second"}


def test_rerun_replaces_output_without_affecting_existing_readers(spark, workspace):
    output = workspace.output("numbers")
    previous_df = output.replace("rows", spark.range(3))
    output.replace("rows", spark.range(10, 12))
    assert (collect_rows(output.current().read("rows")), previous_df.count()) == (
        [(10,), (11,)],
        3,
    )


def test_interrupted_publish_leaves_output_unchanged(spark, workspace):
    output = workspace.output("numbers")
    with pytest.raises(FileNotFoundError):
        output.current()
    output.replace("rows", spark.range(1))
    with pytest.raises(KeyboardInterrupt), output.publish() as draft:
        draft.append("rows", spark.range(5, 6))
        raise KeyboardInterrupt
    with output.publish() as draft:
        draft.append("rows", spark.range(7, 8))
    assert collect_rows(output.current().read("rows")) == [(0,), (7,)]


def test_second_commit_fails_for_concurrent_writers(workspace):
    output = workspace.output("pointer")
    with pytest.raises(FileExistsError), output.publish(writer="slow"), output.publish(
        writer="quick"
    ):
        pass
    assert output.current().notes == {"writer": "quick"}


def test_report_is_one_complete_file_regardless_of_limits(
    spark, tight_limits, workspace
):
    with overridden(spark, {"spark.sql.files.maxRecordsPerFile": 40}), workspace.output(
        "report"
    ).publish() as draft:
        draft.write_report("lines", spark.range(100))
    (file,) = data_files(draft.path("lines"))
    assert sorted(map(int, file.read_text().splitlines()[1:])) == list(range(100))


def test_pruning_retains_referenced_versions_and_those_from_other_runs(
    spark, workspace
):
    workspace.output("numbers").replace("rows", spark.range(1))
    output = workspace.output("numbers", keep_versions=1)
    for number in (2, 3):
        output.replace("rows", spark.range(number, number + 1))
    with output.publish() as draft:
        draft.append("rows", spark.range(4, 5))
    assert sorted(output.root.children()) == ["v000001", "v000003", "v000004"]
    assert collect_rows(output.current().read("rows")) == [(3,), (4,)]


def test_leading_byte_order_mark_in_name_is_preserved(spark, workspace):
    names = ["\ufeffa", "\ufeffb", "c"]
    id_map_df = create_df(
        spark, zip(names, range(3)), "brand string, brand_id bigint"
    ).coalesce(1)
    write_delimited(id_map_df, (workspace.root / "map").path)
    assert collect_rows(
        read_id_map(spark, (workspace.root / "map").path, "brand", "brand_id")
    ) == collect_rows(id_map_df)
    lines = [
        (feed, "train", f"{name}|x|1") for feed in ("credit", "debit") for name in names
    ]
    files = write_feed_files(create_df(spark, lines, LINES), workspace.root / "feeds")
    assert sorted(
        collect_rows(read_lines(spark.read, files).drop("file_name"))
    ) == sorted(lines)


def test_scratch_tables_use_checkpoint_dir_and_drop_only_their_own_files(spark):
    retained = ScratchTable(spark.range(4), "test", top=F.max("id"))
    dropped = ScratchTable(spark.range(2), "test")
    files = [file.removeprefix("file://") for file in dropped.rows.inputFiles()]
    dropped.drop()
    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in file for file in files
    )
    assert not any(Path(file).exists() for file in files)
    assert (retained.rows.count(), retained.count, retained.measured["top"]) == (
        4,
        4,
        3,
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
