"""Test every preparation and evaluation rule on 27 synthetic purchases. Expected values were calculated by hand."""

from dataclasses import replace
from pathlib import Path

import pytest

from brandwise import cli
from brandwise.config import (
    AllowListFile,
    EvaluationRules,
    FeedFiles,
    ModelParams,
    PreparationRules,
)
from brandwise.model import FactorModel
from brandwise.operators import measures
from brandwise.plans import preparation
from brandwise.plans.evaluation import evaluate
from brandwise.plans.exchange import export_mllib_model, export_workspace
from brandwise.plans.preparation import (
    BRAND_FILTERED,
    CUSTOMER_FILTERED,
    ENCODED,
    MatrixPaths,
    prepare,
)
from brandwise.plans.training import train_and_rank
from brandwise.sources.feed_files import RejectedLinesError
from brandwise.sources.model_store import load_model, save_model
from brandwise.sources.outputs import Workspace
from tests.support import assert_rows, data_files, create_df, collect_rows

PURCHASES = {
    "credit_train": "A x 3, A x 2, A y 1, B x 4, B z 2, B w 1, C y 6, C r 12, C t 8, D x 1, G x 3, G r 1",
    "credit_valid": "A x 1, A w 2, B y 4, B x 2, C z 1, C x 3, F x 1, D x 2, G w 5",
    "debit_train": "party_id brand txn, A z 7, E x 9, party_id brand txn, B q 3, B x many",
    "debit_valid": "D y 2, A w 1, B q 2",
}
R, T, W, X, Y, Z = range(1, 7)
A, B, C, D, G = range(1, 6)
SEPARATOR = "\t"


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> tuple[FeedFiles, AllowListFile]:
    folder = tmp_path_factory.mktemp("feeds")
    for name, purchases in PURCHASES.items():
        rows = [purchase.split() for purchase in purchases.split(", ")]
        lines = [
            [party, "5411", *rest] if name.startswith("credit") else [party, *rest]
            for party, *rest in rows
        ]
        (folder / name).write_text(
            "\n".join(SEPARATOR.join(fields) for fields in lines)
        )
    (folder / "allow_list").write_text("1,w\n1,x\n\n2,x\n2,z\n3,nope\n")
    feeds = FeedFiles(
        **{name: str(folder / name) for name in PURCHASES}, separator=SEPARATOR
    )
    return feeds, AllowListFile(str(folder / "allow_list"), ",")


@pytest.fixture(scope="module")
def prepared(spark, inputs, tmp_path_factory) -> Workspace:
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("prepared")))
    prepare(*inputs, workspace)
    customers = create_df(
        spark, [(A, [1, 0]), (B, [0, 1]), (C, [1, 1]), (G, [0, 1])], "customer_factors"
    )
    brands = create_df(
        spark, [(R, [9, 9]), (W, [3, 1]), (X, [2, 2]), (Z, [2, 3])], "brand_factors"
    )
    save_model(FactorModel(customers, brands, 2), workspace.output("model"))
    return workspace


@pytest.fixture
def settings_file(inputs, tmp_path: Path) -> str:
    feeds, allow_list = inputs
    paths = "\n".join(f'{name} = "{getattr(feeds, name)}*"' for name in PURCHASES)
    (tmp_path / "settings.toml").write_text(
        f'workspace = "{tmp_path}/workspace"\n[feeds]\n{paths}\nseparator = "\\t"\n'
        f'[allow_list]\npath = "{allow_list.path}"\nseparator = ","\n'
        "[model]\nrank = 2\niterations = 2\n[evaluation]\ncutoffs = [3]\n"
    )
    return str(tmp_path / "settings.toml")


def scorecard(workspace: Workspace, allow_list: AllowListFile, rules: EvaluationRules):
    model_path = workspace.output("model").root.path
    return evaluate(
        model_path, MatrixPaths.prepared_in(workspace), allow_list, workspace, rules
    )


def test_ids_are_assigned_only_from_credit_training_rows(prepared):
    encoded = prepared.output(ENCODED).current()
    assert_rows(encoded.read("brand_map"), enumerate("rtwxyz", 1))
    assert_rows(encoded.read("party_map"), enumerate("ABCDG", 1))
    assert (encoded.notes["train_rows"], encoded.notes["valid_rows"]) == (12, 9)
    assert {("train", A, X, 5), ("train", A, Z, 7), ("valid", A, W, 3)} < set(
        collect_rows(encoded.read("matrix"))
    )


def test_quarantines_invalid_counts_but_not_headers(prepared):
    encoded = prepared.output(ENCODED).current()
    assert_rows(
        encoded.read("quarantine"),
        [("train", "debit", "debit_train", "bad_txn", "B\tx\tmany", 1)],
    )
    assert encoded.notes["rejected_lines"] == 1


def test_ids_are_assigned_from_debit_feed_when_configured(inputs, workspace):
    encoded = preparation.encode(
        inputs[0], workspace.output(ENCODED), id_feeds=("credit", "debit")
    )
    assert_rows(encoded.read("party_map"), enumerate("ABCDEG", 1))
    assert_rows(encoded.read("brand_map"), enumerate("qrtwxyz", 1))


def test_brand_filter_drops_brand_at_threshold_and_keeps_allow_listed_brand_below_it(
    prepared,
):
    stage = prepared.output(BRAND_FILTERED).current()
    expected = [
        (R, 13.0, True),
        (T, 8.0, True),
        (W, 1.0, True),
        (X, 13.0, True),
        (Y, 7.0, False),
        (Z, 9.0, True),
    ]
    assert_rows(stage.read("brand_totals").select("brand_id", "txn", "kept"), expected)
    assert (
        stage.notes.items()
        >= {
            "all_brands": 6,
            "kept_brands": 5,
            "train_rows": 10,
            "valid_rows": 7,
        }.items()
    )
    (report,) = data_files(stage.path("all_brands_report"))
    assert "5,7.0,false,false,false" in report.read_text().splitlines()


def test_customer_filter_drops_customer_at_threshold(prepared):
    stage = prepared.output(CUSTOMER_FILTERED).current()
    expected = [(A, 2, True), (B, 3, True), (C, 2, True), (D, 1, False), (G, 2, True)]
    assert_rows(stage.read("customer_counts"), expected)
    counts = {
        "all_customers": 5,
        "kept_customers": 4,
        "excluded_customers": 1,
        "train_rows": 9,
        "valid_rows": 6,
    }
    assert stage.notes.items() >= counts.items()
    for name, n_customers in (
        ("all_customers_report", 5),
        ("kept_customers_report", 4),
    ):
        (report,) = data_files(stage.path(name))
        assert len(report.read_text().splitlines()) == 1 + n_customers


def test_scorecard(prepared, inputs):
    metrics_df = scorecard(prepared, inputs[1], EvaluationRules(cutoffs=(1, 2, 3)))
    rates = {
        "new_rate": (0.5, 0.5, 1.0),
        "repeat_rate": (0.0, 1.0, 1.0),
        "all_rate": (0.25, 1.0, 1.0),
    }
    expected = [
        (metric, n, rate, 2)
        for metric, series in rates.items()
        for n, rate in enumerate(series, 1)
    ]
    assert_rows(
        metrics_df,
        [*expected, ("model_rank", 0, 0.375, 4), ("benchmark_rank", 0, 23 / 48, 4)],
    )

    rankings_df = prepared.output("ranked_lists").current().read("lists")
    assert_rows(
        rankings_df, [(A, [W, X, Z]), (B, [Z, X, W]), (C, [Z, W, X]), (G, [Z, X, W])]
    )
    rank_measures = prepared.output("rank_measures").current()
    expected_ranks = [
        (A, 2, 0, 1 / 6, 1 / 4),
        (B, 1, 0, 1 / 3, 2 / 3),
        (C, 2, 0, 1 / 3, 1 / 2),
        (G, 1, 0, 2 / 3, 1 / 2),
    ]
    assert_rows(rank_measures.read("ranks"), expected_ranks)
    expected_flags = [
        (A, W, 0, True),
        (A, X, 1, False),
        (B, X, 1, False),
        (G, W, 2, True),
    ]
    assert_rows(measures.hit_flags(rank_measures.read("placements")), expected_flags)
    customer_b_history_df = rank_measures.read("purchase_lists").where(
        f"split = 'train' AND cust_id = {B}"
    )
    assert_rows(customer_b_history_df.select("pos", "brand_id"), enumerate([W, Z, X]))


def test_scorecard_with_favourites_first_and_non_repeat_customers_in_overall_rate(
    prepared, inputs
):
    rules = EvaluationRules(
        cutoffs=(2,), favourites_first=True, all_rate_needs_repeat=False
    )
    metrics_df = scorecard(prepared, inputs[1], rules).where(
        "metric IN ('benchmark_rank', 'all_rate')"
    )
    assert_rows(
        metrics_df,
        [
            ("benchmark_rank", 0, (5 / 12 + 0 + 1 / 2 + 1 / 2) / 4, 4),
            ("all_rate", 2, 2 / 3, 3),
        ],
    )


def test_resumed_run_skips_completed_stages_and_new_run_replaces_output(
    inputs, prepared, workspace, monkeypatch
):
    def interrupt_after_partial_write(draft, matrix):
        result = original_write_matrix(
            draft,
            matrix if ENCODED in draft.root.path else matrix.where("split = 'train'"),
        )
        if BRAND_FILTERED in draft.root.path:
            raise KeyboardInterrupt
        return result

    original_write_matrix = preparation.write_matrix
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(preparation, "write_matrix", interrupt_after_partial_write)
        prepare(*inputs, workspace)
    encoded_files = data_files(workspace.output(ENCODED).root.path)
    assert (
        data_files(workspace.output(BRAND_FILTERED).root.path)
        and not workspace.output(BRAND_FILTERED).latest()
    )

    with pytest.raises(ValueError, match="other settings"):
        prepare(*inputs, workspace, PreparationRules(brand_threshold=8), resume=True)
    stages = prepare(*inputs, workspace, resume=True)
    assert [stage.notes["attempt"] for stage in stages.values()] == [1, 2, 2]
    assert data_files(workspace.output(ENCODED).root.path) == encoded_files
    for name, stage in stages.items():
        assert collect_rows(stage.read("matrix")) == collect_rows(
            prepared.output(name).current().read("matrix")
        )

    prepare(*inputs, workspace, PreparationRules(customer_threshold=2))
    assert {
        row.cust_id
        for row in workspace.output(CUSTOMER_FILTERED)
        .current()
        .read("matrix")
        .collect()
    } == {B}


def test_cli_runs_stages_in_sequence(spark, settings_file, tmp_path, capsys):
    for command in ("prepare", "train", "evaluate", "export", "status"):
        cli.main([command, settings_file])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|customer_filtered|train|9|4|5|43.0|1|" in stdout
    assert "|benchmark_rank|0|0.47916666" in stdout and "|new_rate|3|1.0|2|" in stdout
    assert "excluded_customers=1" in stdout

    def read_exported_lines(name: str) -> list[str]:
        files = data_files(f"{tmp_path}/workspace/text/v000001/{name}")
        return sorted(line for file in files for line in file.read_text().splitlines())

    assert read_exported_lines("party_map") == ["A|1", "B|2", "C|3", "D|4", "G|5"]
    assert f"{A}|{X}|5.0" in read_exported_lines(
        "train"
    ) and f"{A}|0.25" in read_exported_lines("benchmark_rank")
    assert [
        len(read_exported_lines(name))
        for name in ("train", "valid", "lists", "model_rank")
    ] == [9, 6, 4, 4]


def test_cli_refilters_without_source_feeds(spark, settings_file, prepared, tmp_path):
    settings_path = Path(settings_file)
    workspace = Workspace(spark, f"{tmp_path}/workspace")
    original_settings = settings_path.read_text()
    settings_path.write_text(
        f"{original_settings}[preparation]\nbrand_threshold = 99\ncustomer_threshold = 2\n"
    )
    cli.main(["prepare", settings_file])
    original_paths = MatrixPaths.prepared_in(workspace)
    settings_path.write_text(original_settings.replace("*", "-gone"))
    cli.main(["refilter", settings_file])
    for name in (BRAND_FILTERED, CUSTOMER_FILTERED):
        actual_df, expected_df = (
            ws.output(name).current().read("matrix") for ws in (workspace, prepared)
        )
        assert collect_rows(actual_df) == collect_rows(expected_df)
    assert (
        replace(MatrixPaths.prepared_in(workspace), matrix=original_paths.matrix)
        == original_paths
    )


def test_cli_evaluates_mllib_model_and_rankings_from_text_file(
    spark, settings_file, prepared, tmp_path
):
    workspace = Workspace(spark, f"{tmp_path}/workspace")
    exported = export_workspace(prepared, ",")
    file_args = [
        f"--{name.replace('_', '-')}={exported.path(name)}"
        for name in ("train", "valid", "brand_map")
    ]
    model_path = export_mllib_model(
        load_model(prepared.output("model").current()), workspace.output("mllib")
    ).path("model")
    cli.main(
        [
            "evaluate-mllib",
            settings_file,
            f"--model={model_path}",
            *file_args,
            "--separator=,",
        ]
    )
    metrics_df = (
        workspace.output("scorecard").current().read("scorecard").where("n = 0")
    )
    assert_rows(
        metrics_df, [("model_rank", 0, 0.375, 4), ("benchmark_rank", 0, 23 / 48, 4)]
    )

    rankings = {A: [W, X, Z], B: [Z, X, W], C: [Z, W, X], G: [Z, X, W]}
    (tmp_path / "lists").write_text(
        "\n".join(f"{cust_id},{brands}" for cust_id, brands in rankings.items())
    )
    Path(settings_file).write_text(
        Path(settings_file).read_text().replace("[3]", "[1, 2]")
    )
    cli.main(
        [
            "recall",
            settings_file,
            f"--lists={tmp_path}/lists",
            *file_args,
            "--separator=,",
        ]
    )
    rates_df = (
        workspace.output("hit_rates")
        .current()
        .read("hit_rates")
        .select("n", "new_rate", "repeat_rate", "all_rate")
    )
    assert_rows(rates_df, [(1, 0.5, 0.0, 0.25), (2, 0.5, 1.0, 1.0)])


def test_cli_ingest_is_idempotent(spark, settings_file, tmp_path):
    for _ in range(2):
        cli.main(["ingest", settings_file])
    ingested = Workspace(spark, f"{tmp_path}/workspace").output("ingested").current()
    assert (ingested.read("rows").count(), ingested.read("quarantine").count()) == (
        27,
        1,
    )


def test_model_is_rejected_after_id_maps_change(inputs, workspace):
    feeds, allow_list = inputs
    prepare(feeds, allow_list, workspace)
    paths = MatrixPaths.prepared_in(workspace)
    train_and_rank(paths, allow_list, workspace, ModelParams(rank=2, iterations=1))
    prepare(
        feeds, allow_list, workspace, PreparationRules(id_feeds=("credit", "debit"))
    )
    with pytest.raises(ValueError, match="other id maps"):
        scorecard(workspace, allow_list, EvaluationRules())
    assert not data_files(export_workspace(workspace).path("lists"))
    prepare(feeds, allow_list, workspace, PreparationRules(brand_threshold=0))
    assert MatrixPaths.prepared_in(workspace).ids == paths.ids


def test_strict_preparation_publishes_nothing_if_a_line_is_rejected(inputs, workspace):
    with pytest.raises(RejectedLinesError, match="1 lines"):
        prepare(*inputs, workspace, PreparationRules(strict=True))
    assert workspace.output(ENCODED).latest() is None


def test_missing_feed_raises_without_publishing_partial_matrix(inputs, workspace):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        prepare(
            replace(inputs[0], debit_valid=f"{inputs[0].debit_valid}-gone"),
            inputs[1],
            workspace,
        )
    assert workspace.output(ENCODED).latest() is None
