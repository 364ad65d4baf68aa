"""Tests for streaming jobs covering crash recovery, replays and out-of-order data. All test data is synthetic."""

from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from brandwise.config import FeedFiles, ModelParams
from brandwise.model import FactorModel
from brandwise.operators.encoding import combine_feeds, is_valid_row
from brandwise.operators.filters import is_train
from brandwise.queries import streams, streams_sql
from brandwise.queries.inputs import QueryInputs
from brandwise.session import overridden
from brandwise.sources.feed_files import read_lines
from brandwise.sources.tables import SCHEMAS, Tables
from brandwise.streaming import feeds, keyed_table, learning, offers
from brandwise.streaming.keyed_table import KeyedTable
from brandwise.streaming.replay import replay_feeds
from brandwise.streaming.runner import StreamJob
from tests import brute_force
from tests.support import (
    arrow_table,
    assert_matches_sql,
    assert_rows,
    create_df,
    shuffles_of_writes,
    sql_rows,
    collect_vectors,
)


class LandingZone:
    """A landing directory for debit transaction files, with a stream that reads from it."""

    def __init__(self, spark, folder: Path) -> None:
        self.folder = folder
        folder.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS["debit_txns"]).parquet(
            str(folder)
        )

    def deliver(self, *purchases: tuple[str, str, float, int]) -> None:
        """Each purchase is (party_id, brand, txn, day of March on which it arrived)."""
        rows = [
            (*row, "train", date(2024, 3, 1), datetime(2024, 3, day))
            for *row, day in purchases
        ]
        pq.write_table(
            arrow_table(rows, "debit_txns"),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path / "landing")


def crashing_before_publishing(job: StreamJob) -> StreamJob:
    def apply_then_crash(batch_df, draft):
        job.apply(batch_df, draft)
        raise RuntimeError("power cut")

    return StreamJob(job.changes, apply_then_crash)


def crashing_after_publishing(job: StreamJob) -> StreamJob:
    class CrashingJob(StreamJob):
        def publish_batch(self, batch_df, batch_id, output):
            super().publish_batch(batch_df, batch_id, output)
            raise RuntimeError("power cut")

    return CrashingJob(job.changes, job.apply)


@pytest.mark.parametrize(
    "crashing", [crashing_before_publishing, crashing_after_publishing]
)
def test_rows_are_published_exactly_once_after_crash(landing, workspace, crashing):
    job = feeds.deduplicate_resent_rows(landing.stream)
    output = workspace.output("live")
    landing.deliver(("a", "x", 1.0, 2), ("a", "x", 1.0, 2), ("a", "y", 0.0, 2))
    with pytest.raises(StreamingQueryException, match="power cut"):
        crashing(job).catch_up(output, state_partitions=2)
    landing.deliver(("a", "x", 1.0, 30), ("a", "y", -0.0, 30), ("b", "x", 1.0, 30))
    deduplicated_df = (
        job.catch_up(output).read("rows").select("party_id", "brand", "txn")
    )
    assert_rows(deduplicated_df, [("a", "x", 1.0), ("a", "y", 0.0), ("b", "x", 1.0)])


def test_publish_batch_fails_when_output_is_ahead_of_checkpoint(spark, workspace):
    job = StreamJob(spark.range(1), lambda batch_df, draft: None)
    output = workspace.output("live")
    job.publish_batch(spark.range(1), 5, output)
    with pytest.raises(RuntimeError, match="ahead of its checkpoint"):
        job.publish_batch(spark.range(1), 0, output)


def test_qualification_handles_out_of_order_rows(landing, workspace):
    job = feeds.customer_qualification(landing.stream, threshold=1)
    output = workspace.output("live")
    landing.deliver(("a", "x", 1.0, 20), ("a", "y", 1.0, 25), ("a", "z", 1.0, 30))
    landing.deliver(("b", "x", 1.0, 9), ("c", "x", 1.0, 9))
    assert_rows(
        feeds.get_qualified_parties(job.catch_up(output, state_partitions=2)),
        [("a", 3, date(2024, 3, 25))],
    )
    landing.deliver(
        ("a", "z", 1.0, 2), ("a", "x", 1.0, 4), ("b", "x", 1.0, 3), ("c", "y", -1.0, 9)
    )
    assert_rows(
        feeds.get_qualified_parties(job.catch_up(output)),
        [("a", 3, date(2024, 3, 4)), ("c", 2, date(2024, 3, 9))],
    )


def test_qualification_looks_up_stored_parties_without_rescanning_brands(
    landing, workspace, monkeypatch
):
    def restricted_spy(stored_df, keys_df):
        scanned_row_counts.append(
            keys_df.sparkSession.read.parquet(*keys_df.inputFiles()).count()
        )
        return original_restricted(stored_df, keys_df)

    scanned_row_counts = []
    original_restricted = keyed_table.restricted
    monkeypatch.setattr(keyed_table, "restricted", restricted_spy)
    job = feeds.customer_qualification(landing.stream, threshold=1)
    for day in (1, 2):
        landing.deliver(
            *[(party, f"Shop {day}-{n}", 1.0, day) for party in "ab" for n in range(50)]
        )
        snapshot = job.catch_up(workspace.output("live"), state_partitions=2)
    assert_rows(
        feeds.get_qualified_parties(snapshot),
        [(party, 100, date(2024, 3, 1)) for party in "ab"],
    )
    assert scanned_row_counts == [2]


def test_qualification_handles_duplicates_null_keys_and_empty_batch(
    landing, workspace, either_limits
):
    def run_qualification():
        return feeds.get_qualified_parties(
            job.catch_up(workspace.output("live"), state_partitions=2)
        )

    job = feeds.customer_qualification(landing.stream, threshold=2)
    duplicates = [
        (party, f"Shop {day}", 1.0, day)
        for party in ("c", None)
        for day in range(10, 30)
    ] * 2
    landing.deliver(
        *duplicates,
        ("a", "", 1.0, 1),
        ("a", None, 1.0, 2),
        ("a", "x", 1.0, 3),
        ("b", "x", 1.0, 1),
    )
    assert_rows(
        run_qualification(), [("a", 3, date(2024, 3, 3)), ("c", 20, date(2024, 3, 12))]
    )
    landing.deliver(
        ("c", "Shop 29", 1.0, 4),
        ("c", "Shop 10", 1.0, 5),
        ("b", "y", 1.0, 2),
        (None, "x", 1.0, 2),
    )
    expected = [("a", 3, date(2024, 3, 3)), ("c", 20, date(2024, 3, 11))]
    assert_rows(run_qualification(), expected)
    landing.deliver()
    assert_rows(run_qualification(), expected)


def test_offers_refresh_across_crash_until_rankings_are_exhausted(
    spark, landing, workspace
):
    rankings_df = create_df(
        spark,
        [(cust_id, 10 + pos, pos) for cust_id in (1, 2) for pos in range(4)],
        "saved_rankings",
    )
    id_maps = create_df(spark, [(1, "a")], "party_map"), create_df(
        spark, enumerate("wxyz?", 10), "brand_map"
    )
    job = offers.refresh_offers(landing.stream, rankings_df, *id_maps, count=2)
    output = workspace.output("live")
    landing.deliver(("a", "w", 1.0, 1), ("a", "?", 1.0, 1), ("a", "x", -1.0, 1))
    assert_rows(
        offers.OPEN_OFFERS.read(job.catch_up(output)),
        [(1, [11, 12], 1), (2, [10, 11], 0)],
    )
    landing.deliver(("a", "w", 1.0, 2), ("a", "y", 1.0, 2))
    with pytest.raises(StreamingQueryException, match="power cut"):
        crashing_before_publishing(job).catch_up(output)
    assert_rows(
        offers.OPEN_OFFERS.read(job.catch_up(output)),
        [(1, [11, 13], 2), (2, [10, 11], 0)],
    )
    landing.deliver(("a", "x", 1.0, 3), ("a", "z", 1.0, 3))
    assert_rows(
        offers.OPEN_OFFERS.read(job.catch_up(output)), [(1, [], 4), (2, [10, 11], 0)]
    )


def test_text_files_are_ingested_incrementally(spark, tmp_path, workspace):
    feed_dirs = {
        name: tmp_path / name
        for name in ("credit_train", "credit_valid", "debit_train", "debit_valid")
    }
    for feed_dir in feed_dirs.values():
        feed_dir.mkdir()
    files = FeedFiles(**{name: str(feed_dir) for name, feed_dir in feed_dirs.items()})
    job = feeds.ingest_lines(
        read_lines(spark.readStream.option("maxFilesPerTrigger", 1), files)
    )
    (feed_dirs["debit_train"] / "monday.txt").write_text(
        "party_id|brand|txn\na|x|2\na|x|2\n\n"
    )
    job.catch_up(workspace.output("live"))
    (feed_dirs["credit_valid"] / "tuesday.txt").write_text("b|5411|y|-1\n")
    (feed_dirs["credit_valid"] / "friday.txt").write_text("b|y|3\n")
    ingested = job.catch_up(workspace.output("live"))
    file_stats = [
        ("debit", "train", "monday.txt", 2, 1, 1, 4.0),
        ("credit", "valid", "tuesday.txt", 1, 0, 0, -1.0),
    ]
    assert_rows(
        feeds.summarize_ingested_files(ingested),
        [*file_stats, ("credit", "valid", "friday.txt", 0, 0, 1, 0.0)],
    )
    assert_rows(
        ingested.read("rows").select("party_id", "txn"),
        [("a", 2.0), ("a", 2.0), ("b", -1.0)],
    )
    assert_rows(
        ingested.read("quarantine").select("reason", "line"),
        [("blank", ""), ("too_few_fields", "b|y|3")],
    )
    assert ingested.notes["batch"] == 2


@pytest.mark.parametrize("files_per_feed", [1, 4])
def test_interrupted_backfill_resumes(
    spark, odd_tables, tmp_path, workspace, files_per_feed
):
    def build_job(credit_df, debit_df):
        return feeds.pair_totals(
            combine_feeds(credit_df, debit_df).where(is_valid_row())
        )

    names = ["credit_txns", "debit_txns"]
    archive = Tables(spark, str(tmp_path))
    output = workspace.output("live")
    for name in names:
        Tables(spark, odd_tables)[name].repartition(files_per_feed).write.parquet(
            archive.location(name).path
        )
    with pytest.raises(StreamingQueryException, match="power cut"):
        replay_feeds(
            archive,
            names,
            lambda *dfs: crashing_after_publishing(build_job(*dfs)),
            output,
            batches=2,
        )
    replayed = replay_feeds(archive, names, build_job, output, batches=2)
    assert_matches_sql(
        feeds.PAIR_TOTALS.read(replayed), streams_sql.STREAM_PAIR_TOTALS, odd_tables
    )
    assert replayed.notes["batch"] == 1


def test_compaction_keeps_latest_row_per_key(spark, workspace):
    table = KeyedTable("totals", ("key",), compact_after=2)
    output = workspace.output("live")
    for changes in ([(1, "a"), (2, "a")], [(2, "b"), (3, "b")], [(3, "c")], [(1, "d")]):
        with output.publish() as draft:
            assert_rows(
                table.upsert(draft, create_df(spark, changes, "key int, value string")),
                changes,
            )
    assert_rows(table.read(output.current()), [(1, "d"), (2, "b"), (3, "c")])
    assert_rows(
        table.read(
            output.current(), only=create_df(spark, [(1,), (1,), (9,)], "key int")
        ),
        [(1, "d")],
    )
    assert output.current().read("totals").count() == 4


def test_online_updates_match_dense_solution_after_crash(spark, landing, workspace):
    customers = {1: np.array([1.0, 0.0]), 3: np.array([0.5, 0.5])}
    brands = {1: np.array([0.5, 0.25]), 2: np.array([0.0, 1.0])}
    vectors = create_df(spark, customers.items(), "customer_factors"), create_df(
        spark, brands.items(), "brand_factors"
    )
    saved_model = FactorModel(*vectors, 2)
    id_maps = create_df(spark, [(1, "a"), (2, "b")], "party_map"), create_df(
        spark, [(1, "x"), (2, "y"), (3, "z")], "brand_map"
    )
    job = learning.update_factors_online(
        landing.stream, *id_maps, saved_model, ModelParams(rank=2), memory=4.0
    )
    output = workspace.output("live")
    landing.deliver(
        ("a", "x", 2.0, 1),
        ("a", "y", 1.0, 1),
        ("a", "z", 1.0, 1),
        ("b", "x", 1.0, 1),
        ("c", "x", 9.0, 1),
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        crashing_after_publishing(job).catch_up(output)
    landing.deliver(("a", "x", 4.0, 2), ("a", "y", -1.0, 2))
    live_model = learning.build_live_model(saved_model, job.catch_up(output))

    def solve_factor(
        prior: np.ndarray | None, fixed: dict, other_id: int, txn: float
    ) -> np.ndarray:
        gram = sum(np.outer(v, v) for v in fixed.values())
        other = fixed[other_id]
        rating = brute_force.log_rating(txn)
        base_lhs, base_rhs = (
            (gram, 0) if prior is None else (4 * gram, 4 * gram @ prior)
        )
        return np.linalg.solve(
            base_lhs + rating * np.outer(other, other) + 0.1 * np.eye(2),
            base_rhs + (1 + rating) * other,
        )

    updated_customers = customers | {
        1: solve_factor(customers[1], brands, 1, 6),
        2: solve_factor(None, brands, 1, 1),
    }
    updated_brands = brands | {
        1: solve_factor(brands[1], customers, 1, 6),
        3: solve_factor(None, customers, 1, 1),
    }
    for vectors, expected in (
        (live_model.customers, updated_customers),
        (live_model.brands, updated_brands),
    ):
        actual = collect_vectors(vectors)
        assert actual.keys() == expected.keys()
        assert all(
            actual[key] == pytest.approx(vector, abs=1e-5)
            for key, vector in expected.items()
        )


def test_online_learning_improves_validation_rank_regardless_of_file_layout(
    spark, medium_tables, tmp_path
):
    def train_online(data_dir: str) -> list[dict]:
        df = streams.stream_online_model_updates(spark, data_dir)
        return [
            collect_vectors(df.where(df.side == side).drop("side"))
            for side in ("customer", "brand")
        ]

    inputs = QueryInputs(spark, medium_tables)
    for name in ("party_map", "brand_map", "customer_factors", "brand_factors"):
        (tmp_path / f"{name}.parquet").symlink_to(inputs.location(name).path)
    for name in ("credit_txns", "debit_txns"):
        inputs[name].where(is_train()).repartition(5).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    customers, brands = train_online(medium_tables)
    for one_file, five_files in zip((customers, brands), train_online(str(tmp_path))):
        assert one_file.keys() == five_files.keys()
        assert all(
            np.allclose(five_files[key], vector, rtol=1e-5, atol=1e-7)
            for key, vector in one_file.items()
        )

    validation_sql = """SELECT DISTINCT cust_id, brand_id FROM credit_txns
        JOIN party_map USING (party_id) JOIN brand_map USING (brand) WHERE split = 'valid'"""
    saved = collect_vectors(inputs.model.customers), collect_vectors(
        inputs.selected_model.brands
    )
    live = [
        {key: vectors[key] for key in saved_vectors}
        for vectors, saved_vectors in zip((customers, brands), saved)
    ]
    before, after = (
        brute_force.mean_rank(*model, sql_rows(validation_sql, medium_tables), 1)
        for model in (saved, live)
    )
    assert after[0] == before[0] and after[1] < before[1]


@pytest.mark.parametrize("kind", ["qualification", "offers", "learning"])
def test_single_row_batch_does_not_shuffle_stored_tables(
    spark, landing, workspace, kind
):
    def write_table(rows, name: str):
        return workspace.output(name).replace(name, create_df(spark, rows, name))

    id_maps = write_table([(n, str(n)) for n in range(2000)], "party_map"), write_table(
        enumerate("xyz"), "brand_map"
    )
    if kind == "qualification":
        job = feeds.customer_qualification(landing.stream, threshold=1)
    elif kind == "offers":
        rankings_df = write_table(
            [(n, pos, pos) for n in range(2000) for pos in range(3)], "saved_rankings"
        )
        job = offers.refresh_offers(landing.stream, rankings_df, *id_maps)
    else:
        vectors = [
            write_table([(n, [1.0]) for n in range(2000)], name)
            for name in ("customer_factors", "brand_factors")
        ]
        job = learning.update_factors_online(
            landing.stream, *id_maps, FactorModel(*vectors, 1), ModelParams(rank=1)
        )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for brand in "xy":
            landing.deliver(*[(str(n), brand, 1.0, 1) for n in range(2000)])
            job.catch_up(workspace.output("live"), state_partitions=2)
        landing.deliver(("7", "z", 1.0, 2))
        with shuffles_of_writes() as shuffled_row_counts:
            job.catch_up(workspace.output("live"))
    assert 0 < sum(shuffled_row_counts) < 100


def test_online_updates_retain_all_saved_vectors_and_leave_unseen_ones_unchanged(
    spark, odd_tables
):
    inputs = QueryInputs(spark, odd_tables)
    actual = {
        (row.side, row.id): row
        for row in streams.stream_online_model_updates(spark, odd_tables).collect()
    }
    assert all(
        len(row.features) == 16 and np.isfinite(row.features).all()
        for row in actual.values()
    )
    for side, vectors_df in (
        ("customer", inputs.model.customers),
        ("brand", inputs.model.brands),
    ):
        for id_, vector in collect_vectors(vectors_df).items():
            assert (actual[side, id_].live_ratings == 0) == (
                actual[side, id_].features == vector.tolist()
            )
