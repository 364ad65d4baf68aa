"""Access to the stored tables in the input formats that the jobs expect."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from brandwise.config import FEEDS, AllowListFile, FeedFiles
from brandwise.model import FactorModel
from brandwise.operators.encoding import combine_feeds, is_valid_row
from brandwise.operators.filters import select_brands
from brandwise.operators.placements import get_selected_purchases
from brandwise.session import with_recommended_settings
from brandwise.sources.allow_list import (
    parse_allow_list,
    read_allow_list,
    write_allow_list,
)
from brandwise.sources.feed_files import write_feed_files
from brandwise.sources.model_store import save_model
from brandwise.sources.outputs import Output, Version, Workspace
from brandwise.sources.tables import Tables


class QueryInputs(Tables):
    """A single query's inputs, read from a folder of tables, and a new workspace for its outputs."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(with_recommended_settings(spark), folder)

    @cached_property
    def workspace(self) -> Workspace:
        """The workspace that the query writes its outputs to."""
        return Workspace.fresh(self.spark, "workspace")

    def output(self, name: str) -> Output:
        """Return the named output in the query's workspace."""
        return self.workspace.output(name)

    @cached_property
    def matrix(self) -> DataFrame:
        """The stored purchase matrix, unfiltered."""
        return self["interactions"]

    @cached_property
    def feed_rows(self) -> DataFrame:
        """The union of the typed credit and debit feeds."""
        return combine_feeds(self["credit_txns"], self["debit_txns"])

    @cached_property
    def usable_rows(self) -> DataFrame:
        """The typed rows that have a party id, a brand and a finite transaction count."""
        return self.feed_rows.where(is_valid_row())

    @cached_property
    def selected(self) -> DataFrame:
        """The ids of the allow-listed brands."""
        return select_brands(self["brand_map"], parse_allow_list(self["allow_list"]))

    @cached_property
    def purchases(self) -> DataFrame:
        """The allow-listed brands that each customer bought in the training and validation splits."""
        return get_selected_purchases(self.matrix, self.selected)

    @cached_property
    def model(self) -> FactorModel:
        """The factor model built from the stored customer and brand vectors."""
        return FactorModel.from_vectors(self["customer_factors"], self["brand_factors"])

    @cached_property
    def selected_model(self) -> FactorModel:
        """The stored model with all customers and only the allow-listed brands."""
        return self.model.for_brands(self.selected)

    @cached_property
    def saved_model(self) -> Version:
        """The stored model, saved as a model folder in the workspace."""
        return save_model(self.model, self.output("stored_model"))

    @cached_property
    def feed_files(self) -> FeedFiles:
        """The raw extract, written as text files."""
        return self.unpack_feeds(FEEDS)

    def unpack_feeds(self, feeds: Sequence[str]) -> FeedFiles:
        """Write the given feeds of the raw extract as text files, matching their delivery format."""
        return write_feed_files(
            self["feed_lines"].where(col("feed").isin(*feeds)),
            self.workspace.root / "feeds",
        )

    @cached_property
    def allow_list_file(self) -> AllowListFile:
        """The allow-list, written as a text file."""
        return write_allow_list(self["allow_list"], self.workspace.root / "allow_list")

    @cached_property
    def names_from_file(self) -> DataFrame:
        """The brand names read from the allow-list file."""
        return read_allow_list(self.spark, self.allow_list_file)
