"""Configuration classes and shared constants for the recommender."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass

TRAIN, VALID = "train", "valid"
SPLITS = (TRAIN, VALID)

CREDIT, DEBIT = "credit", "debit"
FEEDS = (CREDIT, DEBIT)

SEPARATOR = "|"

# Top-N cutoffs at which hit rates are reported.
CUTOFFS = (1, 3, 5, 8, 10, 12, 15, 20, 30, 50, 100, 200)

# Transaction counts are converted to ratings as ln(1 + RATING_SCALE * count).
RATING_SCALE = 10_000


@dataclass(frozen=True)
class FeedFiles:
    """Input paths of the raw credit and debit feeds: one file, directory or glob per feed and split."""

    credit_train: str
    credit_valid: str
    debit_train: str
    debit_valid: str
    separator: str = SEPARATOR

    def inputs(self) -> list[tuple[str, str, str]]:
        """Return the four inputs as (feed, split, path) tuples."""
        return [
            (feed, split, getattr(self, f"{feed}_{split}"))
            for feed in FEEDS
            for split in SPLITS
        ]


@dataclass(frozen=True)
class AllowListFile:
    """A manually maintained text file of brands to promote, one ``group<separator>brand`` per line."""

    path: str
    separator: str = SEPARATOR


@dataclass(frozen=True)
class MatrixFiles:
    """Paths of a purchase matrix stored as delimited text (one file or directory per split) and its brand id map."""

    train: str
    valid: str
    brand_map: str
    separator: str = SEPARATOR


@dataclass(frozen=True)
class PreparationRules:
    """Rules for filtering the customers and brands in the matrix.

    A brand must have more than ``brand_threshold`` training transactions, or be on the allow-list. A customer must
    then have more than ``customer_threshold`` training brands. Only names in the training split of ``id_feeds`` are
    assigned ids. With ``strict``, a malformed line fails the run instead of only being quarantined.
    """

    brand_threshold: float = 7
    customer_threshold: int = 1
    id_feeds: tuple[str, ...] = (CREDIT,)
    strict: bool = False

    def __post_init__(self) -> None:
        if not self.id_feeds or not set(self.id_feeds) <= set(FEEDS):
            raise ValueError(
                f"id_feeds must name at least one of {FEEDS}, got {self.id_feeds}"
            )


@dataclass(frozen=True)
class ModelParams:
    """Hyperparameters for implicit-feedback alternating least squares (Hu, Koren and Volinsky, 2008)."""

    rank: int = 16
    iterations: int = 10
    reg_lambda: float = 0.1
    alpha: float = 1.0
    seed: int = 17

    def __post_init__(self) -> None:
        if (
            self.rank < 1
            or self.iterations < 1
            or self.reg_lambda <= 0
            or self.alpha < 0
        ):
            raise ValueError(
                f"rank, iterations and reg_lambda must be positive and alpha not negative: {self}"
            )


@dataclass(frozen=True)
class EvaluationRules:
    """Settings for ranking evaluation.

    ``favourites_first`` reverses the purchase-history baseline, which by default ranks the least purchased brand first.
    ``all_rate_needs_repeat`` excludes customers who bought only new brands from the overall hit rate.
    """

    cutoffs: tuple[int, ...] = CUTOFFS
    favourites_first: bool = False
    all_rate_needs_repeat: bool = True

    def __post_init__(self) -> None:
        if (
            not self.cutoffs
            or min(self.cutoffs) < 1
            or len(set(self.cutoffs)) != len(self.cutoffs)
        ):
            raise ValueError(
                f"cutoffs must be distinct positive list lengths, got {self.cutoffs}"
            )


@dataclass(frozen=True)
class Settings:
    """Configuration for all pipeline stages, from the raw feeds to the scorecard."""

    feeds: FeedFiles
    allow_list: AllowListFile
    workspace: str
    preparation: PreparationRules = PreparationRules()
    model: ModelParams = ModelParams()
    evaluation: EvaluationRules = EvaluationRules()

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Parse TOML settings whose section names match the fields of this class."""
        sections = {
            "feeds": FeedFiles,
            "allow_list": AllowListFile,
            "preparation": PreparationRules,
            "model": ModelParams,
            "evaluation": EvaluationRules,
        }
        values = tomllib.loads(text)
        for name in sections.keys() & values.keys():
            fields = {
                key: tuple(v) if isinstance(v, list) else v
                for key, v in values[name].items()
            }
            values[name] = sections[name](**fields)
        return cls(**values)
