"""Mixing sources to target weights by hierarchical budgeting, in built-in expressions alone.

Documents hang in a tree, such as domain, language and source. A token budget flows down from the root, split by the
weights of each node's children. A child that cannot supply its share gives what it has, and its siblings make up the
rest; only what they all lack falls to the siblings of their parent. Each leaf then reads its documents in a freshly
shuffled order for every epoch, and stops when its budget is met.

Only ids and token counts are sorted. A leaf's selection comes down to a number of whole epochs and one cut-off hash,
so the documents themselves are chosen where they lie.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    regexp_count,
    sequence,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from brandwise.functions.numbers import floor_div, total
from brandwise.llm.frames import (
    WORD_PATTERN,
    LookupTable,
    unique_column_name,
    materialize,
    text_or_empty,
)


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the tree: what names a document's node, and the weights of nodes against their siblings.

    Names that are not listed, null among them, weigh ``otherwise``. Weight 0 leaves a node out altogether.
    """

    key: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    otherwise: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf
            for weight in (*self.weights.values(), self.otherwise)
        ):
            raise ValueError("weights must be finite and not negative")

    def weight_of(self, name: Column) -> Column:
        """The weight of the node of that name."""
        return mapped(
            name,
            {listed: float(weight) for listed, weight in self.weights.items()},
            float(self.otherwise),
        )


@dataclass(frozen=True)
class MixtureConfig:
    """The tree from its top level down, and the budget: ``tokens``, or else ``share`` times the corpus's tokens."""

    levels: Sequence[MixtureLevel]
    share: float = 1.0
    tokens: int | None = None
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.levels
            or self.max_epochs < 1
            or self.share < 0
            or (self.tokens or 0) < 0
        ):
            raise ValueError(
                "a recipe needs a level, an epoch and a budget that is not negative"
            )


@dataclass(frozen=True)
class Mixture:
    """The selected ``documents``, and the ``budgets`` of the leaves as (path, docs, tokens, budget)."""

    documents: DataFrame
    budgets: DataFrame


def mapped(name: Column, values: Mapping[str, object], otherwise: object) -> Column:
    """The value listed for a name."""
    if not values:
        return lit(otherwise)
    listed = create_map(*(lit(part) for entry in values.items() for part in entry))
    return coalesce(listed[name], lit(otherwise))


def mix_sources(
    docs: DataFrame, recipe: MixtureConfig, tokens: Column | None = None
) -> Mixture:
    """Select documents to a recipe: each row of ``docs`` once for every ``epoch``, from 0, in which it is read.

    ``tokens`` counts a document's tokens; by default its words, over the whole text. Documents are never cut, so a
    leaf exceeds its budget by less than its last one. If the corpus cannot fill the budget, everything is read
    ``max_epochs`` times. Documents without tokens, as with a null or empty text, are never selected. A null name is
    a node like any other. Rows are ordered by a hash of their id, or of their text if they have no id; rows that tie,
    as repeated ones do, are taken or left together. The result does not depend on how the input is partitioned.
    Other columns pass through, and no rows give no rows.
    """
    tokens = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)) if tokens is None else tokens
    ).cast("bigint")
    keys = [
        col(level.key) if isinstance(level.key, str) else level.key
        for level in recipe.levels
    ]
    path = array(*(key.cast("string") for key in keys))
    identity = coalesce(col("doc_id").cast("bigint"), xxhash64(text_or_empty()))

    sized = docs.select(
        path.alias("path"),
        identity.alias("identity"),
        greatest(tokens, lit(0)).alias("tokens"),
    )
    sizes = materialize(sized, "token-counts", tokens=total("tokens"))
    budget = (
        recipe.share * sizes.measured["tokens"]
        if recipe.tokens is None
        else recipe.tokens
    )
    leaf = unique_column_name(docs, "leaf")
    plan = unique_column_name(docs, "plan")
    with sizes:
        counted = sizes.rows.where(col("tokens") > 0)
        budgets = materialize(
            _compute_leaf_budgets(counted, recipe, budget), "budgets"
        ).rows
        cutoffs = _compute_sampling_cutoffs(counted, budgets, recipe.seed).select(
            "path", struct("epochs", "last_draw")
        )
        plans = LookupTable(
            cutoffs.toDF(leaf, plan), "cutoffs", _estimate_path_bytes(leaf)
        )

    whole_epochs = col(plan)["epochs"]
    last_draw = col(plan)["last_draw"]
    reads = whole_epochs + when(
        _sampling_hash(identity, whole_epochs, recipe.seed) <= last_draw, 1
    ).otherwise(0)
    epochs = when((reads > 0) & (tokens > 0), sequence(lit(0), reads - 1))
    selected = plans.joined_to(docs.withColumn(leaf, path), leaf).withColumn(
        plan, explode(epochs)
    )
    return Mixture(
        selected.drop(leaf, "epoch").withColumnRenamed(plan, "epoch"), budgets
    )


def _compute_leaf_budgets(
    counted: DataFrame, recipe: MixtureConfig, budget: float
) -> DataFrame:
    leaves = counted.groupBy("path").agg(
        count("*").alias("docs"), F.sum("tokens").alias("tokens")
    )
    weights = [
        level.weight_of(col("path")[depth]) for depth, level in enumerate(recipe.levels)
    ]
    leaves = materialize(leaves.where(array_min(array(*weights)) > 0), "leaves").rows
    parents = None
    for depth, weight in enumerate(weights):
        nodes = leaves.groupBy(F.slice("path", 1, depth + 1).alias("path"))
        nodes = nodes.agg((F.sum("tokens") * recipe.max_epochs).alias("supply"))
        nodes = nodes.withColumns(
            {"parent": F.slice("path", 1, depth), "weight": weight}
        )
        funded = (
            nodes.withColumn("funds", lit(float(budget)))
            if parents is None
            else nodes.join(parents, "parent")
        )
        parents = _allocate_sibling_budgets(funded).toDF("parent", "funds")
    budgets = parents.select(
        col("parent").alias("path"), F.round("funds").cast("bigint").alias("budget")
    )
    return leaves.join(budgets, "path")


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """(path, budget), by water-filling: each sibling gets the same tokens per weight, or all that it has.

    Siblings run dry in order of supply per weight. Supposing that those before some sibling have run dry gives the
    others a rate; no wrong supposition gives a higher rate than the right one.
    """
    siblings = Window.partitionBy("parent")
    depth_of_supply = col("supply") / col("weight")
    driest_first = siblings.orderBy(depth_of_supply, "path").rowsBetween(
        Window.unboundedPreceding, 0
    )
    driest_last = siblings.orderBy(depth_of_supply.desc(), desc("path")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    left_over = col("funds") - (F.sum("supply").over(driest_first) - col("supply"))
    rated = nodes.withColumn("rate", left_over / F.sum("weight").over(driest_last))
    return rated.select(
        "path", least("supply", F.max("rate").over(siblings) * col("weight"))
    )


def _compute_sampling_cutoffs(
    counted: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """(path, epochs, last_draw): a leaf's whole epochs, and the draw at which the next one stops, if it starts.

    A leaf of n documents is cut into about sqrt(n) ranges of draws. Their totals show in which range the budget runs
    out, and only that one is sorted.
    """
    partial = budgets.select(
        "path",
        floor_div(col("budget"), col("tokens")).cast("int").alias("epochs"),
        (col("budget") % col("tokens")).alias("wanted"),
        ceil(sqrt("docs")).alias("ranges"),
    )
    drawn = LookupTable(partial, "epochs", _estimate_path_bytes("path")).joined_to(
        counted, "path"
    )
    drawn = drawn.withColumn(
        "draw", _sampling_hash(col("identity"), col("epochs"), seed)
    )
    drawn = drawn.withColumn("range", floor(col("draw") / 2.0**64 * col("ranges")))
    last_ranges = LookupTable(
        _find_budget_boundary(drawn, "range"),
        "last-ranges",
        _estimate_path_bytes("path"),
    )
    last_draws = _find_budget_boundary(
        last_ranges.joined_to(drawn.drop("wanted"), ["path", "range"]), "draw"
    )
    return partial.join(
        last_draws.select("path", col("draw").alias("last_draw")), "path", "left"
    )


def _find_budget_boundary(rows: DataFrame, order: str) -> DataFrame:
    """(path, order, wanted): the step at which a leaf's tokens reach ``wanted``, and what was lacking before it."""
    steps = rows.groupBy("path", "wanted", order).agg(F.sum("tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.partitionBy("path").orderBy(order)) - col(
        "tokens"
    )
    lacking = steps.withColumn("wanted", col("wanted") - before)
    return lacking.where(col("wanted").between(1, col("tokens"))).select(
        "path", order, "wanted"
    )


def _sampling_hash(identity: Column, epoch: Column, seed: int) -> Column:
    return xxhash64(identity, epoch, lit(seed))


def _estimate_path_bytes(path: str) -> Column:
    return 96 + 16 * size(path) + octet_length(concat_ws("", path))
