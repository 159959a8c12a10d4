"""Build a weighted training mixture by hierarchical token budget allocation, without Python UDFs.

The token budget is allocated top-down through a tree, typically domain, language and source. Each
node splits its budget among its children by weight, capped at what each subtree can supply in
``max_epochs`` epochs. A child's shortfall is redistributed to its siblings, and to the siblings of
an ancestor only once those are exhausted. Each leaf then orders its documents by a seeded hash per
epoch and selects the prefix of that sequence whose token count is closest to its budget.

The tree stays in a DataFrame, so sources can have high cardinality, such as one per web host. Each
leaf's prefix is represented by a single cutoff, so selection is a filter and never sorts the texts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterworks.llm.columns import WORD_PATTERN, document_key, pack, unpack
from rosterworks.llm.storage import stored
from rosterworks.scaling.joins import join_null_safe, lookup_join
from rosterworks.scaling.ordering import SlicedWindow, sum_preceding


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the tree: its label column and each label's weight relative to its siblings.

    Unlisted labels, including null, use the default weight.
    """

    label: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0

    def __post_init__(self):
        if min([self.default_weight, *self.weights.values()]) < 0:
            raise ValueError("weights can't be negative")

    def as_text(self) -> Column:
        return (F.col(self.label) if isinstance(self.label, str) else self.label).cast(
            "string"
        )

    def weight_of(self, label_col: str) -> Column:
        pairs = [
            (F.lit(name), F.lit(float(weight))) for name, weight in self.weights.items()
        ]
        weight_map = F.create_map(*[item for pair in pairs for item in pair])
        label_weight = F.try_element_at(
            weight_map.cast("map<string, double>"), F.col(label_col)
        )
        return F.coalesce(label_weight, F.lit(float(self.default_weight)))


class Mixture:
    """The token budgets and sampled documents of a training mixture.

    ``total_tokens`` defaults to the corpus size, and ``tokens`` to each text's word count. If the
    tree cannot supply the requested total, all available tokens are used.

    A null label forms its own branch. A branch with weight 0 gets no budget, even if all others are
    exhausted, and the weight of a label with no documents is redistributed to its siblings.
    Documents without tokens, such as null and empty texts, are never sampled. Documents are never
    truncated, and rows that share an id within a leaf are sampled together.
    """

    def __init__(
        self,
        documents: DataFrame,
        levels: Sequence[MixtureLevel],
        total_tokens: int | None = None,
        max_epochs: float = 1,
        seed: int = 0,
        tokens: Column | None = None,
    ):
        if max_epochs <= 0 or (total_tokens or 0) < 0:
            raise ValueError(
                "the epochs must be positive, and the total can't be negative"
            )
        tokens = (
            F.regexp_count("text", F.lit(WORD_PATTERN)) if tokens is None else tokens
        )
        self._levels = {
            f"level_{depth}": level for depth, level in enumerate(levels, 1)
        }
        self._leaf = list(self._levels)
        self._seed = seed
        labels = {name: level.as_text() for name, level in self._levels.items()}
        self._documents = pack(
            documents, key=document_key(), tokens=tokens.cast("long"), **labels
        ).select("key", "tokens", *labels, "row")
        self._sizes = stored(self._documents.drop("row")).filter("tokens > 0")
        self._budgets = stored(self._allocate(total_tokens, max_epochs))

    def budgets(self) -> DataFrame:
        """Return one row per leaf: ``level_1`` etc., ``n_documents``, ``tokens`` and ``budget``."""
        return self._budgets

    def documents(self) -> DataFrame:
        """Return one row per sampled document and zero-based ``epoch``, with its ``n_tokens``.

        Sort an epoch's rows by ``epoch_order`` to get its seeded order.
        """
        plan = self._budgets.selectExpr(
            *self._leaf,
            "n_documents",
            "budget DIV tokens AS epochs",
            "budget % tokens AS rest",
        )
        plan = stored(
            join_null_safe(plan, self._cut_offs(plan), self._leaf).drop("rest")
        )
        joined = lookup_join(
            self._documents, plan, self._leaf, "inner", counted_in="n_documents"
        )
        in_partial_epoch = self._order_in(F.col("epochs")) <= F.col("cut_off")
        copies = F.col("epochs") + F.when(in_partial_epoch, 1).otherwise(0)
        epochs = F.when(
            (copies > 0) & (F.col("tokens") > 0), F.sequence(F.lit(0), copies - 1)
        )
        sampled = joined.withColumn("epoch", F.explode(epochs))
        with_order = sampled.withColumn("epoch_order", self._order_in(F.col("epoch")))
        renamed = with_order.withColumnRenamed("tokens", "n_tokens")
        return unpack(renamed, "epoch", "epoch_order", "n_tokens")

    def _order_in(self, epoch: Column) -> Column:
        return F.xxhash64(F.lit(self._seed), epoch, "key")

    def _allocate(self, total_tokens: int | None, max_epochs: float) -> DataFrame:
        weights = [level.weight_of(name) for name, level in self._levels.items()]
        has_weight = F.array_min(F.array(*weights)) > 0
        leaves = stored(
            self._sizes.groupBy(F.lit(True).alias("root"), *self._leaf)
            .agg(F.count("*").alias("n_documents"), F.sum("tokens").alias("tokens"))
            .withColumn(
                "supply", F.floor(F.col("tokens") * max_epochs) * has_weight.cast("int")
            )
        )
        total = F.sum("tokens") if total_tokens is None else F.lit(total_tokens)
        budgets = leaves.groupBy("root").agg(total.alias("budget"))
        path = ["root"]
        for name, weight in zip(self._leaf, weights):
            children = leaves.groupBy(*path, name).agg(
                *[
                    F.sum(column).alias(column)
                    for column in ("n_documents", "tokens", "supply")
                ]
            )
            budgets = _allocate_budget(
                budgets, children.withColumn("weight", weight), path
            )
            path = [*path, name]
        rounded_budget = F.round("budget").cast("long").alias("budget")
        return budgets.select(*self._leaf, "n_documents", "tokens", rounded_budget)

    def _cut_offs(self, plan: DataFrame) -> DataFrame:
        """Return the sort key of the last document sampled in each leaf's partial epoch."""
        partial_epochs = plan.filter("rest > 0")
        token_counts = stored(
            lookup_join(
                self._sizes,
                partial_epochs,
                self._leaf,
                "inner",
                counted_in="n_documents",
            )
            .groupBy(
                *self._leaf, "rest", self._order_in(F.col("epochs")).alias("place")
            )
            .agg(F.sum("tokens").alias("tokens"))
        )
        window = SlicedWindow(token_counts, self._leaf, ["place"])
        return (
            window.add(token_counts, before=sum_preceding(F.col("tokens")))
            .filter("2 * before + tokens <= 2 * rest")
            .groupBy(*self._leaf)
            .agg(F.max("place").alias("cut_off"))
        )


def _allocate_budget(
    parents: DataFrame, children: DataFrame, parent_key: list[str]
) -> DataFrame:
    """Allocate ``min(supply, rate * weight)`` per child, at the rate that spends the parent budget.

    Children are exhausted in order of their supply-to-weight ratio. Assuming that a given prefix of
    them is exhausted yields a candidate rate, and the actual rate is the maximum over all prefixes.
    Children with equal ratios are aggregated first, so the window runs over distinct ratios rather
    than all sources.
    """
    by_ratio = Window.partitionBy(*parent_key).orderBy("ratio")
    preceding_supply = F.sum("supply").over(by_ratio) - F.col("supply")
    remaining_weight = F.sum("weight").over(
        Window.partitionBy(*parent_key).orderBy(F.desc("ratio"))
    )
    ratio_totals = (
        children.filter("supply > 0")
        .groupBy(*parent_key, F.try_divide("supply", "weight").alias("ratio"))
        .agg(F.sum("supply").alias("supply"), F.sum("weight").alias("weight"))
    )
    rates = (
        join_null_safe(ratio_totals, parents.select(*parent_key, "budget"), parent_key)
        .withColumn("rate", (F.col("budget") - preceding_supply) / remaining_weight)
        .groupBy(*parent_key)
        .agg(F.max("rate").alias("rate"))
    )
    allocation = F.least("supply", F.zeroifnull("rate") * F.col("weight"))
    return join_null_safe(children, rates, parent_key).withColumn("budget", allocation)
