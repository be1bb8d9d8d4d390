"""Mix sources to target weights under a token budget using only DataFrame operations.

The budget is allocated top-down over a tree of domain, language and source. Each node is capped at
its subtree's capacity. Any shortfall is redistributed to its siblings first, and to its ancestors'
siblings only once those are exhausted too. Each leaf then samples its documents in seeded order,
epoch after epoch, until its budget is spent.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.frames import WORD_PATTERN, document_key, stored_steps
from ordertide.operators.skew import broadcast_if_small

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixConfig:
    """Target composition of a data mix.

    ``domains`` maps each source to its domain; unmapped sources go to ``other_domain``. ``weights``
    maps a level to the weights of its values, which are relative to their siblings. Unlisted
    values, including null, default to 1, and a weight of 0 excludes a branch. No document is used
    more than ``max_epochs`` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    other_domain: str = "other"
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if self.weights.keys() - set(LEVELS):
            raise ValueError(f"Weights can be given only for {LEVELS}")
        if any(
            weight < 0 for level in self.weights.values() for weight in level.values()
        ):
            raise ValueError("Weights cannot be negative")


def mix_sources(
    documents: DataFrame,
    config: MixConfig,
    budget: int | float,
    token_count: Column | None = None,
) -> DataFrame:
    """Return one row per sampled document and epoch, adding ``domain``, ``tokens`` and ``epoch``.

    ``budget`` is a number of tokens or, as a float, a multiple of the corpus size. ``token_count``
    gives a document's size and defaults to its word count. Documents are never split: the one that
    crosses a leaf's budget is included if at least half of it fits. Null and blank texts have no
    tokens and are never sampled. A null language or source forms its own branch. Rows with the same
    id and text are counted separately but sampled together. Other columns pass through unless an
    added column replaces them. No text is shuffled unless there are too many leaves to broadcast.
    """
    token_count = (
        F.regexp_count("text", F.lit(WORD_PATTERN))
        if token_count is None
        else token_count
    )
    domain = _lookup_or_default(config.domains, F.col("source"), config.other_domain)
    rows = documents.select(
        F.struct("*").alias("row"),
        F.struct(domain.alias("domain"), "lang", "source").alias("leaf"),
        document_key().alias("document"),
        F.greatest(token_count.cast("long"), F.lit(0)).alias("tokens"),
    )
    with stored_steps(documents.sparkSession) as store:
        doc_sizes = store(rows.drop("row")).filter("tokens > 0")
        leaf_aggs = F.sum("tokens").alias("supply"), F.count("*").alias("documents")
        budgets = allocate_token_budgets(
            store(doc_sizes.groupBy("leaf").agg(*leaf_aggs)), config, budget
        )
        cutoffs = broadcast_if_small(
            _compute_sampling_cutoffs(doc_sizes, budgets, config.seed)
        )

    in_last_epoch = F.coalesce(
        _sampling_key(config.seed) <= F.col("cutoff"), F.lit(False)
    )
    num_repeats = (F.col("epochs") + in_last_epoch.cast("long")).cast("int")
    tokens_per_epoch = F.filter(
        F.array_repeat("tokens", num_repeats), lambda count: count > 0
    )
    output_row = (
        F.col("row")
        .withField("domain", F.col("leaf.domain"))
        .withField("tokens", F.col("tokens"))
        .withField("epoch", F.col("epoch"))
    )
    return (
        rows.join(cutoffs, "leaf")
        .select("row", "leaf", F.posexplode(tokens_per_epoch).alias("epoch", "tokens"))
        .select(output_row.alias("row"))
        .select("row.*")
    )


def allocate_token_budgets(
    leaves: DataFrame, config: MixConfig, budget: int | float
) -> DataFrame:
    """Add an integer token ``budget`` to each ``leaf``, given its tokens per epoch (``supply``).

    The budgets sum to ``budget``, or to the total capacity the config allows if that is smaller.
    """

    def node_path(depth: int) -> Column:
        return F.struct(
            F.lit(0).alias("root"), *(f"leaf.{level}" for level in LEVELS[:depth])
        )

    weights = [
        _lookup_or_default(config.weights.get(level, {}), F.col(f"leaf.{level}"), 1.0)
        for level in LEVELS
    ]
    capacity = F.when(
        F.least(*weights) > 0, F.col("supply") * config.max_epochs
    ).otherwise(0)
    total_budget = (
        F.floor(F.sum("supply") * budget)
        if isinstance(budget, float)
        else F.lit(budget)
    )
    nodes = leaves.groupBy(node_path(0).alias("node")).agg(
        total_budget.cast("long").alias("budget")
    )
    for depth, weight in enumerate(weights):
        keys = (
            node_path(depth).alias("parent"),
            node_path(depth + 1).alias("node"),
            weight.alias("weight"),
        )
        children = leaves.groupBy(*keys).agg(F.sum(capacity).alias("capacity"))
        parents = nodes.withColumnRenamed("node", "parent")
        nodes = _split_parent_budget(
            children.filter("capacity > 0").join(parents, "parent")
        )
    leaf_budgets = leaves.withColumn("node", node_path(len(LEVELS))).join(
        nodes, "node", "left"
    )
    return leaf_budgets.select(*leaves.columns, F.zeroifnull("budget").alias("budget"))


def _lookup_or_default(
    mapping: Mapping[str, object], key: Column, default: object
) -> Column:
    if not mapping:
        return F.lit(default)
    lookup_map = F.create_map(
        *(F.lit(part) for pair in mapping.items() for part in pair)
    )
    return F.coalesce(F.try_element_at(lookup_map, key), F.lit(default))


def _split_parent_budget(children: DataFrame) -> DataFrame:
    """Split each parent's ``budget`` among its children by weight, capped at their capacity.

    Uses weighted max-min fairness. In order of capacity per unit weight, a child is saturated if
    its share of the remaining budget reaches its capacity. The unsaturated children split the rest,
    with cumulative rounding to preserve the total.
    """
    sibling_window = Window.partitionBy("parent")
    saturation_window = sibling_window.orderBy(
        F.col("capacity") / F.col("weight"), "node"
    )
    budget = F.col("budget")
    capacity = F.col("capacity")
    weight = F.col("weight")
    remaining_budget = budget - F.sum(capacity).over(saturation_window) + capacity
    remaining_weight = (
        F.sum(weight).over(sibling_window)
        - F.sum(weight).over(saturation_window)
        + weight
    )
    is_saturated = F.col("is_dry")
    unsaturated_budget = budget - F.sum(
        F.when(is_saturated, capacity).otherwise(0)
    ).over(sibling_window)
    cumulative_share = F.round(
        unsaturated_budget
        * F.try_divide("running", F.max("running").over(sibling_window))
    )
    share = F.col("up_to_here") - F.lag("up_to_here", default=0).over(saturation_window)
    allocation = F.when(is_saturated, capacity).otherwise(F.least(share, capacity))
    return (
        children.withColumn(
            "is_dry", capacity * remaining_weight <= remaining_budget * weight
        )
        .withColumn(
            "running",
            F.sum(F.when(is_saturated, 0).otherwise(weight)).over(saturation_window),
        )
        .withColumn("up_to_here", cumulative_share.cast("long"))
        .select("node", allocation.alias("budget"))
    )


def _sampling_key(seed: int) -> Column:
    """Return the seeded sort key of a document within its leaf's final, partial epoch."""
    return F.shiftrightunsigned(F.xxhash64("document", "epochs", F.lit(seed)), 1)


def _compute_sampling_cutoffs(
    doc_sizes: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Return each leaf's number of full ``epochs`` and the sampling key ``cutoff`` for the next.

    A leaf of n documents is split into about sqrt(n) key ranges. Their token totals identify the
    range in which the budget runs out, so only that range needs to be sorted.
    """
    sampling_plans = broadcast_if_small(
        budgets.select(
            "leaf",
            F.expr("budget div supply").alias("epochs"),
            F.expr("budget % supply").alias("rest"),
            F.expr("63 - int(log2(documents) / 2)").alias("shift"),
        )
    )
    keyed_docs = (
        doc_sizes.join(sampling_plans, "leaf")
        .withColumn("draw", _sampling_key(seed))
        .withColumn("range", F.expr("shiftleft(shiftright(draw, shift), shift)"))
    )
    boundary_ranges = _with_remaining_budget(
        keyed_docs, ["leaf", "rest"], "range"
    ).filter("0 < room AND room <= tokens")
    boundary_docs = keyed_docs.drop("rest").join(
        broadcast_if_small(boundary_ranges.selectExpr("leaf", "range", "room AS rest")),
        ["leaf", "range"],
    )
    max_sampled_key = F.max(F.when(F.expr("2 * room >= tokens"), F.col("draw")))
    cutoffs = (
        _with_remaining_budget(boundary_docs, ["leaf", "range", "rest"], "draw")
        .groupBy("leaf", "range")
        .agg(F.coalesce(max_sampled_key, F.col("range") - 1).alias("cutoff"))
    )
    return sampling_plans.join(cutoffs, "leaf", "left").select(
        "leaf", "epochs", "cutoff"
    )


def _with_remaining_budget(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Sum ``tokens`` by ``order_col`` and add ``room``, the leaf budget left before each group."""
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - F.col("tokens")
    totals = df.groupBy(*keys, order_col).agg(F.sum("tokens").alias("tokens"))
    return totals.withColumn("room", F.col("rest") - preceding_tokens)
