"""Tests for token budgets (hand-computed) and document sampling (against a per-leaf sort)."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ordertide.llm.mixing import MixConfig, allocate_token_budgets, mix_sources
from tests.llm.corpora import documents, with_conflicting_columns
from tests.rows import make_df, values

RECIPE = MixConfig(
    domains={"novels": "books"},
    other_domain="web",
    weights={
        "domain": {"web": 3, "books": 1},
        "lang": {"en": 2},
        "source": {"spam": 0},
    },
)
LEAF_SCHEMA = "leaf struct<domain string, lang string, source string>, supply long"


def compute_leaf_budgets(spark, supplies, budget, config=RECIPE):
    budgets_df = allocate_token_budgets(
        make_df(spark, LEAF_SCHEMA, supplies.items()), config, budget
    )
    budget_by_leaf = {tuple(row.leaf): row.budget for row in budgets_df.collect()}
    return [budget_by_leaf[leaf] for leaf in supplies]


@pytest.mark.parametrize(
    ("supplies", "expected"),
    [
        ((900, 900, 900, 900), [300, 300, 300, 300, 0]),
        ((100, 900, 900, 900), [100, 500, 300, 300, 0]),
        ((100, 200, 900, 900), [100, 200, 600, 300, 0]),
        ((100, 200, 250, 900), [100, 200, 250, 650, 0]),
        ((100, 200, 250, 350), [100, 200, 250, 350, 0]),
    ],
    ids=["plenty", "to sibling", "to other language", "to other domain", "all short"],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, supplies, expected
):
    leaves = [("web", "en", "news"), ("web", "en", "blogs"), ("web", None, "news")]
    leaves += [("books", "en", "novels"), ("web", "en", "spam")]
    assert (
        compute_leaf_budgets(spark, dict(zip(leaves, [*supplies, 900])), 1200)
        == expected
    )


def test_rounding_preserves_total_budget_and_epochs_multiply_supply(spark):
    supplies = {("web", "en", source): 20 for source in "abc"}
    assert sorted(
        compute_leaf_budgets(spark, supplies, 100, replace(RECIPE, max_epochs=2))
    ) == [33, 33, 34]
    assert compute_leaf_budgets(spark, supplies, 0.5) == [10, 10, 10]


def test_each_leaf_samples_full_epochs_then_prefix_of_seeded_order(spark):
    rng = random.Random(9)
    config = replace(RECIPE, max_epochs=3, seed=5)
    sources = rng.choices(["news", "blogs", "novels", None], [20, 3, 2, 1], k=1500)
    rows = [
        (doc_id, "word " * rng.randrange(1, 50), rng.choice(["en", "de", None]), source)
        for doc_id, source in enumerate(sources)
    ]
    docs_df = documents(spark, rows)
    token_counts_by_leaf = defaultdict(dict)
    for doc_id, text, lang, source in rows:
        token_counts_by_leaf[config.domains.get(source, "web"), lang, source][
            doc_id
        ] = len(text.split())
    supplies = {
        leaf: sum(counts.values()) for leaf, counts in token_counts_by_leaf.items()
    }
    sort_key_expr = "shiftrightunsigned(xxhash64(xxhash64(doc_id, text), epoch, 5), 1)"
    epoch_keys_expr = f"transform(sequence(0L, 3L), epoch -> {sort_key_expr})"
    sort_keys = dict(docs_df.selectExpr("doc_id", epoch_keys_expr).collect())

    expected = []
    for leaf, remaining_budget in zip(
        supplies, compute_leaf_budgets(spark, supplies, 40_000, config)
    ):
        candidates = sorted(
            (e, sort_keys[doc_id][e], doc_id)
            for doc_id in token_counts_by_leaf[leaf]
            for e in range(3)
        )
        for epoch, _, doc_id in candidates:
            if 2 * remaining_budget >= token_counts_by_leaf[leaf][doc_id]:
                expected.append((doc_id, epoch))
            remaining_budget -= token_counts_by_leaf[leaf][doc_id]

    mixed_df = mix_sources(docs_df.repartition(5), config, 40_000)
    assert values(mixed_df, "doc_id", "epoch") == sorted(expected)
    assert mixed_df.agg(F.sum("tokens")).first()[0] == pytest.approx(40_000, rel=0.005)
    assert max(Counter(doc_id for doc_id, _ in expected).values()) == 3


def test_mix_sources_handles_edge_case_rows(spark):
    rows = [(None, "no id"), (1, None), (2, " \n"), (3, "twice"), (3, "twice")]
    rows += [(4, "long " * 300_000, "en", "novels"), (5, "excluded", "en", "spam")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    mixed_df = mix_sources(docs_df, RECIPE, budget=1.0)
    assert mixed_df.columns == docs_df.columns
    assert values(mixed_df, "doc_id", "domain", "tokens", "epoch", "leaf") == [
        (None, "web", 2, 0, "mine"),
        (3, "web", 1, 0, "mine"),
        (3, "web", 1, 0, "mine"),
        (4, "books", 300_000, 0, "mine"),
    ]


@pytest.mark.parametrize("weights", [{"country": {}}, {"lang": {"en": -1}}])
def test_config_rejects_unknown_levels_and_negative_weights(weights):
    with pytest.raises(ValueError, match="Weights"):
        MixConfig(weights=weights)
