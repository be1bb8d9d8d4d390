"""Tests for deduplicating the toxicity model's training examples. All texts are synthetic."""

import random

from ordertide.llm.frames import stored_steps
from ordertide.llm.toxicity import _deduplicate_examples
from tests.llm.corpora import prose
from tests.rows import make_df, values


def test_texts_sharing_only_a_passage_are_not_duplicates(spark):
    rng = random.Random(4)
    passage = prose(rng, 60)
    texts = [f"{passage} {prose(rng, 60)}" for _ in range(40)]
    rows = [
        (doc_id, text, 0)
        for doc_id, text in enumerate([*texts, texts[0], f"{texts[1]} more"])
    ]
    rows += [(50, texts[0], 1), rows[2]]
    with stored_steps(spark) as materialize:
        deduplicated_df = _deduplicate_examples(
            make_df(spark, "doc_id long, text string, label int", rows), materialize
        )
        assert values(deduplicated_df, "doc_id") == [*range(40), 50]
