"""Spelling suggestions for words of any length. All test data is synthetic."""

import random
from collections import Counter

from kithlex.operators.words.spelling import suggest_spellings
from tests.building import frame
from tests.comparing import rows
from tests.plain_text import is_one_edit_apart

COUNTS_SCHEMA = "word string, word_count bigint"


def test_suggestions_match_brute_force_on_dense_vocabulary(spark):
    rng = random.Random(0)
    counts = Counter(
        "".join(rng.choices("ab\0😀", k=rng.randint(1, 5))) for _ in range(2_000)
    )
    expected = []
    for word, count in counts.items():
        candidates = [
            (-n, other.encode())
            for other, n in counts.items()
            if n > count and is_one_edit_apart(word, other)
        ]
        expected += [
            (word, count, other.decode(), -n, len(candidates))
            for n, other in sorted(candidates)[:1]
        ]
    assert rows(
        suggest_spellings(frame(spark, COUNTS_SCHEMA, list(counts.items())))
    ) == sorted(expected)


def test_handles_million_character_words(spark):
    word = "".join(random.Random(1).choices("abcé😀", k=1_000_000))
    typo = word[:700_000] + word[700_001:]
    result_df = suggest_spellings(frame(spark, COUNTS_SCHEMA, [(word, 2), (typo, 1)]))
    assert rows(result_df) == [(typo, 1, word, 2, 1)]
