"""Detect credentials in text using only built-in DataFrame functions.

Regex patterns match known secret formats. Other secrets are detected by comparing two first-order character Markov
models, one for random strings and one for ordinary identifiers: a long token is reported if it is much more likely
under the first than under the second.
"""

import json
import logging
import math
import re
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    elt,
    explode,
    from_json,
    get,
    initcap,
    instr,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha1,
    size,
    sort_array,
    split,
    stack,
    struct,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from kithlex.llm.arrays import let, prefix_sums
from kithlex.llm.sampling import sample_by_hash
from kithlex.operators.skew import partitions_for, repartition_if_small

_log = logging.getLogger(__name__)

# A value assigned to a credential-like name, a cloud access key id, and a long hexadecimal string.
PATTERNS = {
    "assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}
_MIN_ASSIGNED_VALUE_LENGTH = 6

RANDOM_KIND = "random"

# Characters allowed in tokens. A character's state is its 1-based index here; state 0 is the start of a token.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
_NUM_STATES = len(ALPHABET) + 1
_TOKEN_CHARACTER = f"[{re.escape(ALPHABET)}]"

# Words commonly used in identifiers, regardless of the language of the surrounding text.
_COMMON_WORDS = """
    abstract access account action adapter add address amount application argument array async attribute author backup
    base batch begin binary block body buffer build button cache callback change channel check child class clear click
    client close code column command config connection content context controller convert copy count create current
    customer data default delete description device directory display document download element empty enable end engine
    entry environment error event exception execute export factory field file filter find first format frame function
    get global group handler header height helper host image import index initial input insert instance interface item
    job key label last layout length level library limit line link list load local lock logger manager map maximum
    memory message method minimum model module name network next node number object offset open option order output page
    parameter parent parse password path payment pool position print process product property provider public query
    queue read record register remove render report request resource response result return row schema search security
    select send server service session set size source start state status storage stream string system table target task
    template test text thread time token total type update user valid value version view width window worker write
""".split()


def _transitions(token: Column) -> Column:
    """Encode each character of a token as the index of the transition from the previous state to its own."""
    return let(
        transform(split(token, ""), lambda character: instr(lit(ALPHABET), character)),
        lambda states: transform(
            states,
            lambda state, i: zeroifnull(get(states, i - 1)) * _NUM_STATES + state,
        ),
    )


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios of random strings versus identifiers."""

    log_ratios: list[float]

    def log_likelihood_ratio(self, token: Column) -> Column:
        # The planner parses the JSON once, giving one constant instead of thousands of literals.
        lookup = from_json(lit(json.dumps(self.log_ratios)), "array<double>")
        return aggregate(
            _transitions(token),
            lit(0.0),
            lambda acc, transition: acc + lookup[transition],
        )


def fit_randomness(samples: DataFrame, smoothing: float = 0.02) -> RandomnessModel:
    """Fit the model from the transition counts of ``(token, is_random)`` rows, ignoring rows with nulls.

    Each Markov model uses add-one smoothing and is mixed with a uniform distribution of weight ``smoothing``, so
    that a single rare transition cannot flag a token. Only the counts, at most 2 x 67 x 67, are collected. If
    either class has no samples, a warning is logged and the returned model detects nothing.
    """
    subtokens = explode(
        regexp_extract_all("token", lit(f"{_TOKEN_CHARACTER}+"), 0)
    ).alias("token")
    tokens = samples.dropna(subset="is_random").select("is_random", subtokens)
    transitions = tokens.select(
        "is_random", explode(_transitions(col("token"))).alias("step")
    )
    transition_counts = Counter()
    outgoing_counts = Counter()
    for is_random, transition, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        transition_counts[is_random, transition] = count
        outgoing_counts[is_random, transition // _NUM_STATES] += count
    if not (outgoing_counts[True, 0] and outgoing_counts[False, 0]):
        _log.warning(
            "the samples lack random strings or identifiers, so only the patterns will find secrets"
        )
        return RandomnessModel([0.0] * _NUM_STATES**2)

    def estimate_probability(is_random: bool, transition: int) -> float:
        probability = (transition_counts[is_random, transition] + 1) / (
            outgoing_counts[is_random, transition // _NUM_STATES] + len(ALPHABET)
        )
        return (1 - smoothing) * probability + smoothing / len(ALPHABET)

    return RandomnessModel(
        [
            round(
                math.log(
                    estimate_probability(True, transition)
                    / estimate_probability(False, transition)
                ),
                3,
            )
            for transition in range(_NUM_STATES**2)
        ]
    )


def _choose_by_seed(seed: Column, *choices: Column) -> Column:
    return elt(pmod(seed, lit(len(choices))).cast("int") + 1, *choices)


def samples_from_corpus(
    documents: DataFrame, max_documents: int = 300, num_synthetic_phrases: int = 4_000
) -> DataFrame:
    """Generate labelled ``(token, is_random)`` samples from at most ``max_documents`` texts of an unlabelled corpus.

    Identifiers are phrases of up to three plain words, joined in common naming styles. Random strings are the phrases'
    digests in common key encodings. Another ``num_synthetic_phrases`` phrases are built from common programming words,
    so a corpus that is empty or in another script still gives a working model.
    """
    texts = sample_by_hash(documents.select("text").dropna(), max_documents)
    phrase = explode(
        regexp_extract_all("text", lit(r"\b[A-Za-z][a-z]+(?: [a-z]+){0,2}\b"), 0)
    )
    word_indices = (
        pmod(F.hash("id", lit(position)), lit(len(_COMMON_WORDS)))
        for position in range(3)
    )
    synthetic_phrase = concat_ws(
        " ",
        *(split(lit(" ".join(_COMMON_WORDS)), " ")[index] for index in word_indices),
    )
    phrases = texts.select(phrase.alias("phrase")).union(
        documents.sparkSession.range(num_synthetic_phrases).select(synthetic_phrase)
    )
    phrases = phrases.distinct().repartition(partitions_for(texts, max_documents))
    words = lower("phrase")
    seed = xxhash64("phrase")
    pascal_case = replace(initcap(words), lit(" "))
    identifier = _choose_by_seed(
        seed,
        *(
            replace(words, lit(" "), lit(separator))
            for separator in ("", "_", "-", "/")
        ),
        *(replace(upper(words), lit(" "), lit(separator)) for separator in ("", "_")),
        pascal_case,
        concat(substring(words, 1, 1), substr(pascal_case, lit(2))),
        concat(
            replace(words, lit(" "), lit("_")),
            pmod(F.hash("phrase"), lit(3_000)).cast("string"),
        ),
    )
    hex_digest = sha1("phrase")
    base64 = F.base64(unhex(hex_digest))
    alphanumeric = translate(base64, "+/=", "")
    random_token = _choose_by_seed(
        seed,
        hex_digest,
        base64,
        translate(base64, "+/", "-_"),
        alphanumeric,
        upper(alphanumeric),
        lower(alphanumeric),
    )
    return phrases.select(
        stack(lit(2), identifier, lit(False), random_token, lit(True)).alias(
            "token", "is_random"
        )
    )


def _find_match_spans(
    text: Column,
    pattern: str,
    rank: int,
    kind: str,
    predicate: Callable[[Column], Column],
) -> Column:
    """Return the spans of the leftmost, non-overlapping matches of ``pattern`` that satisfy ``predicate``."""

    def build_spans(matches: Column, is_accepted: Column) -> Column:
        # A match's end offset is the cumulative length of the gaps and matches up to and including it.
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )

        def build_span(end: Column, i: Column) -> Column:
            fields = {
                "start": end - length(matches[i]),
                "rank": lit(rank),
                "end": end,
                "kind": lit(kind),
            }
            return when(
                is_accepted[i],
                struct(*(value.alias(name) for name, value in fields.items())),
            )

        return when(
            array_contains(is_accepted, True),
            array_compact(transform(ends, build_span)),
        ).otherwise(array())

    return let(
        regexp_extract_all(text, lit(pattern), 0),
        lambda matches: let(
            transform(matches, predicate),
            lambda is_accepted: build_spans(matches, is_accepted),
        ),
    )


def secret_spans(
    text: Column,
    model: RandomnessModel,
    min_token_length: int = 16,
    threshold: float = 10.0,
) -> Column:
    """Return an array of ``(kind, start, end)`` spans, sorted by start and then by the order in which kinds are defined.

    Offsets are in code points, with exclusive ends. The kinds are the keys of ``PATTERNS``, then ``random``: a token of
    at least ``min_token_length`` characters whose log-likelihood ratio exceeds ``threshold``. Spans of different kinds
    may overlap. A null text gives an empty array.
    """
    text = coalesce(text, lit(""))
    predicates = {
        "assign": lambda match: length(regexp_extract(match, PATTERNS["assign"], 1))
        >= _MIN_ASSIGNED_VALUE_LENGTH,
        RANDOM_KIND: lambda token: model.log_likelihood_ratio(token) > threshold,
    }
    patterns = PATTERNS | {RANDOM_KIND: f"{_TOKEN_CHARACTER}{{{min_token_length},}}"}
    span_arrays = [
        _find_match_spans(
            text, pattern, rank, kind, predicates.get(kind, lambda match: lit(True))
        )
        for rank, (kind, pattern) in enumerate(patterns.items())
    ]
    return transform(
        sort_array(concat(*span_arrays)),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def find_secrets(
    documents: DataFrame, model: RandomnessModel, output: str = "spans"
) -> DataFrame:
    """Add or replace the ``output`` column with the :func:`secret_spans` of each row's full ``text``.

    Rows are scanned independently and the scan itself needs no shuffle. Duplicate rows give identical spans, and empty
    input gives empty output. Other columns are preserved.
    """
    return repartition_if_small(documents).withColumn(
        output, secret_spans(col("text"), model)
    )
