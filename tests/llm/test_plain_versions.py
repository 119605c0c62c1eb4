"""Check quality scores, surrogates and licence scans against plain Python reference implementations.

The numbers and licence texts here are synthetic test data.
"""

import hashlib
import math
import random
import statistics
import unicodedata
from collections import Counter
from itertools import combinations, count, pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.additive import BoostingParams, fit_additive
from skyledger.llm.licences import EQUIVALENT_SPELLINGS, scan_licences
from skyledger.llm.pii import assign_surrogates
from skyledger.llm.quality import FEATURES, text_features
from skyledger.llm.surrogates import FORMAT_PRESERVING_ATTEMPTS
from tests.llm.support import collect_sorted, documents, table


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_features(text):
    def safe_ratio(numerator, items):
        return numerator / max(len(items), 1)

    def is_letter(character):
        return unicodedata.category(character)[0] in "LM"

    words, punctuation = text.split(), ".,!。"
    lines = [line for line in text.replace("\r", "\n").split("\n") if line]
    trigrams = list(zip(words, words[1:], words[2:]))
    letters = list(filter(is_letter, text))
    plain_words = [
        w for w in words if is_letter(w[0]) and is_letter(w[-1]) and not w[-1].isupper()
    ]
    n_doubled_chars = sum(a == b for word in words for a, b in pairwise(word))
    return {
        "characters": len(text),
        "letter_share": safe_ratio(len(letters), text),
        "capital_share": safe_ratio(sum(map(str.isupper, letters)), letters),
        "digit_share": safe_ratio(sum(map(str.isdigit, text)), text),
        "punctuation_share": safe_ratio(sum(map(text.count, punctuation)), text),
        "symbol_share": safe_ratio(sum(map(text.count, "#😀")), text),
        "doubled_character_share": safe_ratio(n_doubled_chars, text),
        "mean_word_length": safe_ratio(sum(map(len, words)), words),
        "longest_word": max(map(len, words), default=0),
        "short_word_share": safe_ratio(
            sum(len(word) <= 3 for word in plain_words), words
        ),
        "plain_word_share": safe_ratio(len(plain_words), words),
        "distinct_word_share": safe_ratio(len(set(words)), words),
        "top_word_share": safe_ratio(max(Counter(words).values(), default=0), words),
        "echoed_word_share": safe_ratio(sum(a == b for a, b in pairwise(words)), words),
        "distinct_trigram_share": 1
        - safe_ratio(len(trigrams) - len(set(trigrams)), trigrams),
        "words_per_line": safe_ratio(len(words), lines),
        "finished_line_share": safe_ratio(
            sum(line[-1] in punctuation for line in lines), lines
        ),
        "distinct_line_share": safe_ratio(len(set(lines)), lines),
        "distinct_line_character_share": safe_ratio(
            len("".join(set(lines))), "".join(lines)
        ),
    }


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("aB7é漢#😀.,!。 \t\n\r") | st.text("a \n"), min_size=1),
    st.integers(1, 40),
)
def test_quality_features_match_reference(texts, passage_size):
    for text, row in zip(
        texts, text_features(pa.array(texts), passage_size), strict=True
    ):
        assert dict(zip(FEATURES, row)) == pytest.approx(reference_features(text))


def reference_boosting(features, labels, params):
    """Return each row's probability from boosted trees fitted by exhaustive split search.

    Each leaf is represented as a list of row indices.
    """
    bin_edges = [
        statistics.quantiles(values, n=256, method="inclusive")
        for values in zip(*features)
    ]
    bins = [
        [sum(edge < x for edge in edges) for edges, x in zip(bin_edges, row)]
        for row in features
    ]
    all_rows = range(len(labels))
    log_odds = [math.log((labels.count(1) + 1) / (labels.count(0) + 1))] * len(labels)

    def predict_proba(row):
        return 1 / (1 + math.exp(-log_odds[row]))

    def compute_derivatives(leaf):
        hessian = sum(predict_proba(row) * (1 - predict_proba(row)) for row in leaf)
        return (
            sum(labels[row] - predict_proba(row) for row in leaf),
            hessian + params.damping,
        )

    def compute_gain(leaves):
        return sum(
            gradient**2 / hessian
            for gradient, hessian in map(compute_derivatives, leaves)
        )

    def iter_splits(rows, feature, step):
        for threshold in range(step, 257, step):
            left = [row for row in rows if bins[row][feature] < threshold]
            yield left, [row for row in rows if bins[row][feature] >= threshold]

    def split_nodes(nodes, feature, step):
        return [
            leaf
            for node in nodes
            for leaf in max(iter_splits(node, feature, step), key=compute_gain)
        ]

    def fit_tree(term):
        if len(term) == 1:
            return split_nodes(split_nodes([all_rows], *term, 1), *term, 1)
        orders = (term, term[::-1])
        trees = (
            split_nodes(nodes, b, 8)
            for a, b in orders
            for nodes in iter_splits(all_rows, a, 8)
        )
        return max(trees, key=compute_gain)

    def boost(terms):
        for leaf in (leaf for term in terms for leaf in fit_tree(term)):
            gradient, hessian = compute_derivatives(leaf)
            for row in leaf:
                log_odds[row] += params.learning_rate * gradient / hessian

    boost([(feature,) for feature in range(len(bin_edges))] * params.cycles)
    pairs = sorted(
        combinations(range(len(bin_edges)), 2),
        key=lambda pair: -compute_gain(fit_tree(pair)),
    )
    boost(pairs[: params.pairs] * params.pair_cycles)
    return [predict_proba(row) for row in all_rows]


def test_boosting_and_scoring_match_reference():
    features = np.random.default_rng(0).normal(size=(120, 3))
    labels = ((features[:, 0] * features[:, 2] > 0) | (features[:, 1] > 1)).astype(int)
    params = BoostingParams(cycles=3, pairs=2, pair_cycles=2, learning_rate=0.5)
    expected = reference_boosting(features.tolist(), labels.tolist(), params)
    assert fit_additive(features, labels, params).probability(
        features
    ) == pytest.approx(expected)


def reference_surrogates(numbers, key):
    """Map each number to its surrogate.

    Candidates are assigned in sorted order. Numbers still unassigned after the last attempt
    fall back to a cyclic permutation of the numbers with the same length.
    """
    secret, surrogates = sha256(key), {}

    def generate_digit(seed, position):
        digest = xxhash.xxh64_digest(
            position.to_bytes(4, "little"), xxhash.xxh64_intdigest(seed, 42)
        )
        return str(int.from_bytes(digest, "big", signed=True) % 10)

    for attempt in range(FORMAT_PRESERVING_ATTEMPTS):
        for number in sorted(numbers - surrogates.keys()):
            seed = sha256(f"ssn\n{number}\n{attempt}\n{secret}").encode()
            candidate = "".join(
                generate_digit(seed, position) for position in range(len(number))
            )
            if candidate not in numbers and candidate not in surrogates.values():
                surrogates[number] = candidate
    for number in numbers - surrogates.keys():
        same_length = (other for other in numbers if len(other) == len(number))
        cycle = sorted(same_length, key=lambda other: sha256(f"{other}\n{secret}"))
        surrogates[number] = cycle[(cycle.index(number) + 1) % len(cycle)]
    return surrogates


def test_surrogate_assignment_matches_reference(spark):
    rng, numbers = random.Random(0), set()
    for n_digits, sample_size in ((2, 70), (3, 300), (9, 50)):
        numbers |= {
            str(n).zfill(n_digits) for n in rng.sample(range(10**n_digits), sample_size)
        }
    entities_df = table(
        spark, [("ssn", n) for n in sorted(numbers)] * 2, "kind string, identity string"
    )
    actual = (
        assign_surrogates(entities_df, "made-up key")
        .select("identity", "surrogate")
        .collect()
    )
    expected = reference_surrogates(numbers, "made-up key")
    assert sorted(actual) == sorted(expected.items())
    assert len(set(expected.values())) == len(numbers)
    assert 0 < len(numbers & set(expected.values())) < 70


LIST_MARKERS = ("1.", "(a)", "iv)")


def plain_form(text):
    words = []
    for line in text.lower().replace("&", " and ").splitlines():
        first, _, rest = line.lstrip(" \t#*/").partition(" ")
        if first not in ("copyright", "©"):
            content = rest if first in LIST_MARKERS else line
            words += "".join(c if c.isalnum() else " " for c in content).split()
    normalised = " ".join(words)
    for variant, standard in EQUIVALENT_SPELLINGS.items():
        normalised = normalised.replace(variant, standard)
    return normalised


def reference_scan(text, known_licences):
    def match_licences(passages):
        normalised = set(map(plain_form, passages))
        return sorted(
            name
            for name, licence_text in known_licences.items()
            if plain_form(licence_text) in normalised
        )

    lines = [line if plain_form(line) else "" for line in text.splitlines()]
    passage_matches = match_licences([*"\n".join(lines).split("\n\n"), *lines])
    return (
        sha256(plain_form(text)),
        match_licences([text]) or passage_matches,
        bool(match_licences([text])),
    )


def test_licence_scans_match_reference(spark):
    known_licences = {
        "Lenient": "You may copy and sublicense this work while you keep the license",
        "Strict": "No organization is authorized to sell ten percent of it",
    }
    variants = {standard: variant for variant, standard in EQUIVALENT_SPELLINGS.items()}
    variants["and"] = "&"
    rng, ids = random.Random(0), count()

    def add_noise(passage):
        line_break = rng.choice(["\n", "\r\n", "\r"]) + rng.choice(
            ["", " * ", "# ", "// "]
        )
        headers = [
            "",
            f"Copyright (c) 2020 Nobody{line_break}",
            f"© 1999 No One{line_break}",
        ]
        text = rng.choice(headers) + rng.choice(
            ["", *(f"{marker} " for marker in LIST_MARKERS)]
        )
        for word in passage.split():
            word = (
                rng.choice([word, variants.get(word, word)])
                if rng.random() > 0.02
                else "not"
            )
            text += rng.choice([str.lower, str.upper, str.title])(word)
            text += rng.choice([" "] * 8 + [", ", " -- ", "\t", line_break])
        return text

    def generate_document():
        passages = [*known_licences.values(), f"Other text number {next(ids)}"]
        parts = map(add_noise, rng.choices(passages, k=rng.randint(1, 3)))
        return rng.choice(["\n", "\n\n"]).join(parts)

    texts = [generate_document() for _ in range(400)]
    catalogue_df = table(spark, known_licences.items(), "licence string, text string")
    rows = collect_sorted(scan_licences(documents(spark, texts), catalogue_df))
    expected = [reference_scan(text, known_licences) for text in texts]
    assert [
        (row["digest"], row["licences"], row["is_licence"]) for row in rows
    ] == expected
    outcomes = {(len(licences), is_licence) for _, licences, is_licence in expected}
    assert outcomes == {(0, False), (1, False), (1, True), (2, False)}
