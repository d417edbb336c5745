"""Quality filtering using weak supervision.

Each rule is a labelling function that votes for a document, votes against it or abstains. Spark counts the vote
patterns across the corpus, expectation-maximisation (EM) estimates each rule's accuracy from those counts, and
documents are filtered on their posterior probability of being good. No labels are needed, and a single unreliable
rule cannot veto a document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, when

from tallyloom.llm.corpus import store
from tallyloom.llm.text_statistics import compute_text_statistics

FOR, ABSTAIN, AGAINST = 1, 0, -1
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Limits the number of vote patterns (3 ** rules) collected to the driver for fitting.
MAX_RULES = 12

# Prior probabilities, and their weight as a pseudo-count of documents.
_PRIOR_GOOD = 0.8
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_BAD = 0.35
_PRIOR_WEIGHT = 10
# Assume every rule beats chance. This pins the two latent classes to good and bad, even with no bad documents.
_ON_GOOD_RANGE = (0.9, 0.9999)
_ON_BAD_RANGE = (0.15, 0.9)
_TOLERANCE, _MOST_ITERATIONS = 1e-9, 1_000


@dataclass(frozen=True)
class Rule:
    """A labelling function defined by two SQL predicates on the text statistics. It abstains if neither holds."""

    good: str
    bad: str

    def vote(self) -> Column:
        """Return a column that evaluates to FOR, AGAINST or ABSTAIN."""
        return (
            when(expr(self.bad), AGAINST).when(expr(self.good), FOR).otherwise(ABSTAIN)
        )


RULES = {
    "length": Rule("n_words between 50 and 100000", f"n_words < {MIN_WORDS}"),
    "word_length": Rule(
        "word_chars > 3.5 * n_words and word_chars < 7 * n_words",
        "word_chars not between 3 * n_words and 10 * n_words",
    ),
    "symbols_per_word": Rule("n_symbols < 0.03 * n_words", "n_symbols > 0.1 * n_words"),
    "letter_share": Rule(
        "n_upper + n_lower > 0.92 * word_chars",
        "n_symbols + n_exclamations > 0.08 * word_chars",
    ),
    "words_with_letters": Rule(
        "n_letter_words > 0.9 * n_words", "n_letter_words < 0.7 * n_words"
    ),
    "repeated_lines": Rule(
        "n_lines >= 4 and n_dup_lines = 0",
        "n_dup_lines >= 3 and n_dup_lines > 0.3 * n_lines",
    ),
    "repeated_passages": Rule(
        "n_words >= 100 and n_repeat_words < 0.05 * n_words",
        "n_repeat_words > 0.3 * n_words",
    ),
    "echoes": Rule("n_echo_words < 0.05 * n_words", "n_echo_words > 0.2 * n_words"),
    "vocabulary": Rule(
        "n_distinct_words > 5 * sqrt(n_words)", "n_distinct_words < 2.5 * sqrt(n_words)"
    ),
    "capitals": Rule(
        "4 * n_upper < n_lower", "n_upper > n_lower and n_upper > n_words"
    ),
    "exclamations": Rule(
        "n_exclamations < 0.02 * n_words", "n_exclamations > 0.2 * n_words"
    ),
}


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and bad documents, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def evidence(self) -> np.ndarray:
        """Return each rule's log-likelihood ratios for AGAINST, ABSTAIN and FOR, in that order."""
        good = self.accuracy_on_good
        bad = self.accuracy_on_bad
        return np.log(
            np.column_stack([(1 - good) / bad, np.ones_like(good), good / (1 - bad)])
        )

    def prior_log_odds(self) -> float:
        """Return the log odds that a document is good when all rules abstain."""
        return float(np.log(self.good_share / (1 - self.good_share)))

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        terms = [
            lit(weights)[votes[rule_idx] - AGAINST]
            for rule_idx, weights in enumerate(self.evidence().tolist())
        ]
        return 1 / (1 + exp(-sum(terms, lit(self.prior_log_odds()))))


def assess_quality(
    docs: DataFrame,
    *,
    rules: Mapping[str, Rule] = RULES,
    model: LabelModel | None = None,
    threshold: float = 0.5,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Score each row, returning its `carry` columns, text statistics, `votes`, `p_good`, `base_failed` and `kept`.

    A text fails the base check if it has fewer than MIN_WORDS words (including null and empty texts) or more than
    MAX_REPEATED_PERCENT of its words are in repeated windows. Otherwise it is kept if `p_good` is at least `threshold`.
    Duplicate rows are each counted and get the same result. Empty input returns an empty DataFrame.

    Rows are not shuffled. If `model` is omitted, the statistics and `carry` columns are materialised to fit one. To
    pass through the text itself, supply a model from `learn_label_model`, at the cost of a second scan.
    """
    votes = _rule_votes(rules)
    statistics = compute_text_statistics(docs, carry=carry)
    if model is None:
        statistics = store(statistics)
        model = _fit_from_statistics(statistics, rules)
    with_votes = statistics.withColumn("votes", votes)

    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    scored = with_votes.withColumns(
        {"p_good": model.posterior(col("votes")), "base_failed": base_failed}
    )
    return scored.withColumn("kept", ~col("base_failed") & (col("p_good") >= threshold))


def learn_label_model(docs: DataFrame, rules: Mapping[str, Rule] = RULES) -> LabelModel:
    """Estimate rule accuracies from their votes on all documents."""
    return _fit_from_statistics(compute_text_statistics(docs, carry=[]), rules)


def _rule_votes(rules: Mapping[str, Rule]) -> Column:
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    return array(*[rule.vote() for rule in rules.values()])


def _fit_from_statistics(
    statistics: DataFrame, rules: Mapping[str, Rule]
) -> LabelModel:
    pattern_counts = (
        statistics.groupBy(_rule_votes(rules).alias("votes"))
        .count()
        .orderBy("votes")
        .toArrow()
    )
    votes = (
        pattern_counts["votes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(rules))
    )
    return fit_label_model(votes, pattern_counts["count"].to_numpy())


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit rule accuracies with EM, given one vote pattern per row and the document count for each pattern."""
    rule_indices = np.arange(votes.shape[1])

    def estimate_accuracy(
        class_counts: np.ndarray, label: int, prior: float, bounds: tuple[float, float]
    ) -> np.ndarray:
        num_correct = class_counts @ (votes == label)
        num_votes = class_counts @ (votes != ABSTAIN)
        return np.clip(
            (num_correct + _PRIOR_WEIGHT * prior) / (num_votes + _PRIOR_WEIGHT), *bounds
        )

    p_good = 0.25 ** (votes == AGAINST).sum(axis=1)
    for _ in range(_MOST_ITERATIONS):
        good_counts = counts * p_good
        model = LabelModel(
            (good_counts.sum() + _PRIOR_WEIGHT * _PRIOR_GOOD)
            / (counts.sum() + _PRIOR_WEIGHT),
            estimate_accuracy(good_counts, FOR, _PRIOR_ON_GOOD, _ON_GOOD_RANGE),
            estimate_accuracy(
                counts - good_counts, AGAINST, _PRIOR_ON_BAD, _ON_BAD_RANGE
            ),
        )
        log_odds = model.prior_log_odds() + model.evidence()[
            rule_indices, votes - AGAINST
        ].sum(axis=1)
        prev_p_good = p_good
        p_good = 1 / (1 + np.exp(-log_odds))
        if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
            break
    return model
