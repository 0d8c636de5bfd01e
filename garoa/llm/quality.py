"""Document quality scoring with weak supervision.

Heuristic rules label a document as good or bad, or abstain. Each rule's accuracy is estimated without ground truth
from agreement between the rules across the corpus, using expectation-maximisation (Dawid and Skene, 1979). Documents
are then filtered on their posterior probability of being good, so one unreliable negative vote does not drop them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, struct, when

from garoa.llm.documents import stored
from garoa.llm.text_statistics import text_statistics

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MIN_PROBABILITY = 0.5

# Limits the vote pattern table, the only data collected to the driver, to 3 ** 12 rows.
MAX_RULES = 12

# Ten pseudo-counts smooth each estimate on small or homogeneous corpora. The priors assume that a rule rarely
# rejects a good document but accepts many bad ones, since a low-quality document usually fails only a few rules.
_PRIOR_VOTES = 10
_PRIOR_ON_GOOD = 0.95
_PRIOR_ON_BAD = 0.4
_TOLERANCE, _MAX_STEPS = 1e-7, 100_000


@dataclass(frozen=True)
class Rule:
    """SQL predicates on the text statistics. ``bad`` takes precedence; if neither matches, the rule abstains."""

    name: str
    good: str
    bad: str


RULES = (
    Rule("length", good="n_words >= 50", bad="n_words < 15"),
    Rule(
        "word_length",
        good="word_chars BETWEEN 3.5 * n_words AND 8 * n_words",
        bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    ),
    Rule("symbols", good="n_symbols < 0.02 * n_words", bad="n_symbols > 0.1 * n_words"),
    Rule(
        "plain_words",
        good="n_plain_words > 0.85 * n_words",
        bad="n_plain_words < 0.7 * n_words",
    ),
    Rule(
        "letterless_words",
        good="n_letterless_words < 0.05 * n_words",
        bad="n_letterless_words > 0.2 * n_words",
    ),
    Rule(
        "function_words",
        good="n_short_words > 0.2 * n_words",
        bad="n_words >= 30 AND n_short_words < 0.1 * n_words",
    ),
    Rule(
        "capitals",
        good="n_upper_words < 0.1 * n_words",
        bad="n_upper_words > 0.4 * n_words",
    ),
    Rule(
        "repeated_lines",
        good="n_lines >= 3 AND n_dup_lines = 0",
        bad="n_dup_lines > 0.3 * n_lines",
    ),
    Rule(
        "repeated_passages",
        good="n_repeat_words < 0.05 * n_words",
        bad="n_repeat_words > 0.15 * n_words",
    ),
    Rule(
        "doubled_words",
        good="n_doubled_words < 0.05 * n_words",
        bad="n_doubled_words > 0.2 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a document is good, and each rule's accuracy on good and bad documents."""

    rules: Sequence[Rule]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def weights(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of the good class and the weights of each rule's good and bad votes.

        A rule that performs worse than chance gets zero weight instead of being inverted.
        """
        w_good = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        w_bad = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            w_good.clip(min=0),
            w_bad.clip(max=0),
        )


def score_quality(
    docs_df: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return ``doc_id``, the text statistics, ``votes``, ``p_good``, ``base_failed`` and ``kept`` for every row.

    ``base_failed`` flags documents rejected regardless of votes: fewer than 10 words (including null or empty text),
    or over 20% of the words in repeated passages. Any other document is ``kept`` if ``p_good`` is at least
    ``min_probability``. Duplicate rows are counted separately. IDs are passed through unchanged, and other columns
    are ignored. Texts are scanned once.
    """
    stats_df = stored(_with_statistics(docs_df, col("doc_id")), "text-statistics")
    return _apply_label_model(
        stats_df, _fit_from_statistics(stats_df, rules), min_probability
    )


def fit_label_model(docs_df: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate the accuracies of ``rules`` from their votes on all of ``docs_df``."""
    return _fit_from_statistics(_with_statistics(docs_df), rules)


def filter_by_quality(
    docs_df: DataFrame, model: LabelModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Return the rows that ``score_quality`` keeps under ``model``, with all their columns and without a shuffle."""
    stats_df = _with_statistics(docs_df, struct("*").alias("row"))
    return (
        _apply_label_model(stats_df, model, min_probability)
        .filter("kept")
        .select("row.*")
    )


def estimate(
    rules: Sequence[Rule], votes: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Run expectation-maximisation on ``votes`` (one pattern per row), weighted by document ``counts``."""
    good_votes = (votes == GOOD).astype(float)
    bad_votes = (votes == BAD).astype(float)

    def accuracy(
        doc_counts: np.ndarray, correct_votes: np.ndarray, prior_accuracy: float
    ) -> np.ndarray:
        total_votes = doc_counts @ (good_votes + bad_votes)
        return (doc_counts @ correct_votes + _PRIOR_VOTES * prior_accuracy) / (
            total_votes + _PRIOR_VOTES
        )

    # Initialise close to "all rules must pass" to break the symmetry between the good and bad classes.
    p_good = 0.5 ** bad_votes.sum(axis=1)
    for _ in range(_MAX_STEPS):
        num_good = counts * p_good
        num_bad = counts * (1 - p_good)
        good_share = (num_good.sum() + 1) / (counts.sum() + 2)
        acc_good = accuracy(num_good, good_votes, _PRIOR_ON_GOOD)
        acc_bad = accuracy(num_bad, bad_votes, _PRIOR_ON_BAD)
        model = LabelModel(rules, good_share, acc_good, acc_bad)
        prior, w_good, w_bad = model.weights()
        prev_p_good = p_good
        p_good = 1 / (1 + np.exp(-(prior + good_votes @ w_good + bad_votes @ w_bad)))
        if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
            return model
    raise ArithmeticError(f"the rules' accuracies did not settle in {_MAX_STEPS} steps")


def _with_statistics(docs_df: DataFrame, *passthrough_cols: Column) -> DataFrame:
    return (
        docs_df.select(*passthrough_cols, text_statistics().alias("counts"))
        .select("*", "counts.*")
        .drop("counts")
    )


def _compute_votes(rules: Sequence[Rule]) -> Column:
    return array(
        *[
            when(expr(rule.bad), BAD).when(expr(rule.good), GOOD).otherwise(ABSTAIN)
            for rule in rules
        ]
    )


def _fit_from_statistics(stats_df: DataFrame, rules: Sequence[Rule]) -> LabelModel:
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give from 1 to {MAX_RULES} rules")
    pattern_counts = sorted(stats_df.groupBy(_compute_votes(rules)).count().collect())
    votes = np.array([pattern for pattern, _ in pattern_counts]).reshape(-1, len(rules))
    return estimate(
        rules, votes, np.array([count for _, count in pattern_counts], float)
    )


def _apply_label_model(
    stats_df: DataFrame, model: LabelModel, min_probability: float
) -> DataFrame:
    prior, w_good, w_bad = model.weights()
    log_odds = lit(prior)
    for index, (good_weight, bad_weight) in enumerate(
        zip(w_good.tolist(), w_bad.tolist())
    ):
        vote = col("votes")[index]
        log_odds += (
            when(vote == GOOD, good_weight).when(vote == BAD, bad_weight).otherwise(0.0)
        )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    votes_df = stats_df.withColumn("votes", _compute_votes(model.rules))
    scored_df = votes_df.withColumns(
        {"p_good": 1 / (1 + exp(-log_odds)), "base_failed": base_failed}
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("p_good") >= min_probability)
    )
