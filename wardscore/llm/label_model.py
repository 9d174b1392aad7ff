"""Estimate the accuracy of labelling rules from their votes alone, without ground-truth labels.

This is the two-class model of Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using the
EM Algorithm" (1979). Each rule has separate accuracies on good and bad rows. Abstentions contribute no evidence.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

GOOD, ABSTAIN, BAD = 1, 0, -1

# Priors as (successes, failures) pseudo-counts: most rows are good, and a rule rarely flags a good row but detects
# only some kinds of bad row. They break the symmetry between the classes and dominate when there are few rows.
_PRIOR_GOOD_SHARE = (8, 2)
_PRIOR_ON_GOOD = (49, 1)
_PRIOR_ON_BAD = (4, 6)
_MAX_STEPS, _TOLERANCE = 1000, 1e-9

VotePattern = tuple[int, ...]


@dataclass(frozen=True)
class RuleAccuracy:
    """The probability that a rule votes correctly, on good rows and on bad rows."""

    on_good: float
    on_bad: float

    def evidence(self, vote: int) -> float:
        """Return the vote's log-likelihood ratio of good to bad, or 0 if the rule abstains or does not beat chance."""
        if vote == ABSTAIN or self.on_good + self.on_bad <= 1:
            return 0.0
        return log(
            self.on_good / (1 - self.on_bad)
            if vote == GOOD
            else (1 - self.on_good) / self.on_bad
        )


@dataclass(frozen=True)
class LabelModel:
    good_share: float
    accuracies: Mapping[str, RuleAccuracy]

    def probability(self, votes: Mapping[str, Column]) -> Column:
        """Return the posterior probability that a row with these votes is good."""
        log_odds = lit(self._prior_log_odds())
        for name, accuracy in self.accuracies.items():
            evidence_by_vote = array(
                *(lit(accuracy.evidence(vote)) for vote in (BAD, ABSTAIN, GOOD))
            )
            log_odds += evidence_by_vote[votes[name] - BAD]
        return 1 / (1 + F.exp(-log_odds))

    def posterior(self, pattern: VotePattern) -> float:
        evidence = sum(
            accuracy.evidence(vote)
            for accuracy, vote in zip(self.accuracies.values(), pattern)
        )
        return 1 / (1 + exp(-self._prior_log_odds() - evidence))

    def _prior_log_odds(self) -> float:
        return log(self.good_share / (1 - self.good_share))


def fit_label_model(df: DataFrame, votes: Mapping[str, Column]) -> LabelModel:
    """Estimate the rules' accuracies by expectation-maximisation over all rows.

    The vote pattern counts are sufficient statistics, so a single aggregation reduces the data to at most
    3 ** len(votes) counts, and every iteration runs on those.
    """
    counts_df = df.groupBy(*(vote.alias(name) for name, vote in votes.items())).count()
    counts = {tuple(row[:-1]): row[-1] for row in sorted(counts_df.collect())}
    model, previous_posteriors = _maximisation_step(list(votes), {}, {}), dict.fromkeys(
        counts, -1.0
    )
    for _ in range(_MAX_STEPS):
        posteriors = {pattern: model.posterior(pattern) for pattern in counts}
        if all(
            abs(posteriors[pattern] - previous_posteriors[pattern]) < _TOLERANCE
            for pattern in counts
        ):
            break
        good_counts = {
            pattern: count * posteriors[pattern] for pattern, count in counts.items()
        }
        bad_counts = {
            pattern: count - good_counts[pattern] for pattern, count in counts.items()
        }
        model, previous_posteriors = (
            _maximisation_step(list(votes), good_counts, bad_counts),
            posteriors,
        )
    return model


def _maximisation_step(
    rule_names: Sequence[str],
    good_counts: Mapping[VotePattern, float],
    bad_counts: Mapping[VotePattern, float],
) -> LabelModel:
    """Estimate the model parameters from the expected good and bad row counts of each vote pattern."""

    def count_votes(counts: Mapping[VotePattern, float], rule: int, vote: int) -> float:
        return sum(count for pattern, count in counts.items() if pattern[rule] == vote)

    accuracies = {
        name: RuleAccuracy(
            _smoothed_rate(
                count_votes(good_counts, rule, GOOD),
                count_votes(good_counts, rule, BAD),
                _PRIOR_ON_GOOD,
            ),
            _smoothed_rate(
                count_votes(bad_counts, rule, BAD),
                count_votes(bad_counts, rule, GOOD),
                _PRIOR_ON_BAD,
            ),
        )
        for rule, name in enumerate(rule_names)
    }
    return LabelModel(
        _smoothed_rate(
            sum(good_counts.values()), sum(bad_counts.values()), _PRIOR_GOOD_SHARE
        ),
        accuracies,
    )


def _smoothed_rate(successes: float, failures: float, prior: tuple[int, int]) -> float:
    return (successes + prior[0]) / (successes + failures + sum(prior))
