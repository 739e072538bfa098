"""Learn how far overlapping rules can be trusted, without labelled examples.

Every rule votes for a text (1), against it (0) or abstains (2).
Expectation-maximisation estimates how often each rule casts each vote on
good and on bad texts, and how common good texts are.  It needs only how
often each pattern of votes occurs, so it works on a table of at most
3 ** rules rows, whatever the number of texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AGAINST, FOR, ABSTAIN = 0, 1, 2
ROUNDS = 100
#: More rules than this would allow too many vote patterns to gather.
MOST_RULES = 10


@dataclass(frozen=True)
class LabelModel:
    """What a rule's vote adds to the log-odds that a text is good: ``votes[rule][vote]``."""

    prior: float
    votes: list[list[float]]

    def odds(self, pattern: tuple[int, ...]) -> float:
        """Posterior log-odds that a text with these votes is good."""
        return min(max(self.prior + sum(adds[v] for adds, v in zip(self.votes, pattern)), -500.0), 500.0)

    def probability(self, votes: list[Column]) -> Column:
        """Posterior probability that a text is good, given columns with its votes."""
        odds = F.lit(self.prior)
        for vote, adds in zip(votes, self.votes):
            odds = odds + F.when(vote == AGAINST, adds[AGAINST]).when(vote == FOR, adds[FOR]).otherwise(adds[ABSTAIN])
        return 1 / (1 + F.exp(-odds))


def vote(against: Column, in_favour: Column) -> Column:
    """A rule's vote: against, in favour, or none where neither condition is true."""
    return F.when(against, AGAINST).when(in_favour, FOR).otherwise(ABSTAIN)


def fit(votes: DataFrame) -> LabelModel:
    """Fit the model to a table whose columns are the rules' votes.

    It starts from the reading that one vote against spoils a text, and
    corrects that for rules which the others contradict.  An empty table
    gives a model that calls every text as likely good as bad.
    """
    if len(votes.columns) > MOST_RULES:
        raise ValueError(f"at most {MOST_RULES} rules")
    patterns = [(row[:-1], row[-1]) for row in votes.groupBy(*votes.columns).count().orderBy(*votes.columns).collect()]
    good = [0.05 if AGAINST in pattern else 0.95 for pattern, _ in patterns]
    model = LabelModel(0.0, [[0.0] * 3 for _ in votes.columns])
    for _ in range(ROUNDS if patterns else 0):
        total = sum(n for _, n in patterns)
        n_good = sum(p * n for p, (_, n) in zip(good, patterns))
        adds = []
        for rule in range(len(votes.columns)):
            seen = [[1.0, 1.0, 1.0], [1.0, 1.0, 1.0]]
            for p, (pattern, n) in zip(good, patterns):
                seen[0][pattern[rule]] += (1 - p) * n
                seen[1][pattern[rule]] += p * n
            adds.append([log(g / (n_good + 3)) - log(b / (total - n_good + 3)) for b, g in zip(*seen)])
        model = LabelModel(log((n_good + 1) / (total - n_good + 1)), adds)
        good = [1 / (1 + exp(-model.odds(pattern))) for pattern, _ in patterns]
    return model
