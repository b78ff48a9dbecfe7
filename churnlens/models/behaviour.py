"""Types of users by how their behaviour changes from day to day.

Each user is a chain of daily states. The model is a mixture of Markov chains: a type has a
share of the users, probabilities of the first state and probabilities of each next state.
Expectation-maximisation fits it to all users. Each step sends a few sums per task through one
aggregation and only the fitted probabilities to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.config import PERIOD_DAYS
from churnlens.session import cut_lineage

STATES = ("away", "open", "watch", "react", "create")
REACTIONS = ("like", "follow", "share", "comment", "report")
# The first guess comes from this many distinct chains; the fit itself reads all of them.
START_CHAINS, STARTS, START_STEPS = 2000, 20, 30


def daily_states(daily: DataFrame, last_day: int = PERIOD_DAYS) -> DataFrame:
    """(``user_id``, ``states``): the strongest thing a user did on each day from registration to ``last_day``.

    The aligned daily rollup has a row for every user's registration day, their first one.
    """
    reacted = sum((F.col(f"events_{t}") for t in REACTIONS), F.lit(0)) > 0
    state = (F.when(F.col("events_upload") > 0, "create").when(reacted, "react").when(F.col("events_play") > 0, "watch")
             .when(F.col("events_launch") > 0, "open").otherwise("away"))
    seen = daily.where(F.col("day") <= last_day).groupBy("user_id").agg(
        F.min("day").alias("_first"), F.map_from_entries(F.collect_list(F.struct("day", state))).alias("_seen"))
    days = F.sequence(F.col("_first"), F.lit(last_day))
    return seen.select("user_id", F.transform(
        days, lambda d: F.coalesce(F.try_element_at("_seen", d), F.lit("away"))).alias("states"))


def _counts(chains: pd.Series) -> np.ndarray:
    """Per chain, its first state and its moves between states, as counts side by side."""
    n, k = len(chains), len(STATES)
    lengths = np.fromiter(map(len, chains), np.int64, n)
    codes = np.concatenate([*chains, np.zeros(0, np.int64)]).astype(np.int64)
    owner = np.repeat(np.arange(n), lengths)
    counts = np.zeros((n, k + k * k))
    first = np.ones(len(codes), bool)
    first[1:] = owner[1:] != owner[:-1]
    counts[owner[first], codes[first]] = 1
    later = np.flatnonzero(~first)
    np.add.at(counts, (owner[later], k + codes[later - 1] * k + codes[later]), 1)
    return counts


@dataclass
class BehaviourTypes:
    """Share, first-state and next-state probabilities of each type, and the log-likelihood after each step."""

    share: np.ndarray
    first: np.ndarray
    moves: np.ndarray
    history: tuple[float, ...] = ()

    def _joint(self, counts: np.ndarray) -> np.ndarray:
        chances = np.hstack([self.first, self.moves.reshape(len(self.share), -1)])
        return counts @ np.log(np.maximum(chances, 1e-300)).T + np.log(np.maximum(self.share, 1e-300))

    def expected(self, counts: np.ndarray, users: np.ndarray) -> np.ndarray:
        """Sums for the next step: per type its users and their expected counts; the log-likelihood comes last."""
        joint = self._joint(counts)
        top = joint.max(axis=1, keepdims=True)
        chance = np.exp(joint - top)
        total = chance.sum(axis=1, keepdims=True)
        weight = chance / total * users[:, None]
        sums = np.hstack([weight.sum(axis=0)[:, None], weight.T @ counts])
        return np.append(sums.ravel(), users @ (top + np.log(total))[:, 0])

    def improved(self, sums: np.ndarray) -> "BehaviourTypes":
        """The most likely model given the expected counts; a state that a type never leaves keeps its chances."""
        k = len(STATES)
        table = sums[:-1].reshape(len(self.share), -1)
        first, moves = table[:, 1:k + 1], table[:, k + 1:].reshape(-1, k, k)

        def shares(x, before):
            total = x.sum(axis=-1, keepdims=True)
            return np.where(total > 0, x / np.where(total > 0, total, 1), before)
        return BehaviourTypes(shares(table[:, 0], self.share), shares(first, self.first), shares(moves, self.moves),
                              (*self.history, float(sums[-1])))

    def assign(self, users: DataFrame) -> DataFrame:
        """``users`` with their most probable ``type``, from 1, and its ``probability`` given their ``states``."""
        def most_probable(chains: pd.Series) -> pd.DataFrame:
            joint = self._joint(_counts(chains))
            best = joint.argmax(axis=1)
            return pd.DataFrame({"type": best + 1, "probability": 1 / np.exp(joint - joint.max(axis=1, keepdims=True)).sum(axis=1)})
        found = F.pandas_udf(most_probable, "type int, probability double")
        return users.withColumn("_found", found(_codes())).select(*users.columns, "_found.type", "_found.probability")

    def table(self, spark: SparkSession) -> DataFrame:
        """One row per type and state: the type's share, the state's chance to be first and those of the next state."""
        rows = [(t + 1, float(self.share[t]), s, float(self.first[t, i]), dict(zip(STATES, map(float, self.moves[t, i]))))
                for t in range(len(self.share)) for i, s in enumerate(STATES)]
        return spark.createDataFrame(rows, "type int, share double, state string, first double, next map<string, double>")


def _codes():
    names = F.array(*map(F.lit, STATES))
    return F.transform("states", lambda s: (F.array_position(names, s) - 1).cast("int"))


def _started(counts: np.ndarray, users: np.ndarray, types: int, seed: int) -> BehaviourTypes:
    """The best of several short fits to a few chains, each begun at chains drawn at random."""
    rng, k, best = np.random.default_rng(seed), len(STATES), None
    for _ in range(STARTS):
        drawn = counts[rng.choice(len(counts), types, replace=len(counts) < types)] + 0.5
        moves = drawn[:, k:].reshape(types, k, k)
        model = BehaviourTypes(np.full(types, 1 / types), drawn[:, :k] / drawn[:, :k].sum(axis=1, keepdims=True),
                               moves / moves.sum(axis=2, keepdims=True))
        for _ in range(START_STEPS):
            model = model.improved(model.expected(counts, users))
        if best is None or model.history[-1] > best.history[-1]:
            best = model
    # No chance starts at zero, since a zero would stay one for the chains not drawn.
    return BehaviourTypes(best.share * 0.99 + 0.01 / types, best.first * 0.99 + 0.01 / k, best.moves * 0.99 + 0.01 / k)


def fit_behaviour_types(users: DataFrame, types: int = 5, max_steps: int = 60, least_gain: float = 1e-5,
                        seed: int = 7) -> BehaviourTypes:
    """Fit ``types`` behaviour types to the ``states`` of all users; type 1 has the most users.

    Equal chains are counted once, with their number of users. The fit ends when a step gains less than
    ``least_gain`` per user in log-likelihood. Without users all types are alike.
    """
    chains = cut_lineage(users.groupBy(_codes().alias("chain")).agg(F.count(F.lit(1)).alias("users")))
    few = chains.orderBy(F.xxhash64("chain"), "chain").limit(START_CHAINS).toPandas()
    if few.empty:
        k = len(STATES)
        return BehaviourTypes(np.full(types, 1 / types), np.full((types, k), 1 / k), np.full((types, k, k), 1 / k))
    model = _started(_counts(few["chain"]), few["users"].to_numpy(float), types, seed)
    everyone = chains.agg(F.sum("users")).first()[0]
    for _ in range(max_steps):
        model = model.improved(_sums(chains, model))
        if len(model.history) > 1 and model.history[-1] - model.history[-2] < least_gain * everyone:
            break
    sizes = dict(model.assign(users).groupBy("type").count().collect())
    order = sorted(range(types), key=lambda t: (-sizes.get(t + 1, 0), t))
    return BehaviourTypes(model.share[order], model.first[order], model.moves[order], model.history)


def _sums(chains: DataFrame, model: BehaviourTypes) -> np.ndarray:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(model.expected(_counts(b["chain"]), b["users"].to_numpy(float)) for b in batches if len(b))
        if np.ndim(total):
            yield pd.DataFrame({"cell": np.arange(len(total)), "value": total})
    rows = chains.mapInPandas(run, "cell int, value double").groupBy("cell").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(rows)])
