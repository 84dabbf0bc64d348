"""Anomaly scoring of new transactions against each card's history.

Amount, time of day and city each contribute a score in nats, roughly the negative log-likelihood
of that value for the card, and the total score is their sum. Per-card statistics are smoothed with
a global prior worth a few transactions, so new or rarely used cards are scored conservatively.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count_if,
    floor,
    get,
    greatest,
    hour,
    lit,
    log,
    log1p,
    struct,
    when,
    zeroifnull,
)

from cardsentry.functions.text import card_key
from cardsentry.operators.lookup import Lookup
from cardsentry.storage.scratch import materialize_with_metric

HOURS_PER_BAND = 6
HOUR_BAND_COLUMNS = tuple(f"band_{band}" for band in range(24 // HOURS_PER_BAND))
TOTAL_COLUMNS = ("amounts", "log_sum", "log_squares", "located", *HOUR_BAND_COLUMNS)
ANOMALY_SCORE_COLUMNS = ("amount_surprise", "hour_surprise", "place_surprise")

# Pseudo-count of the global prior: a card needs more transactions than this to outweigh it.
PRIOR_WEIGHT = 5.0
MIN_VARIANCE = 0.01


@dataclass(frozen=True)
class BehaviourBaseline:
    """Historical statistics per card, per card and city, and across all cards."""

    cities: Lookup
    cards: Lookup
    places: Lookup
    overall: Row

    @classmethod
    def learn(cls, history: DataFrame, terminal_cities: DataFrame) -> BehaviourBaseline:
        """Aggregate the transaction history into a baseline in a single pass."""
        cities = Lookup(terminal_cities, ["terminal"])
        history = history.select("card_num", "terminal", "trans_date", "amt")
        features = _with_features(history.filter(col("card_num").isNotNull()), cities)
        card_city_stats = features.groupBy("card_num", "city").agg(
            F.count("log_amt").alias("amounts"),
            F.sum("log_amt").alias("log_sum"),
            F.sum(col("log_amt") ** 2).alias("log_squares"),
            F.count("city").alias("located"),
            *(
                count_if(col("band") == band).alias(name)
                for band, name in enumerate(HOUR_BAND_COLUMNS)
            ),
        )
        sum_exprs = [F.sum(name).alias(name) for name in TOTAL_COLUMNS]
        card_city_stats, global_stats = materialize_with_metric(
            card_city_stats, struct(*sum_exprs)
        )
        visit_counts = card_city_stats.select(
            "card_num", "city", col("located").alias("visits")
        )
        cards = Lookup(
            card_city_stats.groupBy("card_num").agg(*sum_exprs), ["card_num"]
        )
        return cls(
            cities, cards, Lookup(visit_counts, ["card_num", "city"]), global_stats
        )

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add ``city``, the ``ANOMALY_SCORE_COLUMNS`` and their sum, ``score``. Null features score 0."""
        enriched = self.cards.join(_with_features(transactions, self.cities), "left")
        enriched = self.places.join(enriched, "left").fillna(
            0, subset=[*TOTAL_COLUMNS, "visits"]
        )
        scores = (
            self._amount_surprise(),
            self._hour_surprise(),
            _location_anomaly_score(),
        )
        return (
            enriched.withColumns(
                {name: zeroifnull(s) for name, s in zip(ANOMALY_SCORE_COLUMNS, scores)}
            )
            .withColumn("score", sum(map(col, ANOMALY_SCORE_COLUMNS)))
            .select(*transactions.columns, "city", *ANOMALY_SCORE_COLUMNS, "score")
        )

    def _amount_surprise(self) -> Column:
        """Return half the squared z-score of the log amount, using the card's smoothed statistics."""

        def smoothed_mean(sum_column: str) -> Column:
            global_mean = (self.overall[sum_column] or 0.0) / (
                self.overall["amounts"] or 1
            )
            return (col(sum_column) + PRIOR_WEIGHT * global_mean) / (
                col("amounts") + PRIOR_WEIGHT
            )

        mean = smoothed_mean("log_sum")
        variance = greatest(smoothed_mean("log_squares") - mean**2, lit(MIN_VARIANCE))
        amount_score = (col("log_amt") - mean) ** 2 / variance / 2
        return amount_score if self.overall["amounts"] else lit(0.0)

    def _hour_surprise(self) -> Column:
        """Return the log frequency ratio of the card's most common hour band to this transaction's band."""
        global_counts = [(self.overall[name] or 0) + 1 for name in HOUR_BAND_COLUMNS]
        priors = [PRIOR_WEIGHT * count / sum(global_counts) for count in global_counts]
        smoothed_counts = array(
            *(col(name) + prior for name, prior in zip(HOUR_BAND_COLUMNS, priors))
        )
        return log(array_max(smoothed_counts) / get(smoothed_counts, "band"))


def _location_anomaly_score() -> Column:
    """Return the negative log frequency of this city for the card, including the current transaction."""
    return when(
        col("city").isNotNull(), log((col("located") + 1) / (col("visits") + 1))
    )


def _with_features(transactions: DataFrame, cities: Lookup) -> DataFrame:
    return cities.join(transactions, "left").withColumns(
        {
            "card_num": card_key(),
            "log_amt": log1p(F.abs("amt")),
            "band": floor(hour("trans_date") / HOURS_PER_BAND).cast("int"),
        }
    )
