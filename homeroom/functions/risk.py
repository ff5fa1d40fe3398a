"""Convert model output to probabilities, predictions, risk bands and top contributing features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, sort_array, struct, transform

from homeroom.functions.basics import name_at

# Published risk bands and their probability thresholds. Upper bounds are inclusive.
RISK_BANDS = ("0-20%", "20-40%", "40-60%", "60-80%", ">80%")
RISK_BAND_EDGES = (0.2, 0.4, 0.6, 0.8)

DECISION_THRESHOLD = 0.5

DRIVER_COLUMNS = ("first_driver", "second_driver", "third_driver")


def log_odds_to_probability(log_odds: Column) -> Column:
    """Convert log-odds to an attrition probability using the sigmoid function."""
    return 1 / (1 + exp(-log_odds))


def predicts_leaving(chance: Column) -> Column:
    """Return whether the attrition probability is strictly above ``DECISION_THRESHOLD``."""
    return chance > DECISION_THRESHOLD


def risk_band_index(chance: Column) -> Column:
    """Return the zero-based index in ``RISK_BANDS`` for a probability."""
    return sum((chance > edge).cast("int") for edge in RISK_BAND_EDGES)


def risk_band(chance: Column) -> Column:
    """Return the published risk band label for a probability."""
    return name_at(RISK_BANDS, risk_band_index(chance))


def rank_attributions(attributions: Column) -> Column:
    """Sort attributions by descending absolute value, as ``(position, attribution)`` structs.

    Ties are broken by ascending position. Features rank the same whether they raise or lower risk.
    """

    def add_sort_key(value: Column, position: Column) -> Column:
        sort_key = (-F.abs(value)).alias("order")
        return struct(sort_key, position.alias("position"), value.alias("attribution"))

    return sort_array(transform(attributions, add_sort_key))


def top_drivers(ranked: Column, feature_names: Sequence[str]) -> dict[str, Column]:
    """Map ``DRIVER_COLUMNS`` to the top three feature names from a ``rank_attributions`` array."""
    return {
        column: name_at(feature_names, ranked[rank]["position"])
        for rank, column in enumerate(DRIVER_COLUMNS)
    }
