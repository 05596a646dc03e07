"""Bootstrap confidence intervals for over rates."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.reports.prop_results import filter_decided_props
from hashmark.schemas import ddl, typed

COLUMNS = {
    **typed("string", "market", "time_slot"),
    **typed("bigint", "props", "games"),
    **typed("double", "over_rate", "rate_low", "rate_high"),
}


def over_rate_intervals(
    results: DataFrame, n_resamples: int = 2000, seed: int = 0
) -> DataFrame:
    """Return the over rate per market and time slot, with a 95% cluster bootstrap confidence interval.

    Props within a game are correlated, so whole games are resampled. Games with the same prop and
    over counts are interchangeable: Spark aggregates each group to a histogram of those counts, and
    each resample is one multinomial draw from it, at a cost independent of the number of games.
    """

    def bootstrap_group(key: tuple[str, str], histogram: pd.DataFrame) -> pd.DataFrame:
        histogram = histogram.sort_values(["props", "overs"])
        bins = histogram[["props", "overs"]].to_numpy()
        game_counts = histogram["games"].to_numpy()
        rng = np.random.default_rng(seed)
        samples = np.array(
            [
                rng.multinomial(game_counts.sum(), game_counts / game_counts.sum())
                @ bins
                for _ in range(n_resamples)
            ]
        )
        low, high = np.percentile(samples[:, 1] / samples[:, 0], [2.5, 97.5])
        n_props, n_overs = game_counts @ bins
        return pd.DataFrame(
            [(*key, n_props, game_counts.sum(), n_overs / n_props, low, high)]
        )

    return (
        filter_decided_props(results)
        .groupBy("market", "time_slot", "game_id")
        .agg(F.count("*").alias("props"), F.count_if("went_over").alias("overs"))
        .groupBy("market", "time_slot", "props", "overs")
        .agg(F.count("*").alias("games"))
        .groupBy("market", "time_slot")
        .applyInPandas(bootstrap_group, ddl(COLUMNS))
    )
