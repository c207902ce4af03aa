"""Apportion a total among any number of parties, as capped proportional shares or Sainte-Lague seats.

The parties stay in a DataFrame; only aggregates are collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, least, lit, when

from tallywalk.llm.corpus import replicate_rows, add_rank


def allocate_capped_shares(
    parties_df: DataFrame, weight: Column, cap: Column, total: float
) -> Column:
    """Allocate ``total`` in proportion to ``weight``, redistributing any excess over ``cap`` to uncapped parties.

    ``parties_df`` should be materialized. Each iteration caps the parties whose share exceeds their
    cap, until none does. If the caps sum to less than ``total``, every party with a positive weight
    receives its cap.
    """
    is_capped, prev_n_capped = lit(False), -1
    while True:
        n_capped, capped_total, uncapped_weight = parties_df.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            return when(weight > 0, cap).otherwise(0).cast("double")
        share = weight * float(total - (capped_total or 0)) / float(uncapped_weight)
        if n_capped <= prev_n_capped:
            return least(share, cap.cast("double"))
        is_capped, prev_n_capped = share > cap, n_capped


def allocate_sainte_lague(
    parties_df: DataFrame, key: str, votes: Column, capacity: Column, n_seats: int
) -> DataFrame:
    """Allocate seats by highest quotient and return ``key, nth, seat``, with ``seat`` numbered from 0.

    ``parties_df`` should be materialized. A party's zero-based ``nth`` seat has the quotient
    ``votes / (2 * nth + 1)``. Ties go to the lower key. No party exceeds its ``capacity``, so fewer
    than ``n_seats`` seats are returned if all parties are full. The first k seats always form the
    apportionment of k seats, so any consecutive range of seats is proportional to within one or two
    seats per party.
    """
    parties_df = parties_df.filter(votes > 0)
    total_votes, total_capacity = parties_df.agg(F.sum(votes), F.sum(capacity)).first()
    n_seats = min(n_seats, total_capacity or 0)

    def count_candidate_seats(divisor: float) -> Column:
        """Count a party's quotients of at least half the divisor, plus one for rounding error, up to its capacity."""
        return least(floor(least(votes / divisor + 1.5, capacity)), capacity)

    # Lower the divisor until enough quotients qualify, so that only those need to be expanded into rows.
    divisor = (total_votes or 1) / max(n_seats, 1)
    while n_seats:
        party_seats = floor(least(votes / divisor + 0.5, capacity))
        n_allocated = parties_df.agg(F.sum(party_seats)).first()[0]
        if n_allocated >= n_seats:
            break
        divisor *= min(max(n_allocated / n_seats, 0.5), 0.9)

    candidates_df = replicate_rows(
        parties_df.withColumn("_votes", votes), count_candidate_seats(divisor), "nth"
    )
    candidates_df = candidates_df.select(
        key, "nth", (-col("_votes") / (2 * col("nth") + 1)).alias("_claim")
    )
    return (
        add_rank(candidates_df, ["_claim", key], "seat")
        .filter(col("seat") < n_seats)
        .drop("_claim")
    )
