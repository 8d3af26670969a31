"""Exact co-occurrence counts for fields that are often used together in an explore's queries.

Generating all pairs from a field list is quadratic in its length. To limit that cost:

1. Identical lists are merged into one weighted *basket*, and fields that are infrequent in their
   explore are pruned.
2. Short baskets are exploded into pairs, which gives a bounded number of rows per basket.
3. In long baskets, pairs are generated only for fields that are frequent *among long baskets*. Any
   other pair can reach the threshold only if it also occurs in a short basket, so it is a candidate
   from step 2 and only needs to be looked up in the few long baskets containing its rarer field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldatlas.functions.aggregates import total
from fieldatlas.layout import FIELD_KEY, EXPLORE_KEY
from fieldatlas.operators import usage
from fieldatlas.operators.joins import lookup, salted_join
from fieldatlas.storage import materialize

_PAIR_KEY = (*EXPLORE_KEY, "field_a", "field_b")


def fields_used_together(
    events: DataFrame, min_queries: int = 10, max_short_basket_size: int = 128
) -> DataFrame:
    """Return the field pairs used in at least `min_queries` of an explore's queries, with lift.

    `max_short_basket_size` only affects how a basket is processed, not the result.
    """
    is_long = F.array_size("names") > max_short_basket_size
    baskets = usage.baskets(
        usage.filter_events_with_explore(events), *EXPLORE_KEY
    ).drop("ran_at")
    baskets = materialize(baskets.withColumn("is_long", is_long), "baskets")
    items = baskets.withColumn("field_name", F.explode("names")).drop("names")
    frequent_fields = materialize(
        items.groupBy(*FIELD_KEY)
        .agg(
            F.sum("weight").alias("n_uses"),
            (total(F.when(F.col("is_long"), F.col("weight"))) >= min_queries).alias(
                "often_long"
            ),
        )
        .filter(F.col("n_uses") >= min_queries),
        "frequent-names",
    )
    items = lookup(items, frequent_fields, FIELD_KEY)

    pair_counts = _count_short_basket_pairs(items.filter(~F.col("is_long")))
    if not baskets.filter("is_long").isEmpty():
        pair_counts = _add_long_basket_pairs(
            materialize(pair_counts, "pairs"), items.filter("is_long")
        )
    return _with_lift(
        pair_counts.filter(F.col("n_queries") >= min_queries), frequent_fields, baskets
    )


def _count_short_basket_pairs(items: DataFrame) -> DataFrame:
    subsequent_names = F.slice("names", F.col("place") + 2, F.array_size("names"))
    return (
        items.groupBy(*EXPLORE_KEY, "basket", "weight")
        .agg(F.sort_array(F.collect_list("field_name")).alias("names"))
        .select("*", F.posexplode("names").alias("place", "field_a"))
        .withColumn("field_b", F.explode(subsequent_names))
        .groupBy(*_PAIR_KEY)
        .agg(F.sum("weight").alias("n_queries"))
    )


def _add_long_basket_pairs(pair_counts: DataFrame, items: DataFrame) -> DataFrame:
    def select_side(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            *EXPLORE_KEY, "basket", "weight", F.col("field_name").alias(side)
        )

    def match_candidate_pairs(
        side: str, other_side: str, other_items: DataFrame
    ) -> DataFrame:
        candidates = pair_counts.join(
            select_side(infrequent_items, side), [*EXPLORE_KEY, side]
        )
        return candidates.join(
            select_side(other_items, other_side), ["basket", other_side], "left_semi"
        )

    frequent_items = items.filter("often_long")
    infrequent_items = items.filter(~F.col("often_long"))
    right_items = select_side(frequent_items, "field_b").select("basket", "field_b")
    self_joined = salted_join(
        select_side(frequent_items, "field_a"), right_items, "basket"
    )
    occurrence_dfs = (
        self_joined.filter(F.col("field_a") < F.col("field_b")),
        match_candidate_pairs("field_a", "field_b", items),
        match_candidate_pairs("field_b", "field_a", frequent_items),
    )
    combined = pair_counts
    for occurrence_df in occurrence_dfs:
        combined = combined.union(occurrence_df.select(*_PAIR_KEY, "weight"))
    return combined.groupBy(*_PAIR_KEY).agg(F.sum("n_queries").alias("n_queries"))


def _with_lift(
    pairs: DataFrame, frequent_fields: DataFrame, baskets: DataFrame
) -> DataFrame:
    for side in ("field_a", "field_b"):
        field_counts = frequent_fields.select(*FIELD_KEY, "n_uses").toDF(
            *EXPLORE_KEY, side, f"{side}_uses"
        )
        pairs = lookup(pairs, field_counts, [*EXPLORE_KEY, side])
    explore_totals = baskets.groupBy(*EXPLORE_KEY).agg(
        F.sum("weight").cast("double").alias("n_all")
    )
    marginal_product = F.col("field_a_uses").cast("double") * F.col("field_b_uses")
    return lookup(pairs, explore_totals, EXPLORE_KEY).select(
        *_PAIR_KEY,
        "n_queries",
        (F.col("n_queries") * F.col("n_all") / marginal_product).alias("lift"),
    )
