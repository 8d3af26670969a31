"""The info job: summarize a server using only its model listing."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldatlas.operators.listing import compute_instance_totals, rank_models

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class InstanceInfo:
    total_models: int
    total_explores: int
    ranking: DataFrame


def run_info(listing: DataFrame, k: int | None = None) -> InstanceInfo:
    """Rank all non-empty models, or the top `k`. Totals are set even if the ranking is empty."""
    n_models, n_explores = compute_instance_totals(listing).first()
    logger.info("The server lists %d models with %d explores", n_models, n_explores)
    totals = {"total_models": n_models, "total_explores": n_explores}
    columns = {name: F.lit(value).cast("long") for name, value in totals.items()}
    return InstanceInfo(**totals, ranking=rank_models(listing, k).withColumns(columns))
