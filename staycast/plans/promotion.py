"""Standalone jobs that register logged runs as model versions and evaluate them for promotion.

Versions, aliases and promotion decisions share one table that each job writes once, so updates are atomic.
"""

from pyspark.sql import DataFrame

from staycast.models import succession
from staycast.models.store import ModelStore


def register_model_versions(store: ModelStore, runs_df: DataFrame) -> None:
    """Register each finished, unregistered run as the next version of its model, excluding trial runs."""
    store.replace_history(
        succession.register_new_runs(store.history(), store.with_input_names(runs_df))
    )


def promote_model_versions(store: ModelStore, runs_df: DataFrame) -> None:
    """Evaluate pending versions for promotion, in order, using the test AUCs in `runs_df`."""
    store.replace_history(
        succession.resolve_pending_promotions(store.history(), runs_df)
    )
