"""Recommend the highest price at which a listing is predicted to have high occupancy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staycast.functions.sql import literals
from staycast.models.store import ServedModel
from staycast.operators.columns import aggregate, with_columns
from staycast.operators.encoding import Encoder
from staycast.schemas import ID
from staycast.serving.predictions import expected_inputs, predict

PRICE_CHANGES = range(-50, 51, 5)


def price_advice(
    listings: DataFrame,
    encoder: Encoder,
    model: ServedModel | None,
    pct_changes: Sequence[int] = PRICE_CHANGES,
) -> DataFrame:
    """Return each listing's `price`, `score` and the highest of `pct_changes` that predicts high occupancy.

    All candidates are scored because a forest's score is not necessarily monotonic in price. The recommendation is
    null if none qualifies. A listing's candidates are generated, scored and partially aggregated within one task, so
    only one row per listing is shuffled.
    """
    change_expr = f"explode(array({literals(sorted({0, *pct_changes}))})) AS change"
    candidates = listings.selectExpr("*", "price AS own_price", change_expr)
    repriced = with_columns(
        candidates, {"price": "IF(change = 0, price, price * (100 + change) / 100)"}
    )
    inputs = encoder.to_model_inputs(
        repriced, [ID, "own_price", "change", "price"], expected_inputs(model)
    )
    recommendations = aggregate(
        predict(inputs, model),
        [ID, "own_price"],
        "max(score) FILTER (WHERE change = 0) AS score",
        "max(struct(change, price, score)) FILTER (WHERE prediction = 1) AS best",
    )
    return recommendations.selectExpr(
        ID,
        "own_price AS price",
        "score",
        "best.change AS change_pct",
        "best.price AS recommended_price",
        "best.score AS recommended_score",
    )
