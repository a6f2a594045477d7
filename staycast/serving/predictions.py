"""Generate predictions with the served model. Without a model, results are empty but keep their schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staycast.functions.numeric import predicted_class
from staycast.functions.sql import literal
from staycast.models.store import ServedModel
from staycast.operators.vectors import align_inputs
from staycast.schemas import ID

OCCUPANCY_LEVEL_EXPR = (
    "IF(prediction = 1, 'High Occupancy', 'Low Occupancy') AS occupancy_level"
)
# Fallback map centre (Buenos Aires) for listings without valid coordinates.
DEFAULT_LATITUDE = -34.6037
DEFAULT_LONGITUDE = -58.3816
LISTING_LINK_PREFIX = "https://stays.example/rooms/"


def expected_inputs(model: ServedModel | None) -> list[str]:
    return model.forest.input_names if model else []


def predict(df: DataFrame, model: ServedModel | None) -> DataFrame:
    """Replace `features`, which must be in model input order, with `score`, `prediction` and `model_version`."""
    scored = (
        model.forest.score(df)
        if model
        else df.filter("false").selectExpr("*", "0D AS score")
    )
    return scored.selectExpr(
        "* EXCEPT (features)",
        f"{predicted_class('score')} AS prediction",
        f"CAST({literal(model and model.version)} AS BIGINT) AS model_version",
    )


def predict_encoded(encoded: DataFrame, model: ServedModel | None) -> DataFrame:
    """Align encoded feature columns with the model's inputs and run `predict`."""
    return predict(align_inputs(encoded, expected_inputs(model)), model)


def predict_unencoded(
    listings: DataFrame, passthrough_columns: Sequence[str], model: ServedModel
) -> DataFrame:
    """Encode raw features with the model's encoder and run `predict`, retaining `passthrough_columns`."""
    return predict(
        model.encoder.to_model_inputs(
            listings, passthrough_columns, model.forest.input_names
        ),
        model,
    )


def build_map_points(predictions: DataFrame) -> DataFrame:
    """Format predictions for a map. Coordinates that are both in [-1, 1] are treated as accidentally standardised."""
    has_invalid_coordinates = "looks_scaled OR lat IS NULL OR lon IS NULL"
    return predictions.selectExpr(
        ID,
        "coalesce(abs(lat) <= 1 AND abs(lon) <= 1, false) AS looks_scaled",
        f"IF({has_invalid_coordinates}, {literal(DEFAULT_LATITUDE)}, lat) AS center_lat",
        f"IF({has_invalid_coordinates}, {literal(DEFAULT_LONGITUDE)}, lon) AS center_lon",
        f"concat('{LISTING_LINK_PREFIX}', CAST({ID} AS STRING)) AS link",
        "score",
        OCCUPANCY_LEVEL_EXPR,
    )
