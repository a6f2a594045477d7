"""Job configuration."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field

from staycast.schemas import CATEGORICAL_FEATURES, FEATURES, TARGET

SEED = 42
DECISION_THRESHOLD = 0.5
PRODUCTION_MODEL = "occupancy_prod"
CHAMPION = "champion"
CHALLENGER = "challenger"


@dataclass(frozen=True)
class Config:
    """Configuration for the feature, training and scoring jobs.

    Raw listings are read from the `listings` table if `read_stored` is set, from the `listing_files` table if
    `read_downloads` is set, and from `city_files`, which maps cities to CSV files. `slug_indicators` slugifies one-hot
    column names to match what served models expect (`room_type_private_room`); otherwise they use the raw category
    value. If `n_trials` is 0, the first random forest skips hyperparameter search and uses the defaults.
    `model_alias`, `features_path` and `output_path` apply to the scoring job; the paths default to the workspace's
    encoded table and its `predictions` directory.
    """

    read_stored: bool = True
    read_downloads: bool = True
    city_files: Mapping[str, str] = field(default_factory=dict)
    target: str = TARGET
    features: tuple[str, ...] = FEATURES
    categorical_features: tuple[str, ...] = CATEGORICAL_FEATURES
    test_share: float = 0.3
    slug_indicators: bool = True
    seed: int = SEED
    model_name: str = PRODUCTION_MODEL
    model_alias: str = CHAMPION
    n_trials: int = 10
    n_folds: int = 5
    features_path: str | None = None
    output_path: str | None = None

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1:
            raise ValueError(
                f"test_share must lie between 0 and 1, not {self.test_share}"
            )
        if self.n_trials < 0 or self.n_folds < 2:
            raise ValueError(
                "a search needs at least two folds, and its trials cannot be negative"
            )
        if self.target in self.features:
            raise ValueError(f"the target {self.target} cannot be a feature")
        if missing_features := set(self.categorical_features) - set(self.features):
            raise ValueError(
                f"categorical features missing from the feature list: {sorted(missing_features)}"
            )

    @property
    def numeric_features(self) -> tuple[str, ...]:
        return tuple(
            name for name in self.features if name not in self.categorical_features
        )

    @classmethod
    def from_toml(cls, text: str) -> "Config":
        """Parse a config from a TOML string, using defaults for omitted settings."""
        settings = tomllib.loads(text)
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in settings.items()
            }
        )
