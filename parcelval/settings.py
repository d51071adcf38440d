"""Configuration for listing cleaning and model training."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Cleaning rules and hyperparameters. Saved tables and models are keyed by these values."""

    # Inclusive valid ranges for a plot: (column, min, max).
    ranges: tuple[tuple[str, float, float], ...] = (
        ("area_m2", 20, 5000),
        ("frontage_m", 0, 100),
        ("road_width_m", 0, 100),
        ("district_code", 1, 7),
        ("price_million_vnd", 100, 200000),
    )
    # Unit prices outside these two quantiles are outliers.
    trim_quantiles: tuple[float, float] = (0.05, 0.95)
    min_rows: int = 20

    seed: int = 42
    test_share: float = 0.2

    epochs: int = 3000
    learning_rate: float = 0.003

    trees: int = 400
    max_depth: int = 6
    min_leaf_rows: int = 10
    # Candidate thresholds come from about pilot_rows training rows; price steps and trees are fitted
    # on all training rows. Thresholds not needed for accuracy are added up to max_cells cells.
    pilot_rows: int = 16_000
    max_cells: int = 2**18

    def __post_init__(self) -> None:
        low, high = self.trim_quantiles
        if not 0 <= low <= high <= 1:
            raise ValueError("trim_quantiles must be two ascending fractions")
        if not 0 < self.test_share < 1:
            raise ValueError("test_share must leave both training and test rows")
        # These two limits bound the size of the forest and of the aggregates it is trained on.
        if not (0 <= self.max_depth <= 12 and 1 <= self.max_cells <= 2**24):
            raise ValueError("max_depth may be 0 to 12, and max_cells 1 to 2**24")


DEFAULTS = Settings()
