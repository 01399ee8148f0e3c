"""Model settings of the forecasting recipe: 5000 boosting rounds with
patience 150, 1000 trees, 500 epochs, 50 tuning trials. A caller that wants a
shorter run passes a ``Preset`` of its own."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Preset:
    seeds: tuple[int, ...] = (42, 123, 999)
    folds: int = 5
    max_rounds: int = 5000
    patience: int = 150
    chunk: int = 25
    tune_rounds: int = 3000
    tune_patience: int = 50
    tune_trials: int = 50
    tune_folds: int = 3
    forest_trees: int = 1000
    forest_part: int = 50
    forest_depth: int = 30
    network_epochs: int = 500
    network_patience: int = 20
    parallelism: int = 4
    tree_memory_mb: int = 256


FULL = Preset()

# Search space of the tuned booster: (low, high, log scale) per setting.
TUNING_SPACE = {
    "step": (0.003, 0.05, True),
    "depth": (4, 10, False),
    "min_rows": (10, 60, False),
    "features": (0.5, 1.0, False),
    "rows": (0.5, 1.0, False),
}
