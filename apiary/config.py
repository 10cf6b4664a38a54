"""Column names, validation rules and model settings.

The defaults describe the hive readings: one row per reading, keyed by ``sensor_id``
and labelled with the colony strength ``size``.  Everything is a parameter, so other
column names or rules can be passed in without code changes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

KEY = "sensor_id"
LABEL = "size"
ROW_ID = "row_id"

TEMPERATURE_SENSOR = "temperature_sensor"
TEMPERATURE_GATEWAY = "temperature_gateway"
SIGNAL = "ihs_to_gw_transmission_strength"

# The two temperatures get full per-sensor statistics; the signal gets mean and spread.
BASE_TEMPERATURES = (TEMPERATURE_SENSOR, TEMPERATURE_GATEWAY)
MEASURES = (TEMPERATURE_SENSOR, TEMPERATURE_GATEWAY, SIGNAL)

# The reading columns in their canonical order (without the row id).
READING_COLUMNS = (
    "sensor_id",
    "timestamp",
    "temperature_sensor",
    "firmware_version_sensor",
    "gateway_id",
    "timestamp_gateway",
    "ihs_to_gw_transmission_strength",
    "firmware_version_gateway",
    "temperature_gateway",
    "experiment_point_id",
    "size",
)

# The ten fields of a scoring record, in contract order.
RECORD_FIELDS = (
    "sensor_id",
    "timestamp",
    "temperature_sensor",
    "firmware_version_sensor",
    "gateway_id",
    "timestamp_gateway",
    "ihs_to_gw_transmission_strength",
    "firmware_version_gateway",
    "temperature_gateway",
    "experiment_point_id",
)

# Columns a training or evaluation table must have, in report order.
REQUIRED_COLUMNS = ("sensor_id", "timestamp", "temperature_sensor", "temperature_gateway", "size")

# Plausible ranges of the measures (inclusive limits), in report order.
RANGE_RULES = (
    (TEMPERATURE_SENSOR, 0.0, 60.0),
    (TEMPERATURE_GATEWAY, 0.0, 60.0),
    (SIGNAL, -150.0, 50.0),
)

# Signal strength above this value is flagged as a strong link.
HIGH_SIGNAL_THRESHOLD = 10.0

# Text tokens read as missing values in CSV cells.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

STAT_SUFFIXES = ("mean", "std", "min", "max")


def temperature_features(column: str) -> list[str]:
    """The five per-sensor features of one temperature column, in model order."""
    return [f"{column}_{s}" for s in ("mean", "std", "min", "max", "range")]


def signal_features(column: str = SIGNAL) -> list[str]:
    """The four signal features, in model order."""
    return [
        f"{column}_high_signal",
        f"{column}_mean_by_sensor",
        f"{column}_std_by_sensor",
        f"{column}_deviation_from_sensor_mean",
    ]


# The fourteen candidate features in model order.
FEATURE_CANDIDATES = tuple(
    temperature_features(TEMPERATURE_SENSOR) + temperature_features(TEMPERATURE_GATEWAY) + signal_features(SIGNAL)
)

# The older ten-feature recipe, in its column order.
FIXED_BAND_FEATURES = (
    "temperature_sensor_mean",
    "temperature_gateway_mean",
    "temperature_sensor_std",
    "temperature_gateway_std",
    "sensor_temp_range",
    "gateway_temp_range",
    "ihs_to_gw_transmission_strength_mean",
    "ihs_to_gw_transmission_strength_std",
    "high_transmission",
    "transmission_deviation",
)


@dataclass(frozen=True)
class ForestSettings:
    """Random-forest settings, named as in the run history.

    ``max_depth=None`` means unlimited and maps to the deepest tree that grows (30).
    ``max_features=None`` means the square root of the feature count, rounded down.
    ``min_samples_split`` is kept only for the record.
    ``max_bins`` is the number of ranges that a feature is cut into.
    ``class_weight`` is None or ``"none"``, ``"balanced"``, or a weight per label; ``criterion`` is
    ``"gini"`` or ``"entropy"``; ``max_samples`` is the share of rows drawn for each tree.
    """

    n_estimators: int = 100
    max_depth: int | None = 10
    min_samples_split: int = 5
    min_samples_leaf: int = 2
    random_state: int = 42
    max_features: int | None = None
    max_bins: int = 32
    class_weight: str | dict | None = None
    criterion: str = "gini"
    bootstrap: bool = True
    max_samples: float | None = None

    def as_record(self) -> dict:
        return {
            "n_estimators": self.n_estimators,
            "max_depth": self.max_depth,
            "min_samples_split": self.min_samples_split,
            "min_samples_leaf": self.min_samples_leaf,
            "random_state": self.random_state,
        }


@dataclass(frozen=True)
class FeatureSettings:
    """How the feature table is learned from raw readings."""

    key: str = KEY
    label: str = LABEL
    row_id: str = ROW_ID
    fill_strategy: str = "mean"
    base_temperatures: tuple[str, ...] = BASE_TEMPERATURES
    signal: str = SIGNAL
    # Trim rules, applied in order: (feature column, lower probability, upper probability).
    trim_rules: tuple[tuple[str, float, float], ...] = (("temperature_sensor_mean", 0.01, 0.99),)
    high_signal_threshold: float = HIGH_SIGNAL_THRESHOLD


@dataclass(frozen=True)
class TrainSettings:
    """A whole training run: validation rules, features, split and forest."""

    features: FeatureSettings = field(default_factory=FeatureSettings)
    forest: ForestSettings = field(default_factory=ForestSettings)
    required_columns: tuple[str, ...] = REQUIRED_COLUMNS
    range_rules: tuple[tuple[str, float, float], ...] = RANGE_RULES
    report_nulls: bool = True
    test_size: float = 0.2
    stratify: bool = True
    seed: int = 42


# Forest settings accepted from a configuration; anything else is rejected.
_FOREST_KEYS = {"n_estimators", "max_depth", "min_samples_split", "min_samples_leaf", "random_state", "max_features", "max_bins", "n_jobs",
                "class_weight", "criterion", "bootstrap", "max_samples"}


def settings_from_config(config: dict) -> TrainSettings:
    """Training settings from a nested configuration with the sections
    ``data``, ``preprocessing``, ``model`` and ``training`` (e.g. a parsed YAML file).

    Missing keys take the defaults, except that only configured validation rules apply: without
    ``data.validation``, nothing is validated.  Range rules keep the configured order; trim rules
    (``outlier_quantiles``) are applied in the order given.  ``n_jobs`` is accepted and
    ignored (Spark decides parallelism); unknown forest parameters raise ``ValueError``.
    """
    data = config.get("data", {}) or {}
    validation = data.get("validation", {}) or {}
    pre = config.get("preprocessing", {}) or {}
    fe = pre.get("feature_engineering", {}) or {}
    model = config.get("model", {}) or {}
    training = config.get("training", {}) or {}

    hp = dict(model.get("hyperparameters", {}) or {})
    unknown = set(hp) - _FOREST_KEYS
    if unknown:
        raise ValueError(f"unknown forest parameters: {', '.join(sorted(unknown))}")
    hp.pop("n_jobs", None)
    forest = ForestSettings(**hp)

    trims = pre.get("outlier_quantiles")
    features = FeatureSettings(
        label=data.get("target_column", LABEL),
        fill_strategy=pre.get("fillna_strategy", "mean"),
        base_temperatures=tuple(fe.get("base_temp_cols", BASE_TEMPERATURES)),
        signal=fe.get("transmission_col", SIGNAL),
        trim_rules=tuple((c, float(lo), float(hi)) for c, (lo, hi) in trims.items())
        if trims
        else FeatureSettings().trim_rules,
    )
    return TrainSettings(
        features=features,
        forest=forest,
        required_columns=tuple(validation.get("required_columns") or ()),
        range_rules=tuple((c, float(lo), float(hi)) for c, (lo, hi) in (validation.get("sensor_ranges") or {}).items()),
        report_nulls=bool(validation.get("check_nulls", False)),
        test_size=float(training.get("test_size", 0.2)),
        stratify=bool(training.get("stratify_by_target", True)),
        seed=int(hp.get("random_state", 42)),
    )
