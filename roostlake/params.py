"""Frozen parameter sets.  Defaults are the values the house controllers use."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class SensorParams:
    """Sample repair and five-minute windowing."""
    window_seconds: int = 300
    # Defaults when no usable value remains after the twin fill.
    temperature_default: float = 22.0
    humidity_default: float = 60.0
    distance_default_cm: float = 50.0
    # Gas fallbacks for a missing sample (used when there is no previous window,
    # or, for H2S and CO2, when the previous window's value is 0).
    h2s_fallback: float = 5.0
    co2_fallback: float = 400.0
    nh3_fallback: float = 0.0
    # Values a junk (non-numeric) gas sample takes.
    h2s_junk: float = 0.0
    co2_junk: float = 400.0
    nh3_junk: float = 0.0
    tz: str = "Europe/Brussels"


@dataclass(frozen=True)
class HeatParams:
    thi_threshold: float = 24.0          # streak counting threshold
    bonus_thi_gate: float = 24.0         # THI from which the sustained bonus applies
    interval_minutes: int = 10           # minutes credited per streak row
    lookback: int = 12                   # rows in the streak look-back
    streak_threshold_minutes: int = 30
    max_bonus: float = 0.20
    base_bonus: float = 0.05
    growth_rate: float = 0.06


# Mold sensitivity classes: (k1 if M < 1, k1 otherwise, A, B, C).
MOLD_CLASSES: dict[str, tuple[float, float, float, float, float]] = {
    "very_sensitive": (1.0, 2.0, 1.0, 7.0, 2.0),
    "sensitive": (0.578, 0.386, 0.3, 6.0, 1.0),
    "medium_resistant": (0.072, 0.097, 0.0, 5.0, 1.5),
    "resistant": (0.033, 0.014, 0.0, 3.0, 1.0),
}


@dataclass(frozen=True)
class MoldParams:
    material: str = "very_sensitive"
    p_t: float = 0.45
    p_rh: float = 9.0
    p_c: float = 58.0
    w: float = 0.0
    sq: float = 0.0
    c_decline: float = 1.0
    wood_decline: bool = True
    step_minutes: float = 10.0

    def __post_init__(self):
        if self.step_minutes <= 0:
            raise ValueError("step_minutes must be positive")
        if self.material not in MOLD_CLASSES:
            raise ValueError(f"unknown material class {self.material!r}")

    @property
    def k1_low(self) -> float:
        return MOLD_CLASSES[self.material][0]

    @property
    def k1_high(self) -> float:
        return MOLD_CLASSES[self.material][1]

    @property
    def abc(self) -> tuple[float, float, float]:
        return MOLD_CLASSES[self.material][2:]


@dataclass(frozen=True)
class FanParams:
    """Ventilation controller constants (rates in m3/h, humidity as a fraction)."""
    vent_max: float = 150.0
    vent_min: float = 0.0
    min_ventilation: float = 0.0
    max_slew: float = 50.0
    t_min: float = 16.0
    t_max: float = 24.0
    rh_max: float = 0.70
    co2_target: float = 2000.0
    co2_full: float = 3500.0
    co2_ambient: float = 400.0
    boost_1: float = 50.0
    boost_2: float = 75.0
    boost_3: float = 90.0
    mult_low: float = 1.1
    mult_mid: float = 1.2
    mult_high: float = 1.3
    h2s_warn: float = 1.0
    h2s_emergency: float = 5.0
    bird_weight_kg: float = 2.5
    co2_per_bird_l_day: float = 3.8
    air_cp: float = 1005.0


@dataclass(frozen=True)
class ControlCycleParams:
    """The ten-minute control cycle: heat streak and weather look-ups."""
    every: str = "10 minutes"
    every_seconds: int = 600
    streak_threshold: float = 25.0
    weather_tolerance_seconds: int = 3600
    weather_fallback_t: float = 10.0
    weather_fallback_rh: float = 0.65
    heat: HeatParams = field(default_factory=HeatParams)
    mold: MoldParams = field(default_factory=MoldParams)
    fan: FanParams = field(default_factory=FanParams)


@dataclass(frozen=True)
class CrowdingParams:
    cell_px: int = 16
    rows: int = 3
    cols: int = 3
    floor_m2: float = 10.0
    bird_weight_kg: float = 2.0
    occupancy_threshold: float = 0.05
    welfare_density: float = 30.0
    max_density: float = 33.0
    period_days: int = 2
    period_origin: str = "2025-06-02"


@dataclass(frozen=True)
class DeviceParams:
    door_open_before_sunrise_min: int = 10
    door_close_after_sunset_min: int = 30
    backup_sunrise: str = "07:30:00"
    backup_sunset: str = "18:00:00"
    door_move_timeout_s: int = 70
    feeder_move_s: int = 8
