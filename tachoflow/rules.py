"""Business rules and thresholds shared across pipeline layers."""

from dataclasses import dataclass
from datetime import timedelta


@dataclass(frozen=True)
class Rules:
    """Thresholds for valid, moving and hot readings, plus window, watermark and session gap durations.

    Attributes:
        speed_above, speed_up_to: valid speed range in km/h. The lower bound is exclusive, so zero speed is invalid.
        temp_from, temp_up_to: valid engine temperature range in degrees Celsius, both bounds inclusive.
        moving_above: speed above which a vehicle is considered moving.
        hot_from: temperature at or above which an engine is considered hot.
        window: length of the gold windows, which are aligned to the epoch.
        lateness: watermark delay, i.e. how far a reading may lag behind the latest one before a stream drops it.
        max_pause: maximum gap between consecutive readings in the same trip, session or episode.
    """

    speed_above: float = 0
    speed_up_to: float = 250
    temp_from: float = 60
    temp_up_to: float = 120
    moving_above: float = 5
    hot_from: float = 100
    window: timedelta = timedelta(minutes=5)
    lateness: timedelta = timedelta(minutes=10)
    max_pause: timedelta = timedelta(minutes=10)


DEFAULT_RULES = Rules()
