"""Domain constants for the monitoring network: measures, thresholds and intervals."""

import math

POLLUTANTS = ("co", "no2", "o3", "so2", "pm2_5", "pm10")
AIR_MEASURES = ("aqi", *POLLUTANTS)
MEASURES = ("temperature", *AIR_MEASURES)

MEASURE_TYPES = {
    "temperature": "double",
    "aqi": "int",
    **dict.fromkeys(POLLUTANTS, "double"),
}
READING_TYPES = {"city": "string", "ts": "bigint", **MEASURE_TYPES}
READING_COLUMNS = tuple(READING_TYPES)
DASHBOARD_VALUES = tuple(f"{name}_mean" for name in ("aqi", "temperature", *POLLUTANTS))

READING_KEY = ("city", "ts")
WINDOW_KEY = ("city", "window_start")
ARRIVAL_ORDER = ("received_at", "message_id")

# Pollution thresholds for mean levels: index points for aqi, otherwise µg/m³.
LIMITS = {
    "aqi": 100,
    "so2": 80,
    "no2": 70,
    "pm10": 50,
    "pm2_5": 25,
    "o3": 100,
    "co": 9400,
}

# Minimum AQI classified as poor, on a scale from 1 (good) to 5 (very poor).
POOR_AQI = 4

# Plausible (min, max) range for each measure.
PLAUSIBLE_RANGES = {
    "temperature": (-90, 60),
    "aqi": (1, 5),
    **dict.fromkeys(POLLUTANTS, (0, math.inf)),
}

# Concentrations above 100x the limit indicate a sensor fault and are excluded from model training.
FAULT_THRESHOLDS = {name: 100 * LIMITS[name] for name in POLLUTANTS}

WINDOW_HOURS = 24
POLL_SECONDS = 120
REFRESH_SECONDS = 60

# A gap in a city's readings longer than this counts as an outage.
OUTAGE_SECONDS = 7200

# Cities with more readings than this are treated as skewed and never processed in a single task.
SKEWED_CITY_ROWS = 50_000

# Name, latitude and longitude of the cities on the map when no city list is given.
DEFAULT_CITIES = (
    ("Rabat", 34.0209, -6.8416),
    ("Casablanca", 33.5731, -7.5898),
    ("Marrakech", 31.6295, -7.9811),
    ("Fès", 34.0181, -5.0078),
    ("Tanger", 35.7595, -5.8340),
    ("Agadir", 30.4278, -9.5981),
)
