"""Fixed business values: code maps, tariffs, lifecycles and thresholds.

These are data, not logic.  Each block says what its values mean; jobs turn
them into literal maps or ``isin`` sets so they ship with the plan.
"""

# Lifecycle scan types of a delivered package, in order.
LIFECYCLE_STEPS = [
    "ORDER_PLACED",
    "LABEL_CREATED",
    "PICKED_UP",
    "ARRIVED_AT_ORIGIN_HUB",
    "DEPARTED_ORIGIN_HUB",
    "IN_TRANSIT",
    "ARRIVED_AT_DESTINATION_HUB",
    "OUT_FOR_DELIVERY",
    "DELIVERED",
]

# Exception scan types.
EXCEPTION_SCANS = [
    "WEATHER_DELAY",
    "ADDRESS_ISSUE",
    "RECIPIENT_UNAVAILABLE",
    "CUSTOMS_HOLD",
    "MECHANICAL_ISSUE",
    "REROUTED",
]

# Return scan types, in the order they follow a lifecycle prefix.
RETURN_SCANS = ["RETURN_INITIATED", "RETURNED_TO_SENDER"]

# Every scan type the raw scan suite accepts.
KNOWN_SCAN_TYPES = LIFECYCLE_STEPS + EXCEPTION_SCANS + RETURN_SCANS

# Service types after staging (upper case).
SERVICE_TYPES = ["GROUND", "EXPRESS", "NEXT_DAY", "FREIGHT"]

# Package statuses the raw package suite accepts.
PACKAGE_STATUSES = [
    "delivered",
    "in_transit",
    "out_for_delivery",
    "exception",
    "returned",
    "lost",
    "picked_up",
    "label_created",
]

# Location types that count as facilities.
FACILITY_TYPES = ["hub", "distribution_center"]

# Price multiplier and base promise days per service.
SERVICE_MULTIPLIER = {"GROUND": 1.0, "EXPRESS": 2.5, "NEXT_DAY": 4.0, "FREIGHT": 0.8}
SERVICE_BASE_DAYS = {"GROUND": 5, "EXPRESS": 2, "NEXT_DAY": 1, "FREIGHT": 7}

# Divisor turning cubic inches into dimensional pounds.
DIM_WEIGHT_DIVISOR = 139.0

# Forecast weather code -> (condition, delay probability, delay hours), as
# decoded at ingestion; any other code reads as clear.
WEATHER_CODE_IMPACT = {
    0: ("clear", 0.02, 0.0),
    1: ("partly_cloudy", 0.03, 0.0),
    2: ("partly_cloudy", 0.05, 0.0),
    3: ("cloudy", 0.05, 0.0),
    45: ("fog", 0.15, 2.0),
    48: ("fog", 0.15, 2.0),
    51: ("light_rain", 0.10, 1.0),
    61: ("light_rain", 0.10, 1.0),
    53: ("rain", 0.20, 2.0),
    63: ("rain", 0.20, 2.0),
    80: ("rain", 0.20, 2.0),
    55: ("heavy_rain", 0.35, 4.0),
    65: ("heavy_rain", 0.35, 4.0),
    81: ("heavy_rain", 0.35, 4.0),
    71: ("snow", 0.40, 4.0),
    73: ("snow", 0.50, 6.0),
    75: ("heavy_snow", 0.70, 12.0),
    95: ("thunderstorm", 0.50, 6.0),
    96: ("thunderstorm", 0.50, 6.0),
}

# Extended weather code -> condition map used by the range decoder; any
# other code reads as clear.
WEATHER_CODE_CONDITION = {
    0: "clear",
    1: "partly_cloudy",
    2: "partly_cloudy",
    3: "cloudy",
    45: "fog",
    48: "fog",
    51: "light_rain",
    61: "light_rain",
    53: "rain",
    63: "rain",
    80: "rain",
    55: "heavy_rain",
    65: "heavy_rain",
    81: "heavy_rain",
    82: "heavy_rain",
    71: "snow",
    73: "snow",
    77: "snow",
    85: "snow",
    75: "heavy_snow",
    86: "heavy_snow",
    95: "thunderstorm",
    96: "thunderstorm",
    99: "thunderstorm",
}

# Weather condition -> (delay probability, delay hours); unknown or NULL
# conditions read as clear.
CONDITION_IMPACT = {
    "clear": (0.02, 0.0),
    "partly_cloudy": (0.03, 0.0),
    "cloudy": (0.05, 0.0),
    "light_rain": (0.10, 1.0),
    "rain": (0.20, 2.0),
    "heavy_rain": (0.35, 4.0),
    "thunderstorm": (0.50, 6.0),
    "snow": (0.40, 4.0),
    "heavy_snow": (0.70, 12.0),
    "ice": (0.80, 24.0),
    "fog": (0.15, 2.0),
    "extreme_heat": (0.10, 1.0),
    "extreme_cold": (0.25, 3.0),
}

# Source freshness thresholds in hours: table -> (warn after, error after).
FRESHNESS_HOURS = {
    "packages": (12, 24),
    "tracking_events": (2, 6),
    "customers": (24, 48),
    "locations": (24, 48),
}

# Address pattern for e-mail checks; \z anchors at the very end of the text.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"

# Fallbacks for lane statistics when a lane has no history.
DEFAULT_TRANSIT_HOURS = 48.0
DEFAULT_TRANSIT_STD = 12.0
DEFAULT_ON_TIME_RATE = 0.85

# Transit prediction multipliers: weekend, peak season, heavy parcel.
WEEKEND_FACTOR = 1.1
PEAK_SEASON_FACTOR = 1.2
HEAVY_PARCEL_FACTOR = 1.05
HEAVY_PARCEL_LBS = 50.0

# US federal holidays of 2024, the default holiday list for demand weights.
US_HOLIDAYS_2024 = [
    "2024-01-01",  # New Year's Day
    "2024-01-15",  # Martin Luther King Jr. Day
    "2024-02-19",  # Presidents Day
    "2024-05-27",  # Memorial Day
    "2024-07-04",  # Independence Day
    "2024-09-02",  # Labor Day
    "2024-10-14",  # Columbus Day
    "2024-11-11",  # Veterans Day
    "2024-11-28",  # Thanksgiving
    "2024-12-25",  # Christmas
]

# Demand weight factors: weekday, weekend, fourth quarter, holiday peak, late-November peak.
WEEKDAY_DEMAND = 1.3
WEEKEND_DEMAND = 0.6
Q4_DEMAND = 1.5
HOLIDAY_DEMAND = 1.8
LATE_NOVEMBER_DEMAND = 2.0

# Delivery status codes: (status_code, status_name, status_category, is_terminal, display_order).
DELIVERY_STATUS_CODES = [
    ("delivered", "Delivered", "completed", True, 100),
    ("in_transit", "In Transit", "active", False, 50),
    ("out_for_delivery", "Out for Delivery", "active", False, 75),
    ("picked_up", "Picked Up", "active", False, 25),
    ("label_created", "Label Created", "pending", False, 10),
    ("order_placed", "Order Placed", "pending", False, 5),
    ("exception", "Exception", "exception", False, 60),
    ("weather_delay", "Weather Delay", "exception", False, 61),
    ("address_issue", "Address Issue", "exception", False, 62),
    ("recipient_unavailable", "Recipient Unavailable", "exception", False, 63),
    ("returned", "Returned to Sender", "completed", True, 90),
    ("lost", "Lost", "completed", True, 95),
]

# The first three digits of each state's ZIP codes (from, to) and the state's rough centre.
STATE_ZIP_CODES = [
    ("AL", "350", "369", 32.8, -86.8), ("AK", "995", "999", 64.0, -152.0), ("AZ", "850", "869", 34.3, -111.7),
    ("AR", "716", "729", 34.8, -92.4), ("CA", "900", "966", 37.2, -119.5), ("CO", "800", "816", 39.0, -105.5),
    ("CT", "060", "069", 41.6, -72.7), ("DE", "197", "199", 39.0, -75.5), ("FL", "320", "349", 28.5, -82.4),
    ("GA", "300", "319", 32.6, -83.4), ("HI", "967", "968", 20.3, -156.4), ("ID", "832", "838", 44.4, -114.6),
    ("IL", "600", "629", 40.0, -89.2), ("IN", "460", "479", 39.9, -86.3), ("IA", "500", "528", 42.1, -93.5),
    ("KS", "660", "679", 38.5, -98.4), ("KY", "400", "427", 37.5, -85.3), ("LA", "700", "714", 31.1, -92.0),
    ("ME", "039", "049", 45.4, -69.2), ("MD", "206", "219", 39.0, -76.8), ("MA", "010", "027", 42.3, -71.8),
    ("MI", "480", "499", 44.3, -85.4), ("MN", "550", "567", 46.3, -94.3), ("MS", "386", "397", 32.7, -89.7),
    ("MO", "630", "658", 38.4, -92.5), ("MT", "590", "599", 47.0, -109.6), ("NE", "680", "693", 41.5, -99.8),
    ("NV", "889", "898", 39.3, -116.6), ("NH", "030", "038", 43.7, -71.6), ("NJ", "070", "089", 40.2, -74.7),
    ("NM", "870", "884", 34.4, -106.1), ("NY", "100", "149", 42.9, -75.5), ("NC", "270", "289", 35.6, -79.4),
    ("ND", "580", "588", 47.4, -100.5), ("OH", "430", "459", 40.3, -82.8), ("OK", "730", "749", 35.6, -97.5),
    ("OR", "970", "979", 43.9, -120.6), ("PA", "150", "196", 40.9, -77.8), ("RI", "028", "029", 41.7, -71.6),
    ("SC", "290", "299", 33.9, -80.9), ("SD", "570", "577", 44.4, -100.2), ("TN", "370", "385", 35.9, -86.4),
    ("TX", "750", "799", 31.5, -99.3), ("UT", "840", "847", 39.3, -111.7), ("VT", "050", "059", 44.1, -72.7),
    ("VA", "220", "246", 37.5, -78.9), ("WA", "980", "994", 47.4, -120.4), ("WV", "247", "268", 38.6, -80.6),
    ("WI", "530", "549", 44.6, -90.0), ("WY", "820", "831", 43.0, -107.6),
]
# Centre of the country, for addresses without a known state.
COUNTRY_CENTRE = (39.8, -98.6)
