"""Business constants. Jobs take them as parameter defaults, so a run can override them."""

# The products under study, in the column order of every comparison table.
TARGET_PRODUCTS = ("XYREM", "XYWAV", "WAKIX", "SUNOSI")

# Codes used in report documents and their display labels in the warehouse.
SERIOUS, NON_SERIOUS = "1", "2"
MALE, FEMALE = "1", "2"
SUSPECT_DRUG = "1"
CONCOMITANT_DRUG = "2"
INTERACTING_DRUG = "3"
SERIOUS_LABEL = "Serious"
NON_SERIOUS_LABEL = "Non-serious"
MALE_LABEL, FEMALE_LABEL = "Male", "Female"
UNKNOWN_LABEL = "Unknown"
SERIOUSNESS_LABELS = {SERIOUS: SERIOUS_LABEL, NON_SERIOUS: NON_SERIOUS_LABEL}
SEX_LABELS = {MALE: MALE_LABEL, FEMALE: FEMALE_LABEL}

# Age unit codes (decade, year, month, day) and their conversion factors to years.
AGE_UNIT_YEARS = "801"
YEARS_PER_AGE_UNIT = {
    "800": 10.0,
    AGE_UNIT_YEARS: 1.0,
    "802": 1 / 12,
    "804": 1 / 365.25,
}

# Known reaction outcome codes, ordered from least to most severe.
OUTCOMES_BY_SEVERITY = {
    "1": "recovered",
    "2": "recovering",
    "3": "not_recovered",
    "4": "lasting_harm",
    "5": "fatal",
}

# Inclusive bounds. A receipt year or age outside them is probably a data-entry error.
PLAUSIBLE_YEARS = (2000, 2025)
PLAUSIBLE_AGES = (0, 120)

# Search API pagination: records per page, max records per term, timeout and delay in seconds.
PAGE_SIZE = 100
MAX_RECORDS = 500
REQUEST_TIMEOUT = 30.0
REQUEST_DELAY = 0.5
