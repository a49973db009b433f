"""Vocabularies of the data model and the mappings between them."""

from __future__ import annotations

# Loose model: lot types and reading statuses.
LOT_TYPES = ("bus", "garage", "level", "lot", "street", "underground", "unknown")
READING_STATUSES = ("open", "closed", "unknown", "nodata", "error")

# Strict model: site types, park-and-ride kinds, opening states.
SITE_TYPES = ("ON_STREET", "OFF_STREET_PARKING_GROUND", "UNDERGROUND", "CAR_PARK", "OTHER")
OPENING_STATUSES = ("OPEN", "CLOSED", "UNKNOWN")

# Strict site type to loose lot type; OTHER and null become unknown.
SITE_TO_LOT_TYPE = {
    "ON_STREET": "street",
    "OFF_STREET_PARKING_GROUND": "lot",
    "UNDERGROUND": "underground",
    "CAR_PARK": "garage",
}

# Strict opening status to loose reading status; anything else is unknown.
OPENING_TO_READING_STATUS = {"OPEN": "open", "CLOSED": "closed"}

# Type words of the standard parking workbook (exact, case kept).
WORKBOOK_SITE_TYPES = {
    "Parkplatz": "OFF_STREET_PARKING_GROUND",
    "Parkhaus": "CAR_PARK",
    "Tiefgarage": "UNDERGROUND",
    "Am Straßenrand": "ON_STREET",
}

# Type words of keyed JSON inventories (objekt.typ).
KEYED_JSON_SITE_TYPES = {
    "Parkplatz": "ON_STREET",
    "Parkhaus": "CAR_PARK",
    "Parkgarage": "UNDERGROUND",
}

# Availability bands of paged occupancy feeds and the free count each stands for.
AVAILABILITY_BANDS = {"bis 10": 5, "> 10": 11, "> 30": 31, "> 50": 51}

# Yes/no words of hand-filled sheets, compared lower-cased.
TRUE_WORDS = ("ja", "yes", "wahr")
FALSE_WORDS = ("nein", "no", "falsch")

# Duration units of hand-filled sheets (singular and plural) in seconds.
# A quarter is counted as 90 days.
DURATION_UNITS = {
    "Stunde": 3600, "Stunden": 3600,
    "Tag": 86400, "Tage": 86400,
    "Woche": 604800, "Wochen": 604800,
    "Monat": 2592000, "Monate": 2592000,
    "Quartal": 7776000, "Quartale": 7776000,
}

# Payload formats the readers understand.
PAYLOAD_KINDS = ("json", "geojson", "csv", "xml", "rss", "html", "xlsx")
