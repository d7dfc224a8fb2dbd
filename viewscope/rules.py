"""Cleaning rules of the viewership model: offsets, patterns, bands and labels.

Every value here decides a result, so the defaults are stated once and shared by
the column functions, the reports and the audits.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Session times arrive as UTC text; reports use a flat UTC+2 with no daylight saving.
LOCAL_OFFSET_HOURS = 2

# Session time text: M/d/yyyy H:mm (month, day and hour one or two digits, minute two,
# four-digit year, nothing else; \z, unlike $, rejects a trailing newline).
# Groups: month, day, year, hour, minute.
RECORDED_AT_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z"

# Duration clock text H:mm:ss or HH:mm:ss with hour 0-23, optionally after a
# yyyy-MM-dd date and a space. Groups: hour, minute (seconds are dropped).
DURATION_PATTERN = r"^(?:\d{4}-\d{2}-\d{2} )?([01]?\d|2[0-3]):([0-5]\d):[0-5]\d\z"

# Life-stage age bands, inclusive bounds; None means open-ended.
AGE_BANDS = (
    ("Kids", 0, 12),
    ("Teenagers", 13, 17),
    ("Youth", 18, 29),
    ("Adults", 30, 59),
    ("Pensioners", 60, None),
)
UNKNOWN_AGE = "Unknown Age"

# Exact-match recodes of raw profile text to report labels.
GENDER_LABELS = {"male": "Male", "female": "Female"}
UNKNOWN_GENDER = "Unknown Gender"
RACE_LABELS = {"white": "White", "black": "Black", "coloured": "Coloured"}
UNKNOWN_RACE = "Unknown Race"
UNKNOWN_PROVINCE = "Unknown Province"

# Presence labels.
HAS_SOCIAL, NO_SOCIAL = "Has Social Media", "No Social Media"
HAS_EMAIL, NO_EMAIL = "Has Email", "No Email"

# The text the subscriber export writes for a missing value.
NONE_TEXT = "None"

# The nine standard South African province names.
STANDARD_PROVINCES = (
    "Eastern Cape",
    "Free State",
    "Gauteng",
    "KwaZulu-Natal",
    "Limpopo",
    "Mpumalanga",
    "Northern Cape",
    "North West",
    "Western Cape",
)

# Genre given to sessions whose channel has no catalog genre.
OTHER_GENRE = "Other"

# Coverage status of a session's profile.
STATUS_COMPLETE, STATUS_GHOST, STATUS_ORPHAN = "complete", "ghost", "orphan"


@dataclass(frozen=True)
class Rules:
    """Bundle of the cleaning rules; the defaults give the standard report semantics."""

    offset_hours: int = LOCAL_OFFSET_HOURS
    recorded_at_pattern: str = RECORDED_AT_PATTERN
    duration_pattern: str = DURATION_PATTERN
    age_bands: tuple = AGE_BANDS
    gender_labels: dict = field(default_factory=lambda: dict(GENDER_LABELS))
    race_labels: dict = field(default_factory=lambda: dict(RACE_LABELS))


DEFAULT_RULES = Rules()
