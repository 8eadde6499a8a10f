"""Column names, category codes and other constants shared by the published tables."""

from datetime import date

# Lineage columns that ingestion adds to every raw row.
SOURCE_FILE = "_source_file"
PERIOD = "_period_label"
INGESTED_AT = "_ingested_at"
LINEAGE = (SOURCE_FILE, PERIOD, INGESTED_AT)
# Partition column holding the batch ID of each append.
BATCH = "_batch"

# Values of mode_reseau: the rail network, and the bus and tram network.
RAIL = "FER"
SURFACE = "SURFACE"

# Key types: reference stop, probable interchange zone, undetermined (stop or zone), and line.
STOP = "ARRET"
ZONE = "ZDC_A_CONFIRMER"
UNDETERMINED = "INCONNU_2025"
LINE = "LIGNE"

# Day categories of the hourly profiles.
TERM_WORKDAY = "JOHV"
TERM_SATURDAY = "SAHV"
VACATION_WORKDAY = "JOVS"
VACATION_SATURDAY = "SAVS"
SUNDAY_OR_HOLIDAY = "DIJFP"

# Hourly profile slots, from 0H-1H to 23H-0H, and the slot for validations with no recorded time.
HOURLY_SLOTS = tuple(f"{hour}H-{(hour + 1) % 24}H" for hour in range(24))
UNKNOWN_SLOT = "ND"

# Transport modes of a reference stop, by network.
RAIL_MODES = ("rail", "metro")
SURFACE_MODES = ("bus", "tram")

# Documented fare categories, mapped to their descriptions in the fare dimension.
FARES = {
    "IMAGINE R": "Abonnement à l'année des élèves et des étudiants",
    "NAVIGO": "Abonnement tout public, quelle que soit sa durée",
    "AMETHYSTE": "Abonnement aidé, accordé selon l'âge ou le handicap",
    "TST": "Abonnement à prix réduit pour les faibles revenus",
    "FGT": "Voyage gratuit au titre de l'aide sociale",
    "AUTRE TITRE": "Tout titre qui n'entre dans aucune autre catégorie",
    "NON DEFINI": "Le valideur n'a pas reconnu le titre",
}

# Counts under five are masked for privacy, so a masked row represents at most this many validations.
MAX_MASKED_COUNT = 4

# Earliest date with published validation data.
FIRST_DAY = date(2015, 1, 1)

COVERAGE_NOTICE = (
    "Validations count badge entries only. Paper tickets, fraud, exits and transfers are missing, "
    "so these figures understate traffic."
)
