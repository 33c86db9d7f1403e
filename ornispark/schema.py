"""Declared schemas, value domains and lookup tables of the survey data model.

Everything here is data: the jobs read these constants instead of hard-coding
values, so a change of the model is a change in one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Survey file columns, in file order, with their declared types.
SURVEY_COLUMNS: list[tuple[str, T.DataType]] = [
    ("record_id", T.StringType()),
    ("unit", T.StringType()),
    ("subunit", T.StringType()),
    ("site", T.StringType()),
    ("point_name", T.StringType()),
    ("campaign", T.StringType()),
    ("season", T.StringType()),
    ("year", T.IntegerType()),
    ("date", T.StringType()),
    ("time", T.StringType()),
    ("lat", T.StringType()),
    ("lon", T.StringType()),
    ("habitat", T.StringType()),
    ("agriculture", T.StringType()),
    ("settlements", T.StringType()),
    ("dunes", T.StringType()),
    ("land_use", T.StringType()),
    ("sci_name", T.StringType()),
    ("species_code", T.StringType()),
    ("rad_0_20", T.IntegerType()),
    ("rad_20_100", T.IntegerType()),
    ("rad_100_250", T.IntegerType()),
    ("rad_over_250", T.IntegerType()),
    ("total_count", T.IntegerType()),
    ("count_under_250", T.IntegerType()),
    ("protocol", T.StringType()),
    ("interaction", T.StringType()),
    ("pilot", T.StringType()),
    ("weather_desc", T.StringType()),
    ("temperature", T.ShortType()),
    ("wind", T.ShortType()),
    ("precipitation", T.ShortType()),
    ("clouds", T.ShortType()),
    ("disturbances", T.StringType()),
    ("monitors_name", T.StringType()),
    ("notes", T.StringType()),
    ("comment_weather", T.StringType()),
    ("comment_disturbances", T.StringType()),
    ("protocol_version", T.StringType()),
    ("established", T.StringType()),
    ("uploaded_at", T.TimestampNTZType()),
]

SURVEY_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SURVEY_COLUMNS])

# The point key: a survey point is identified by these columns, nulls equal.
POINT_KEY = ["unit", "subunit", "site", "point_name"]

# Distance bands of a survey record, innermost first.
BANDS = ["rad_0_20", "rad_20_100", "rad_100_250", "rad_over_250"]
INNER_BANDS = BANDS[:3]

# Value domains of the model's enumerations (case-sensitive, declaration order).
HABITAT_TYPES = ["Basalt", "Limestone", "Slope", "Wadi"]
DUNE_TYPES = ["Shifting", "Semi-shifting"]
LAND_USES = ["Bedouin Agriculture", "KKL Plantings", "Natural Loess"]
AGRICULTURE_LEVELS = ["Near", "Far"]
TAXON_CATEGORIES = ["species", "issf", "spuh", "slash", "hybrid", "form", "domestic", "intergrade"]
CHANGE_TYPES = ["split", "lump", "rename", "new", "deprecated"]
INVASIVENESS = ["alien", "native"]

# Weather codes and their descriptions, in declaration order.
WEATHER_LOOKUP: list[tuple[str, str]] = [
    ("cloudy", "Cloudy"),
    ("clear", "Clear"),
    ("cool", "Cool"),
    ("cloudy_light.rain", "Cloudy with light rain"),
    ("clear_warm", "Clear and warm"),
    ("part.cloudy", "Partly cloudy"),
    ("cloudy_cool", "Cloudy and cool"),
    ("nice", "Nice"),
    ("light.clouds", "Light clouds"),
    ("clear_light.wind", "Clear with light wind"),
    ("clear_hot", "Clear and hot"),
    ("light.rain", "Light rain"),
    ("nice_no.wind", "Nice without wind"),
    ("windy.rain_bursts", "Windy with rain bursts"),
]
WEATHER_CODES = [c for c, _ in WEATHER_LOOKUP]

# Conservation status codes and their descriptions, in declaration order.
CONSERVATION_LOOKUP: list[tuple[str, str]] = [
    ("LC", "Least concern"),
    ("NE", "Not evaluated"),
    ("NT", "Near threatened"),
    ("EN", "Endangered"),
    ("VU", "Vulnerable"),
    ("CR", "Critically endangered"),
    ("DD", "Data deficient"),
    ("RE_AS_BREED", "Regionally extinct as nesting"),
    ("RE", "Regionally extinct"),
    ("EW", "Extinct in the wild"),
    ("EX", "Extinct"),
]
CONSERVATION_CODES = [c for c, _ in CONSERVATION_LOOKUP]

# Conservation schemes and the trait sheet column each is read from.
CONSERVATION_SCHEMES: list[tuple[str, str]] = [
    ("Global", "conservation_code_world"),
    ("IL_2002", "conservation_code_il2002"),
    ("IL_2018", "conservation_code_il2018"),
]

# National statuses counted as threatened.
THREATENED_CODES = ["VU", "EN", "CR", "RE_AS_BREED", "RE"]

# One-hot trait column prefixes of the trait sheet and the link table each fills.
TRAIT_FAMILIES: list[tuple[str, str]] = [
    ("migrationtype_", "migration_type"),
    ("landscapeformation_", "landscape_formation"),
    ("vegetationformation_", "vegetation_formation"),
    ("vegetationdensity_", "vegetation_density"),
    ("nestlocation_", "nesting_ground"),
    ("diettype_", "diet_type"),
    ("foragingground_", "foraging_ground"),
    ("zoogeozone_", "zoogeographic_zone"),
]

# Value lists of the trait link tables (case-sensitive).
TRAIT_DOMAINS: dict[str, list[str]] = {
    "migration_type": ["resident", "long-range migrant", "short-range migrant", "nomadic"],
    "presence_il": ["vagrant", "winter visitor", "summer visitor", "resident", "passage migrant"],
    "landscape_formation": [
        "wet habitat", "wide wadis", "rural landscape", "plains and valleys", "mountainous area",
        "cliffs", "rocks and stony ground", "urban space", "sand dunes",
    ],
    "vegetation_formation": [
        "reedbed and sedges", "gardens and parks", "etsiya park forest", "forest",
        "Mediterranean maquis", "low shrubland", "herbaceous", "high shrubland", "plantations",
        "field crops",
    ],
    "vegetation_density": ["high", "medium", "low"],
    "nesting_ground": [
        "trees", "bushes", "cliffs", "ground", "ruins", "dirt cliffs", "reedbed and sedges",
        "buildings",
    ],
    "diet_type": [
        "omnivore", "herbivore", "piscivore", "invertebrates", "terrestrial vertebrates",
        "scavenger",
    ],
    "foraging_ground": ["land", "trees and bushes", "air", "water"],
    "zoogeographic_zone": ["Mediterranean", "Irano-Turanian", "Sudanese", "Alpine", "Saharo-Arabian"],
}

# The nine trait link tables and the list column each becomes in the wide taxon view.
TRAIT_LIST_COLUMNS: list[tuple[str, str]] = [
    ("migration_type", "migration_types"),
    ("presence_il", "presence_il"),
    ("landscape_formation", "landscape_formations"),
    ("vegetation_formation", "vegetation_formations"),
    ("vegetation_density", "vegetation_densities"),
    ("nesting_ground", "nesting_grounds"),
    ("diet_type", "diet_types"),
    ("foraging_ground", "foraging_grounds"),
    ("zoogeographic_zone", "zoogeographic_zones"),
]

# Model tables of the monitoring data, parents first.
MONITORING_TABLES = [
    "monitoring_unit",
    "monitoring_subunit",
    "monitoring_site",
    "monitoring_point",
    "monitoring_campaign",
    "monitoring_event",
    "species_observation",
    "species_breeding_relationship",
]

# Visit month per season name (exact text); other seasons fall on June 15.
SEASON_MONTHS: list[tuple[str, int]] = [
    ("Spring", 4),
    ("Summer", 7),
    ("Fall", 10),
    ("Autumn", 10),
    ("Winter", 1),
]
DEFAULT_SEASON_MONTH = 6
SEASON_DAY = 15

# Boolean recode rules of the source codes; None stands for a missing value.
RECODE_RULES: dict[str, dict[str | None, bool]] = {
    "protocol": {"A": True, "B": False},
    "interaction": {"yes": True, "no": False, None: False},
    "pilot": {"True": True, "False": False, None: False},
}

# Earth models: WGS-84 ellipsoid for positions, and a sphere for nearest-neighbour search.
WGS84_A = 6378137.0
WGS84_F = 1.0 / 298.257223563
MEAN_EARTH_RADIUS_M = 6371000.0
