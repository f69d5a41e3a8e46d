"""Resolution of partial and ambiguous locations using other users' complete locations."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    inline,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    size,
    split,
    struct,
    trim,
    when,
)

from shelfwash.cleaning.users import build_country_lookup
from shelfwash.functions import places
from shelfwash.functions.encoding import redecode_if_misread
from shelfwash.functions.text import delete_characters, element_at_or_null, strip_quotes
from shelfwash.operators.joins import lookup_join, salted_join
from shelfwash.operators.picks import first_per_key
from shelfwash.resolution.countries import with_nearest_spelling
from shelfwash.workspace import materialize

LOCATION_PARTS = ("city", "region", "country")

# Keys used to look up missing location parts. Two-part keys take precedence over one-part keys.
MATCH_KEYS = {
    "city_and_region": ("city", "region"),
    "city_and_country": ("city", "country"),
    "region_and_country": ("region", "country"),
    "region": ("region",),
    "city": ("city",),
}

# Pseudocount added to each match key's vote total, divided by the number of parts in the key, so
# that keys with few votes or only one part get lower confidence.
VOTE_SMOOTHING = 1.0

# Minimum length and maximum edit distance for fuzzy matching an unknown last part to a country.
MIN_FUZZY_MATCH_LENGTH = 5
MAX_EDIT_DISTANCE = 2

_NOISE_PART = rf",(?:{'|'.join(map(re.escape, places.PLACEHOLDER_TOKENS))})(?=,|\z)"
_TRAILING_NOISE = rf"(?:{_NOISE_PART})++\z"
_STREET_ADDRESS = r"\A[^,0-9]*+[0-9][^,]*+,(?=[^,]*+,)"
_POSTAL_CODE = r"\A[0-9]+ "


def resolve_places(raw_users: DataFrame, spellings: DataFrame) -> DataFrame:
    """Return every user row with its most likely city, region and country.

    Complete locations form a gazetteer. Missing parts of an incomplete location are imputed by
    majority vote among the matching gazetteer entries. In `atlanta, georgia` the last part could be
    the region or the country, so the interpretation supported by more users is chosen. A first part
    that is not a known city may be a region, and a last part that is not a known place may be a
    misspelled country. `resolved_by` is the name of the match key used, `stated` or `unresolved`.
    `confidence` is the majority's smoothed vote share. Unresolved parts are set to `Unknown`.
    """
    locations = raw_users.groupBy("location").agg(count("*").alias("readers"))
    parsed = materialize(_parse_locations(locations, spellings))
    is_complete = concat(*LOCATION_PARTS).isNotNull()
    imputed = _impute_missing_parts(
        parsed.filter(~is_complete), _build_gazetteer(parsed.filter(is_complete))
    )

    resolved = parsed.join(imputed, "location", "left").select(
        "location",
        when(~col("lacks_city").eqNullSafe(True), col("city")).alias("city"),
        coalesce("region", "place.region", "echoed_region").alias("region"),
        coalesce("place.country", "country").alias("country"),
        when(is_complete, "stated").otherwise(col("clue")).alias("resolved_by"),
        "confidence",
    )
    users = raw_users.select("user_id", "location")
    return salted_join(users, resolved, "location", "left").select(
        "user_id",
        "location",
        places.display_name(col("city")).alias("city"),
        places.display_name(col("region")).alias("region"),
        places.coalesce_unknown(col("country")).alias("country"),
        coalesce("resolved_by", lit("unresolved")).alias("resolved_by"),
        "confidence",
    )


def _parse_locations(locations: DataFrame, spellings: DataFrame) -> DataFrame:
    """Parse each location into city, region and country.

    `or_region` holds a country name that could also be a region. `echoed_region` holds a region
    that duplicates the city, and is used only as a fallback when the gazetteer has no match.
    """
    text = lower(strip_quotes(redecode_if_misread(col("location"))))
    text = trim(regexp_replace(text, r"[\s\xA0]+", " "))
    text = regexp_replace(text, " ?, ?", ",")
    for noise_pattern in (_TRAILING_NOISE, _STREET_ADDRESS, _POSTAL_CODE):
        text = regexp_replace(text, noise_pattern, "")

    def get_part(position: int) -> Column:
        token = element_at_or_null(col("parts"), position)
        return when(~places.is_placeholder(token), token)

    normalized_spellings = spellings.withColumn(
        "spelling", delete_characters(col("spelling"), ".")
    )
    tokenized = locations.withColumn("parts", split(text, ",")).withColumn(
        "spelling", delete_characters(get_part(-1), ".")
    )
    tokenized = materialize(
        lookup_join(
            tokenized, build_country_lookup(normalized_spellings), "spelling", "left"
        )
    )
    part_count = array_size("parts")
    has_country = col("country").isNotNull()
    region = when(part_count > 2, get_part(-2)).when(~has_country, get_part(2))
    region_equals_city = region.eqNullSafe(get_part(1))
    return _correct_misspelled_countries(tokenized, normalized_spellings).select(
        "location",
        "readers",
        when((part_count > 1) | ~has_country, get_part(1)).alias("city"),
        when(~region_equals_city, region).alias("region"),
        when(region_equals_city, region).alias("echoed_region"),
        "country",
        when((part_count == 2) & has_country, get_part(2)).alias("or_region"),
    )


def _correct_misspelled_countries(
    tokenized: DataFrame, spellings: DataFrame
) -> DataFrame:
    """Fill a null `country` by fuzzy matching `spelling`, unless it is a known city or region."""
    matched = tokenized.filter("country IS NOT NULL")
    known_places = matched.select(explode("parts").alias("last_part"))
    meets_min_length = length("spelling") >= MIN_FUZZY_MATCH_LENGTH
    suffixes = tokenized.filter(col("country").isNull() & meets_min_length).selectExpr(
        "spelling AS last_part"
    )
    unknown_suffixes = suffixes.distinct().subtract(known_places.distinct())
    fuzzy_matches = with_nearest_spelling(
        unknown_suffixes, spellings, MAX_EDIT_DISTANCE
    )
    corrections = fuzzy_matches.selectExpr(
        "last_part AS spelling", "nearest.country AS meant"
    ).dropna()
    corrected = salted_join(tokenized, corrections, "spelling", "left")
    return corrected.withColumn("country", coalesce("country", "meant"))


def _build_match_key(name: str, **instead: Column) -> Column:
    """Build a struct of the match key's name and values, or null if any value is null.

    Columns passed in `instead` override the location parts of the same name.
    """
    values = [instead.get(part, col(part)) for part in MATCH_KEYS[name]]
    match_key = struct(lit(name).alias("clue"), array(*values).alias("values"))
    return when(concat(*values).isNotNull(), match_key)


def _build_gazetteer(complete_locations: DataFrame) -> DataFrame:
    """Map each match key to the region and country with a strict majority of its votes, if any.

    Each user counts as one vote, except for region-only keys. Those get one vote per distinct city,
    since users in the same city add no independent evidence about the region. Regions often share
    a name with a country, so a single city is not enough to resolve a region.
    """
    is_region_key = col("clue") == "region"
    votes = (
        complete_locations.select(
            "*", inline(array_compact(array(*map(_build_match_key, MATCH_KEYS))))
        )
        .groupBy("clue", "values", struct("region", "country").alias("place"))
        .agg(
            when(is_region_key, count_distinct("city"))
            .otherwise(F.sum("readers"))
            .alias("votes")
        )
    )
    confidence = F.max("votes") / (F.sum("votes") + VOTE_SMOOTHING / size("values"))
    order_by = [-col("votes"), "place"]
    top_places = first_per_key(
        votes,
        ["clue", "values"],
        order_by,
        confidence=confidence,
        all_votes=F.sum("votes"),
    )
    is_majority = 2 * col("votes") > col("all_votes")
    is_single_city = is_region_key & (col("votes") == 1)
    return top_places.filter(is_majority & ~is_single_city).drop("votes", "all_votes")


def _impute_missing_parts(
    partial_locations: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Look up each location's `place` by its best match key, preferring city to region keys."""
    is_country_missing = col("country").isNull()
    region = coalesce("region", "or_region")
    match_keys = array(
        _build_match_key("city_and_region", region=region),
        _build_match_key("city_and_country"),
        when(is_country_missing, _build_match_key("region")),
        when(is_country_missing, _build_match_key("city")),
    )
    city_as_region = when(col("region").isNull(), col("city"))
    match_keys_without_city = array(
        _build_match_key("region_and_country", region=city_as_region),
        when(is_country_missing, _build_match_key("region", region=city_as_region)),
    )
    lookup_keys = partial_locations.select(
        "location", posexplode(array(match_keys, match_keys_without_city))
    )
    lookup_keys = lookup_keys.select(
        "location", (col("pos") == 1).alias("lacks_city"), inline(array_compact("col"))
    )
    matches = salted_join(lookup_keys, gazetteer, ["clue", "values"])
    is_region_key = col("clue") == "region"
    order_by = [
        -size("values"),
        "lacks_city",
        is_region_key,
        -col("confidence"),
        "clue",
    ]
    return first_per_key(matches, ["location"], order_by).drop("values")
