"""Example-based tests for the cleaning rules. The corrupted titles are synthetic."""

import pytest
from pyspark.sql.functions import col

from shelfwash import schemas
from shelfwash.cleaning.books import clean_books, clean_title
from shelfwash.cleaning.users import clean_users, build_country_lookup
from shelfwash.functions.encoding import CORRECTED_TITLE_RULES, fix_mojibake, redecode
from shelfwash.functions.isbn import normalize_isbn, to_isbn13
from shelfwash.functions.numbers import age_anomaly, parse_age, parse_int
from shelfwash.sources.countries import default_country_spellings
from shelfwash.sources.dataset import Dataset
from tests.support import assert_same_rows, create_df, get_physical_plan, collect_rows


@pytest.fixture(params=["true", "false"], autouse=True)
def either_ansi_mode(request, spark):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def assert_maps_values(spark, transform, expected: dict) -> None:
    input_df = create_df(spark, [(value,) for value in expected], "value string")
    assert (
        dict(collect_rows(input_df.select("value", transform(col("value")))))
        == expected
    )


def test_clean_title(spark):
    expected = {
        "Plain Title": "Plain Title",
        "CafÃ© NiÃ±o": "Café Niño",
        "CanciÃ³n mÃ¡s": "Canción más",
        "dÃ?Â©jÃ?Â vu": "déjà vu",
        "PÃ?Â¨re garÃ?Â§on": "Pà¨re garà§on",
        "CrÃ¨me": "Crí¨me",
        "SÃO PAULO": "SíO PAULO",
        "perí² caffí¨ cittí¡": "però caffè città",
        'The \\"Best\\" Year': "The Best Year",
        "A &amp; B &amp;amp; &lt;": "A & B &amp; &lt;",
        "Up/Down / Out": "Up, Down , Out",
        "  two\nlines\t here ": "two lines here",
        "\xa0kept\xa0": "\xa0kept\xa0",
        '"': "",
        None: None,
    }
    assert_maps_values(spark, clean_title, expected)


def test_corrected_title_rules_all_apply_and_are_idempotent(spark):
    def apply_rules(text):
        return fix_mojibake(text, CORRECTED_TITLE_RULES)

    expected = {
        "PÃ?Â¨re garÃ?Â§on": "Père garçon",
        "Ã?ÂªÃ?Â«Ã?Â´Ã?Â®Ã?Â¯Ã?Â¹Ã?Â©Ã?Â": "êëôîïùéà",
        "CrÃ¨me perÃ² mÃ¡s": "Crème però más",
        "SÃO": "SíO",
    }
    assert_maps_values(spark, apply_rules, expected)
    assert_maps_values(spark, lambda text: apply_rules(apply_rules(text)), expected)


def test_redecode_repairs_only_fully_misdecoded_text(spark):
    repairs = {"CrÃ¨me": "Crème", "CrÃ?Â¨me": "Crème", "Ð¶": "ж"}
    not_repaired = [
        "plain",
        "Crème",
        "CrÃ¨me brûlée",
        "CrÃ¨me ж",
        "í\xa0\x80",
        "À\x80",
        "",
        None,
    ]
    assert_maps_values(spark, redecode, repairs | dict.fromkeys(not_repaired))


def test_parse_int_returns_null_for_invalid_years(spark):
    valid = {"1999": 1999, " 1999\n": 1999, "+07": 7, "-5": -5}
    invalid = ["1999.0", "c. 1999", "2147483648", "\x011999", "١٩٩٩", "", None]
    assert_maps_values(spark, parse_int, valid | dict.fromkeys(invalid))


def test_ages_are_truncated_and_anomalies_flagged(spark):
    ages = {
        "34.0": 34,
        "4.9": 4,
        "5": 5,
        "100.9": 100,
        "101": 101,
        "-3": -3,
        "29.99999999": 30,
    }
    invalid = ["abc", "NaN", "Infinity", "1e20", "2147483647", None]
    assert_maps_values(spark, parse_age, ages | dict.fromkeys(invalid))

    flags = {"4.9": 1, "5": 0, "100.9": 0, "101": 1, "-3": 1, "abc": 0, None: 0}
    assert_maps_values(spark, lambda text: age_anomaly(parse_age(text)), flags)


def test_isbns_are_normalized_to_isbn13(spark):
    variants = ["0306406152", "0-306-40615-2", "306406152", "978 0306406157"]
    invalid = [
        "0306406153",
        "9780306406158",
        "9770306406158",
        "X306406152",
        "406152",
        "",
        None,
    ]
    expected = dict.fromkeys(variants, "9780306406157") | {
        "080442957x": "9780804429573"
    }
    assert_maps_values(
        spark,
        lambda raw: to_isbn13(normalize_isbn(raw)),
        expected | dict.fromkeys(invalid),
    )


SHIFTED_BOOK_FIELDS = ('Tides\\";Kim Ito"', "1999", "Acme", "s", "m", "l", None)


@pytest.mark.parametrize(
    ("raw", "options", "cleaned"),
    [
        (SHIFTED_BOOK_FIELDS, {}, ("Tides", 'Kim Ito"', 1999, "Acme", "m", "l", "l")),
        (
            SHIFTED_BOOK_FIELDS,
            {"realign_urls": True},
            ("Tides", 'Kim Ito"', 1999, "Acme", "s", "m", "l"),
        ),
        (
            ('Go"; Stop', "Kim Ito", "0", "Acme", "s", "m", "l"),
            {},
            ("Go; Stop", "Kim Ito", 0, "Acme", "s", "m", "l"),
        ),
        (
            ("Tides", "1984", "2001", "Acme", "s", "m", "l"),
            {},
            ("Tides", None, 1984, "2001", "s", "m", "m"),
        ),
        (
            ("", "1984\n", "n.d.", "Acme", "s", "m", "l"),
            {},
            (None, "1984\n", None, "Acme", "s", "m", "l"),
        ),
    ],
)
def test_clean_books_realigns_shifted_columns(spark, raw, options, cleaned):
    books_df = create_df(spark, [("1", *raw)], schemas.RAW_BOOKS)
    assert collect_rows(clean_books(books_df, **options)) == [("1", *cleaned)]


def test_locations_are_parsed_with_default_country_spellings(spark):
    expected = [
        ("austin, texas, usa", "Austin", "Texas", "USA"),
        ("nyc,ny,U.S.A.", "NYC", "NY", "USA"),
        ("12 high st, leeds, yorkshire, england", "Leeds", "Yorkshire", "UK"),
        ("5 rue neuve, lyon, france", "Lyon", "Lyon", "France"),
        ("10115 berlin, germany", "10115 Berlin", "10115 Berlin", "Germany"),
        ("canada", "Canada", "Unknown", "Canada"),
        ("n/a, none, spain", "Unknown", "Unknown", "Spain"),
        ("la paz, , bolivia", "La Paz", "Unknown", "Bolivia"),
        ("rome, lazio, italy,", "Rome", "Italy", "Unknown"),
        ("atlanta, georgia", "Atlanta", "Atlanta", "Georgia"),
        (' winston-salem , nc, \\"usa\\"', "Winston-salem", "Nc", "USA"),
        ("old town, north, atlantis", "Old Town", "North", "Unknown"),
        (None, "Unknown", "Unknown", "Unknown"),
    ]
    raw_df = create_df(
        spark, [(1, row[0], None) for row in expected], schemas.RAW_USERS
    )
    cleaned_df = clean_users(raw_df, default_country_spellings(spark))
    assert_same_rows(
        cleaned_df.select("location", "city", "region", "country"), expected
    )


def test_default_country_lookup_is_complete(spark):
    lookup = dict(collect_rows(build_country_lookup(default_country_spellings(spark))))
    assert (len(lookup), len(set(lookup.values()))) == (192, 177)


def test_cleaning_does_not_shuffle_books_or_users(spark, given_data):
    dataset = Dataset(spark, given_data)
    assert "Exchange" not in get_physical_plan(clean_books(dataset.raw_books))

    plan = get_physical_plan(clean_users(dataset.raw_users, dataset.country_spellings))
    assert "Exchange" not in plan.partition("BroadcastExchange")[0]
