"""Edge-case tests for scalar functions. All contact data and corrupted text are synthetic."""

import hashlib
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from cyclemart.functions import display, hashing, money, parsing, text
from tests.builders import at, make_df
from tests.support import assert_rows, collect_rows, session_setting


def assert_maps(spark, function, expected: dict, input_type: str = "string") -> None:
    input_df = make_df(spark, f"value {input_type}", [(value,) for value in expected])
    assert dict(collect_rows(input_df.select("value", function("value")))) == expected


def sha256(value: str) -> str:
    return hashlib.sha256(value.encode()).hexdigest()


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_parse_time_returns_utc_in_any_session_time_zone(spark, zone):
    expected = {
        "2025-03-04": at("2025-03-04"),
        " 2025-03-04T17:20:05 ": at("2025-03-04T17:20:05"),
        "2025-03-09 02:30:00": at("2025-03-09T02:30:00"),
        "2025-03-04T17:20:05.123456Z": at("2025-03-04T17:20:05.123456"),
        "2025-03-04T23:20:05-05:00 ": at("2025-03-05T04:20:05"),
        "2025-03-04T01:00:00.5+05:30": at("2025-03-03T19:30:00.500"),
        "0001-01-01T00:00:00+00:00": at("0001-01-01"),
        "9999-12-31T00:00:00-05:00": at("9999-12-31T05:00:00"),
    }
    with session_setting(spark, "spark.sql.session.timeZone", zone):
        assert_maps(spark, parsing.parse_time, expected)
        assert_maps(spark, parsing.is_readable_time, dict.fromkeys(expected, True))


def test_parse_time_returns_null_for_invalid_input(spark):
    invalid_inputs = [
        None,
        "",
        "2025",
        "2025-3-4",
        "03/04/2025",
        "2025-02-30",
        "2025-03-04T24:00:00",
        "2025-03-04T17:20",
        "2025-03-04T17:20:60",
        "2025-03-04T17:20:05.1234567",
        "2025-03-04T17:20:05.",
        "2025-03-04Z",
        "\t2025-03-04",
        "2025-03-04\n",
        "2025-03-04T17:20:05 UTC",
        "2025-03-04T17:20:05+0500",
        "2025-03-04T17:20:05+05:60",
        "now",
        "0000-01-01",
        "0000-01-01T00:00:00+01:00",
        "0001-01-01T00:00:00+01:00",
        "9999-12-31T23:00:00-05:00",
    ]
    assert_maps(spark, parsing.parse_time, dict.fromkeys(invalid_inputs))
    assert_maps(spark, parsing.is_readable_time, dict.fromkeys(invalid_inputs, False))


def test_parse_amount_rounds_to_nine_decimal_places(spark):
    expected = {
        "5": "5",
        " -5.25 ": "-5.25",
        "+.5": "0.5",
        "5.": "5",
        "125E-2": "1.25",
        "1e+3": "1000",
        "0.0000000005": "1e-9",
        "-0.0000000005": "-1e-9",
        "0.00000000049": "0",
        "0e99": "0",
        "7e-999999999": "0",
        "9" * 29: "9" * 29,
    }
    assert_maps(
        spark,
        parsing.parse_amount,
        {raw: Decimal(value) for raw, value in expected.items()},
    )


def test_parse_amount_returns_null_for_invalid_input(spark):
    invalid_inputs = [
        None,
        "",
        ".",
        "-",
        "e5",
        ".e5",
        "1e",
        "1.2.3",
        "--1",
        "$5",
        "1,200",
        "1 2",
        "\t5",
        "5\n",
        "NaN",
        "Infinity",
        "0x10",
        "5d",
        "٣",
        "1e29",
        "1e2147483647",
        "9" * 29 + ".9999999995",
    ]
    assert_maps(spark, parsing.parse_amount, dict.fromkeys(invalid_inputs))


def test_parse_flag_ignores_case_but_not_whitespace(spark):
    expected = {
        "TRUE": True,
        "y": True,
        "1": True,
        "No": False,
        "f": False,
        " yes": None,
        "2": None,
        "": None,
    }
    assert_maps(spark, parsing.parse_flag, expected)


def test_trimmed_strips_unicode_whitespace(spark):
    expected = {
        "\xa0 a b\t ": "a b",
        "\n\x85": None,
        "": None,
        None: None,
        "\u200ba": "\u200ba",
    }
    assert_maps(spark, text.trimmed, expected)


def test_contacts_are_normalized_before_pseudonymization(spark):
    email_hash = sha256("ada@x.example")
    assert_maps(
        spark,
        text.email_pseudonym,
        {"ada@x.example": email_hash, "\tADA@X.example ": email_hash, " ": None},
    )
    phone_hashes = {
        "(555) 010-0": sha256("5550100"),
        "unknown": text.EMPTY_PHONE_HASH,
        "\xa0": None,
        None: None,
    }
    assert_maps(spark, text.phone_pseudonym, phone_hashes)


def test_hash_diff_distinguishes_inputs_and_hash_key_propagates_nulls(spark):
    pairs = [
        ("a", "b"),
        ("ab", ""),
        ("", "ab"),
        ("a", None),
        (None, "a"),
        ("a", "-"),
        ("1:a", ""),
        (None, None),
    ]
    df = make_df(spark, "x string, y string", pairs)
    digests = collect_rows(df.select(hashing.hash_diff(["x", "y"])))
    assert len(set(digests)) == len(pairs) and all(
        len(digest) == 32 for (digest,) in digests
    )
    keys = collect_rows(df.select("x", "y", hashing.hash_key(["x", "y"])))
    assert all((key is None) == (None in (x, y)) for x, y, key in keys)


@pytest.mark.parametrize("ansi_mode", ["true", "false"])
def test_hash_diff_is_independent_of_ansi_mode(spark, ansi_mode):
    df = make_df(
        spark,
        "amount decimal(38,9), time timestamp_ntz, code string",
        [(0, at("2025-01-02"), "é")],
    )
    with session_setting(spark, "spark.sql.ansi.enabled", ansi_mode):
        digests_df = df.select(hashing.hash_diff(df.columns, typed=["amount", "time"]))
        assert_rows(
            digests_df,
            [
                (
                    hashlib.md5(
                        "0.000000000|2025-01-02 00:00:00|2:é".encode()
                    ).hexdigest(),
                )
            ],
        )


def test_risk_band_boundaries(spark):
    expected = {
        0.149: "<15%",
        0.15: "15–35%",
        0.35: "35–60%",
        0.6: "35–60%",
        0.601: ">60%",
        None: None,
    }
    assert_maps(spark, display.risk_band, expected, "double")


def test_display_formats(spark):
    assert_maps(
        spark,
        display.as_percent,
        {0.075: "7.5%", 0.0: "0.0%", 12.0: "1200.0%", None: None},
        "double",
    )
    assert_maps(
        spark,
        display.as_dollars,
        {1234.5: "$1,234.50", 0.004: "$0.00", -3.0: "-$3.00", None: None},
        "double",
    )


def test_money_arithmetic_preserves_nine_decimal_places(spark):
    df = make_df(
        spark,
        "a decimal(38,9), b decimal(38,9), n bigint",
        [(Decimal(2), Decimal("1e-9"), 3)],
    )
    exprs = [
        money.exact_sum(col("a"), -col("b")),
        money.divide_amount("a", "n"),
        money.safe_divide("a", lit(0)),
    ]
    assert_rows(
        df.select(*exprs), [(Decimal("1.999999999"), Decimal("0.666666667"), None)]
    )
