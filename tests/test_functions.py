import hmac
from datetime import date, datetime
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark.sql.functions import col, from_json, lit

from shelfsync.functions.barcodes import barcode_status, gtin
from shelfsync.functions.json import is_json, json_integer, json_type, parse_object
from shelfsync.functions.numbers import pages_needed
from shelfsync.functions.signing import hmac_sha256, signing_key
from shelfsync.functions.text import first_non_empty, fold_name, truncate_text
from shelfsync.functions.times import unix_time_to_date, hour_start, parse_iso_time
from shelfsync.functions.urls import api_path, parse_query_pairs
from tests.support import evaluate


def assert_maps(spark, column_fn, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, column_fn(col("text")), cases))) == cases


# Synthetic malformed inputs that a lenient parser would accept in whole or in part.
INVALID_JSON = [
    *(None, "", " ", "502 Bad"),
    *(
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}]',
        "{'a':1}",
        '{"a":NaN}',
    ),
]


def test_is_json_requires_single_strict_json_value(spark):
    valid_inputs = ["null", " [] ", "1", '"x"', "{}"]
    assert_maps(
        spark,
        is_json,
        dict.fromkeys(INVALID_JSON, False) | dict.fromkeys(valid_inputs, True),
    )


def test_parse_object_accepts_only_json_objects(spark):
    cases = dict.fromkeys([*INVALID_JSON, '[{"a":1}]', "null"]) | {
        '\n{"b":[],"a":1} ': "1",
        '{"A":1}': None,
    }
    assert_maps(spark, lambda text: parse_object(text, "a string")["a"], cases)


def test_json_type(spark):
    cases = {
        " {}": "object",
        "\n[1]": "array",
        '"1"': "string",
        "-1": "number",
        "false": "boolean",
        "null": "null",
    }
    assert_maps(spark, json_type, cases)


def test_json_integer(spark):
    invalid_inputs = [
        "",
        "n/a",
        "1.0",
        "1e3",
        " 1",
        "1\n",
        "+1",
        "１",
        str(2**63),
        None,
    ]
    assert_maps(
        spark,
        json_integer,
        dict.fromkeys(invalid_inputs) | {"0": 0, "-7": -7, str(2**63 - 1): 2**63 - 1},
    )


def test_pages_needed(spark):
    cases = {
        None: None,
        "-3": 1,
        "0": 1,
        "50": 1,
        "51": 2,
        str(2**63 - 1): -(-(2**63 - 1) // 50),
    }
    assert_maps(spark, lambda text: pages_needed(text.cast("bigint"), lit(50)), cases)


def test_barcode_status(spark):
    cases = {
        None: "missing",
        "  ": "missing",
        "00": "not_gtin",
        "\t96385074": "not_gtin",
        "96385074\n": "not_gtin",
        "963850741": "not_gtin",
        "0000000000000": "placeholder",
        "96385075": "bad_check_digit",
        " 4006381333931 ": "valid",
    }
    assert_maps(spark, barcode_status, cases)


def test_gtin_normalizes_padding(spark):
    assert_maps(
        spark,
        gtin,
        dict.fromkeys(["96385074", " 000096385074"], "00000096385074")
        | {"96385075": None},
    )


def test_text_functions(spark):
    assert_maps(
        spark, fold_name, {" Trà\t\r\nXANH ": "trà xanh", "a b": "a b", None: None}
    )
    assert_maps(
        spark,
        lambda text: truncate_text(text, 2),
        {None: "None...", "": "None...", "a": "a...", "😀😀😀": "😀😀..."},
    )
    cases = {'["", null, "a", "b"]': "a", '[""]': None, "[]": None, None: None}
    assert_maps(
        spark, lambda text: first_non_empty(from_json(text, "array<string>")), cases
    )


def test_parse_iso_time_converts_to_utc(spark):
    invalid_inputs = [
        None,
        "",
        "never",
        "2025-03-09",
        "2025-03-09 02:30:00",
        "2025-02-30T00:00:00",
        "2025-03-09T24:00:00",
    ]
    cases = dict.fromkeys(
        [*invalid_inputs, "2025-03-09T02:30:00.1234567", "2025-03-09T02:30:00+25:00"]
    ) | {
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30:00.5Z": datetime(2025, 3, 9, 2, 30, 0, 500_000),
        "2025-03-09T02:30:00+05:30": datetime(2025, 3, 8, 21),
        "2025-03-09T02:30:00-00:45": datetime(2025, 3, 9, 3, 15),
    }
    assert_maps(spark, parse_iso_time, cases)


def test_time_functions_ignore_session_time_zone(spark):
    dst_gap_cases = {"2025-03-09 02:59:59.9": datetime(2025, 3, 9, 2)}
    assert_maps(
        spark, lambda text: hour_start(text.cast("timestamp_ntz")), dst_gap_cases
    )
    unix_time_cases = {
        "-1": date(1969, 12, 31),
        "86399": date(1970, 1, 1),
        "1740787200": date(2025, 3, 1),
    }
    assert_maps(
        spark, lambda text: unix_time_to_date(text.cast("bigint")), unix_time_cases
    )


def test_api_path(spark):
    cases = {
        "https://a.example/rest/products/get?x=/rest": "/products/get",
        "https://a.example:8/restock/a%20b#x?y=1": "/restock/a%20b",
        "https://a.example/api/rest/x": "/api/rest/x",
        "https://a.example?x=1": "",
    }
    assert_maps(spark, api_path, cases)


def test_parse_query_pairs_matches_standard_library(spark):
    queries = ["", "?", "?a=1&a=2&&b&c=&=d", "?a=%26b%3D&e==#f=1", "#x?y=1"]
    queries.append("?a+b=tr%C3%A0+%2B&c=50%&d=%FF%zz%2525é%E2%82")
    urls = [f"https://a.example/p{query}" for query in queries]
    actual = evaluate(spark, parse_query_pairs(col("text")), urls)
    assert [list(map(tuple, pairs)) for pairs in actual] == [
        parse_qsl(urlsplit(url).query) for url in urls
    ]


# Fake secrets around the 64-byte block size, above which HMAC hashes its key.
@pytest.mark.parametrize("secret", ["", "khóa", "k" * 64, "k" * 65])
def test_hmac_matches_standard_library(spark, secret):
    expected = {
        text: hmac.digest(secret.encode(), text.encode(), "sha256").hex()
        for text in ["", "trà 😀" * 40]
    }
    assert_maps(
        spark,
        lambda text: hmac_sha256(signing_key(spark, secret), text),
        expected | {None: None},
    )
