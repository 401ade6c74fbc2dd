"""Test URL parsing and request signing against the standard library. All secrets and tokens are fake."""

import hmac
from urllib.parse import parse_qs, urlsplit

import pytest

from shelfsync.monitoring.requests import request_parameters, request_signatures
from shelfsync.sources.tables import read_table
from tests.support import make_input_df, collect_rows

SECRET = "made-up-secret"

EDGE_CASE_QUERY_STRINGS = [
    "",
    "?#partner_id=1",
    "?b=2&B=1&é=3&😀=4&ｚ=5&empty=&bare",
    "?partner_id=1&timestamp=2&access_token=a+b%2B&shop_id=%FF%",
    "?partner_id=1&timestamp=2&access_token=a&shop_id=3&tag=x&tag=x",
    "?partner_id=1&timestamp=2&access_token=a&shop_id=3&shop%5Fid=3",
]


@pytest.fixture(scope="module")
def requests(spark, data_dir):
    urls = [
        (platform, f"https://a.example/rest/p{query}")
        for platform in ("shopee", "lazada")
        for query in EDGE_CASE_QUERY_STRINGS
    ]
    edge_case_rows = [
        {"request_id": -index, "platform": platform, "url": url}
        for index, (platform, url) in enumerate(urls)
    ]
    return read_table(spark, data_dir, "api_requests").union(
        make_input_df(spark, "api_requests", edge_case_rows * 2)
    )


def split(requests):
    for request_id, platform, url in sorted(
        set(collect_rows(requests, "request_id", "platform", "url"))
    ):
        parts = urlsplit(url)
        yield request_id, platform, parts.path.removeprefix("/rest"), parse_qs(
            parts.query
        )


def expected_signature(platform, path, params):
    single_value_params = {
        name: values[0] for name, values in params.items() if len(values) == 1
    }
    if platform == "shopee":
        message_parts = [
            single_value_params.get("partner_id"),
            path,
            *map(single_value_params.get, ["timestamp", "access_token", "shop_id"]),
        ]
    else:
        message_parts = [
            path if params else None,
            *(
                part
                for name in sorted(params)
                for part in (name, single_value_params.get(name))
            ),
        ]
    if None in message_parts:
        return None
    signature = hmac.digest(
        SECRET.encode(), "".join(message_parts).encode(), "sha256"
    ).hex()
    return signature if platform == "shopee" else signature.upper()


def test_parameters_match_urllib(requests):
    assert collect_rows(request_parameters(requests)) == [
        (request_id, name, path, tuple(params[name]))
        for request_id, _, path, params in split(requests)
        for name in sorted(params)
    ]


def test_signatures_match_stdlib_hmac(requests):
    assert collect_rows(request_signatures(requests, SECRET)) == [
        (request_id, platform, expected_signature(platform, path, params))
        for request_id, platform, path, params in split(requests)
    ]


def test_secret_does_not_leak_into_query_plan(requests, capsys):
    signatures_df = request_signatures(requests, SECRET)
    signatures_df.collect()
    signatures_df.explain("extended")
    plan = capsys.readouterr().out.lower()
    hex_key_prefixes = [
        bytes(byte ^ pad for byte in SECRET.encode())[:6].hex()
        for pad in (0, 0x36, 0x5C)
    ]
    assert not [variant for variant in (SECRET, *hex_key_prefixes) if variant in plan]
