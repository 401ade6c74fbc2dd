"""Test the fetch job against a mock marketplace API that runs inside Spark tasks. All credentials are fake."""

import json
import sys
import zlib
from dataclasses import replace
from datetime import timezone
from types import SimpleNamespace
from urllib.parse import parse_qsl, urlsplit
from urllib.request import Request

import pytest
from pyspark import cloudpickle

from shelfsync.catalog.merge import read_catalog
from shelfsync.jobs.credentials import TOKEN_SAVES, authorize
from shelfsync.jobs.fetch import REQUESTS, RUNS, call_api, fetch, fetch_orders
from shelfsync.jobs.sync import QUARANTINE, sync
from shelfsync.monitoring.requests import request_signatures
from shelfsync.monitoring.runs import sync_freshness
from shelfsync.plans.sql import statement
from shelfsync.plans.syncs import fetch_marketplace_pages
from shelfsync.schemas import PLATFORMS
from shelfsync.sinks.dataset import Commit, Dataset
from shelfsync.sources import api
from shelfsync.sources.api import (
    AppConfig,
    ApiClient,
    ConnectionPool,
    apps_from_environment,
)
from shelfsync.sources.oauth import build_consent_url
from shelfsync.sources.page_files import read_page_files
from tests.support import NOON, make_input_df, listing_body, query_sql, collect_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SECRET = "fake-secret"
LARGE, THROTTLED, DOWN, UNEVEN, EXPIRED, REVOKED, UNAUTHORIZED = range(1, 8)
CATALOG_SIZES = {
    LARGE: 3_450,
    THROTTLED: 3,
    DOWN: 250,
    UNEVEN: 170,
    EXPIRED: 0,
    REVOKED: 5,
}


class Marketplace:
    """Mock API: shop N has token `good-N` and item IDs from N * 10000. Throttled calls are recorded in `folder`."""

    def __init__(self, folder=None):
        self.folder = folder

    def __call__(self, request):
        if request.data:
            body = request.data.decode()
            grant = json.loads(body) if body.startswith("{") else dict(parse_qsl(body))
            shop_id = int((grant.get("code") or grant["refresh_token"]).split("-")[1])
            return 200, json.dumps(
                {"error": "revoked"}
                if shop_id == REVOKED
                else {"access_token": f"good-{shop_id}"}
            )
        query = dict(parse_qsl(urlsplit(request.full_url).query))
        token_state, shop_id = query["access_token"].split("-")
        shop_id = int(shop_id)
        offset = (
            int(query["offset"])
            if "offset" in query
            else (int(query.get("page", 1)) - 1) * 100
        )
        if token_state != "good":
            return 403, json.dumps({"error": "bad token", "code": "bad token"})
        if (
            shop_id == THROTTLED
            and not (
                marker_file := self.folder / str(zlib.crc32(request.full_url.encode()))
            ).exists()
        ):
            marker_file.touch()
            return 429, "slow down"
        if shop_id == DOWN and offset == 100:
            return None, None
        return 200, json.dumps(self.page(query, shop_id, offset))

    @staticmethod
    def page(query, shop_id, offset):
        ids = range(shop_id * 10_000, shop_id * 10_000 + CATALOG_SIZES[shop_id])
        total = None if shop_id == UNEVEN else len(ids)
        if "item_id_list" in query:
            return {
                "response": {
                    "item_list": [
                        {"item_id": item_id}
                        for item_id in query["item_id_list"].split(",")
                    ]
                }
            }
        if "storeId" in query:
            return {
                "result": {
                    "total": total,
                    "data": [
                        {"rpc": item_id} for item_id in ids[offset : offset + 100]
                    ],
                }
            }
        if "limit" in query:
            return {
                "data": {
                    "total_products": total,
                    "products": [
                        {"item_id": item_id} for item_id in ids[offset : offset + 100]
                    ],
                }
            }
        next_offset = offset + (35 if shop_id == UNEVEN and offset == 50 else 50)
        items = [
            {"item_id": item_id, "item_status": "NORMAL"}
            for item_id in ids[offset:next_offset]
        ]
        pagination = {
            "total_count": len(ids),
            "has_next_page": next_offset < len(ids),
            "next_offset": next_offset,
        }
        return {"response": {"item": items, **pagination}}


def make_client(transport=None) -> ApiClient:
    apps = {
        platform: AppConfig(
            "42", SECRET, f"https://{platform}.example", "https://auth.example"
        )
        for platform in PLATFORMS
    }
    return ApiClient(
        apps,
        transport or Marketplace(),
        NOON.replace(tzinfo=timezone.utc).timestamp,
        retry_delay_seconds=0,
    )


@pytest.fixture(scope="module")
def fetched(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("fetch")
    accounts = [
        {"shop_id": shop_id, "platform": platform}
        for shop_id in range(LARGE, UNAUTHORIZED + 1)
        for platform in PLATFORMS
    ]
    token_saves = [
        {
            **account,
            "save_id": save_id,
            "saved_at": NOON.replace(hour=1),
            "access_token": f"{'old' if account['shop_id'] >= EXPIRED else 'good'}-{account['shop_id']}",
            "refresh_token": f"refresh-{account['shop_id']}",
            "token_expiry": (
                "2025-03-11T12:04:00Z"
                if account["shop_id"] >= EXPIRED
                else "2025-03-12T00:00:00Z"
            ),
        }
        for save_id, account in enumerate(accounts)
        if account["shop_id"] != UNAUTHORIZED
    ]
    dataset = Dataset(spark, folder / "dataset")
    archive_path = str(folder / "archive")
    input_dfs = make_input_df(spark, "shop_accounts", accounts), make_input_df(
        spark, "token_saves", token_saves
    )
    summary_df = fetch(
        dataset, make_client(Marketplace(folder)), *input_dfs, archive_path
    )
    return dataset, read_page_files(spark, archive_path), summary_df


def test_fetched_pages_sync_into_catalog(fetched):
    dataset, pages_df, _ = fetched
    sync(dataset, pages_df)
    expected_sizes = CATALOG_SIZES | {DOWN: 100, REVOKED: 0}
    ids = [
        str(shop_id * 10_000 + i)
        for shop_id, size in expected_sizes.items()
        for i in range(size)
    ]
    assert collect_rows(read_catalog(dataset), "store_id", "platform_id") == sorted(
        (platform, item_id) for platform in PLATFORMS for item_id in ids
    )
    assert set(collect_rows(dataset.read(QUARANTINE), "shop_id", "reason")) == {
        (DOWN, "malformed"),
        (REVOKED, "error"),
    }


def test_archived_pages_match_sequential_pagination(fetched):
    _, pages_df, _ = fetched
    listing_df = pages_df.filter(f"shop_id = {UNEVEN} and feed = 'shopee_list'")
    assert collect_rows(listing_df, "page_no", "page_offset") == [
        (1, 0),
        (2, 50),
        (3, 85),
        (4, 135),
    ]


def test_summary_includes_every_account(fetched):
    _, _, summary_df = fetched
    assert summary_df.select("run_id").distinct().count() == 21
    assert collect_rows(
        summary_df.filter("platform = 'lazada'"),
        "shop_id",
        "status",
        "retries",
        "pages",
        "records",
    ) == [
        (LARGE, "success", 0, 35, 3_450),
        (THROTTLED, "success", 1, 1, 3),
        (DOWN, "failure", 3, 2, 100),
        (UNEVEN, "success", 0, 3, 170),
        (EXPIRED, "success", 0, 1, 0),
        (REVOKED, "failure", 0, 1, 0),
        (UNAUTHORIZED, "no_token", 0, 0, 0),
    ]


def test_expiring_tokens_are_refreshed_once_and_stored(fetched):
    dataset, _, _ = fetched
    assert collect_rows(
        dataset.read(TOKEN_SAVES),
        "platform",
        "access_token",
        "refresh_token",
        "token_expiry",
    ) == [
        ("lazada", "good-5", "refresh-5", "2025-03-18T12:00:00Z"),
        ("redmart", "good-5", "refresh-5", "2025-03-18T12:00:00Z"),
        ("shopee", "good-5", "refresh-5", "2025-03-11T16:00:00Z"),
    ]


def test_request_log_records_every_attempt_without_credentials(fetched):
    dataset, _, summary_df = fetched
    requests_df = dataset.read(REQUESTS)
    assert requests_df.select("request_id").distinct().count() == sum(
        count for (count,) in collect_rows(summary_df, "requests")
    )
    assert requests_df.filter("url rlike 'token|sign|good-'").isEmpty()


def test_freshness_report_reflects_stored_runs(spark, fetched):
    dataset, _, _ = fetched
    accounts_df = make_input_df(
        spark,
        "shop_accounts",
        [{"shop_id": shop_id, "platform": "lazada"} for shop_id in (LARGE, DOWN)],
    )
    report_df = sync_freshness(accounts_df, dataset.read(RUNS), NOON)
    assert collect_rows(report_df, "shop_id", "last_success_at", "failures_since") == [
        (LARGE, NOON, 0),
        (DOWN, None, 1),
    ]


def make_valid_tokens_df(spark, accounts):
    timestamps = {"saved_at": NOON, "token_expiry": "2025-03-12T00:00:00Z"}
    token_saves = [
        {
            **account,
            **timestamps,
            "save_id": 0,
            "access_token": f"good-{account['shop_id']}",
        }
        for account in accounts
    ]
    return make_input_df(spark, "token_saves", token_saves)


def test_scheduled_fetch_includes_only_enabled_accounts(spark, dataset, tmp_path):
    hourly = {"platform": "redmart", "schedule_name": "hourly"}
    accounts = [
        {**hourly, "shop_id": THROTTLED, "enabled_at": NOON},
        {**hourly, "shop_id": LARGE, "disabled_at": NOON},
        {**hourly, "shop_id": DOWN, "enabled_at": NOON.replace(hour=13)},
        {**hourly, "shop_id": UNEVEN, "schedule_name": None},
    ]
    input_dfs = make_input_df(spark, "shop_accounts", accounts), make_valid_tokens_df(
        spark, accounts
    )
    runs_df = fetch(
        dataset,
        make_client(Marketplace(tmp_path)),
        *input_dfs,
        str(tmp_path / "archive"),
        "hourly",
    )
    assert collect_rows(runs_df, "shop_id", "schedule_name", "records") == [
        (THROTTLED, "hourly", 3)
    ]


def test_run_fails_when_listing_offset_does_not_advance(spark, dataset, tmp_path):
    stalled_body = json.dumps(
        listing_body(1, more=True, next_offset=0, total_count=500)
    )

    def handle_request(request):
        return 200, (
            '{"response": {"item_list": [{"item_id": 1}]}}'
            if "item_id_list" in request.full_url
            else stalled_body
        )

    accounts = [{"shop_id": 1, "platform": "shopee"}]
    input_dfs = make_input_df(spark, "shop_accounts", accounts), make_valid_tokens_df(
        spark, accounts
    )
    runs_df = fetch(
        dataset, make_client(handle_request), *input_dfs, str(tmp_path / "archive")
    )
    assert collect_rows(runs_df, "status", "bad_pages", "records") == [
        ("failure", 0, 1)
    ]


def make_calls_df(spark, count):
    calls = [(1, "lazada", "/any", {"number": str(number)}) for number in range(count)]
    return spark.createDataFrame(
        calls,
        "shop_id bigint, platform string, path string, params map<string, string>",
    )


def test_token_expiring_mid_batch_is_refreshed_without_losing_calls(spark, dataset):
    used_tokens = []

    def handle_request(request):
        """Accept each token for four calls, regardless of its expiry time."""
        if request.data:
            new_token = dict(parse_qsl(request.data.decode()))["refresh_token"] + "+"
            return 200, json.dumps(
                {"access_token": new_token, "refresh_token": new_token}
            )
        query = dict(parse_qsl(urlsplit(request.full_url).query))
        used_tokens.append(query["access_token"])
        return 200, (
            query["number"]
            if used_tokens.count(used_tokens[-1]) <= 4
            else '{"code": "IllegalAccessToken"}'
        )

    tokens_df = make_valid_tokens_df(
        spark, [{"shop_id": 1, "platform": "lazada", "refresh_token": "fake"}]
    )
    responses_df = call_api(
        dataset,
        replace(make_client(handle_request), connections=1),
        make_calls_df(spark, 10),
        tokens_df,
    )
    assert collect_rows(responses_df, "body") == [
        (str(number),) for number in range(10)
    ]
    assert collect_rows(dataset.read(TOKEN_SAVES), "access_token") == [
        ("fake+",),
        ("fake++",),
    ]


def test_throttled_calls_share_retry_delay_on_driver(spark, monkeypatch):
    delays = []
    monkeypatch.setattr(api, "time", SimpleNamespace(sleep=delays.append))
    throttled_client = replace(
        make_client(lambda request: (429, "slow down")),
        retries=2,
        retry_delay_seconds=3_600,
    )
    attempts_df = api.send_calls(
        throttled_client,
        make_calls_df(spark, 50).selectExpr("*", "'fake' as access_token"),
    )
    assert delays == [3_600, 3_600]
    assert (
        collect_rows(attempts_df, "attempt", "final")
        == [(0, False)] * 50 + [(1, False)] * 50 + [(2, True)] * 50
    )


def test_connection_is_reused_until_it_fails(monkeypatch):
    connected_hosts = []

    def connect(host, timeout):
        def request(method, path, body, headers):
            if path == "/broken":
                raise ConnectionResetError

        connected_hosts.append(host)
        response = SimpleNamespace(status=200, read=lambda: b"fine")
        return SimpleNamespace(
            request=request, getresponse=lambda: response, close=lambda: None
        )

    monkeypatch.setattr(api, "HTTPSConnection", connect)
    transport = ConnectionPool()
    urls = [
        "a.example/1",
        "a.example/2",
        "b.example/1",
        "a.example/broken",
        "a.example/3",
    ]
    statuses = [transport(Request(f"https://{url}"))[0] for url in urls]
    assert statuses == [200, 200, 200, None, 200] and connected_hosts == [
        "a.example",
        "b.example",
        "a.example",
    ]


def test_simulated_fetch_matches_latest_run_per_account(spark, data_dir):
    """Compare only error-free runs that paginated from page 1 to the reported total and fetched every item detail."""
    _, complete_runs = query_sql(
        data_dir,
        f"""SELECT shop_id, platform, sum(len(records)) FILTER (feed <> 'shopee_list') AS products
        FROM ({statement("chained_pages")}) SEMI JOIN token_saves USING (shop_id, platform)
        SEMI JOIN shop_accounts USING (shop_id, platform)
        WHERE run_id IN (SELECT max(run_id) FROM api_pages GROUP BY shop_id, platform)
            AND run_id NOT IN (SELECT run_id FROM ({statement("list_detail_mismatches")}))
            AND run_id NOT IN (SELECT run_id FROM ({statement("page_offset_gaps")}))
            AND run_id IN (SELECT run_id FROM ({statement("page_coverage")}) WHERE fetched_records = announced_total)
        GROUP BY ALL HAVING bool_and(accepted) AND products > 0""",
    )
    _, [(account_count,)] = query_sql(data_dir, "SELECT count(*) FROM shop_accounts")
    actual = collect_rows(
        fetch_marketplace_pages(spark, data_dir),
        "shop_id",
        "platform",
        "records",
        "status",
    )
    assert len(actual) == account_count and len(complete_runs) > account_count / 3
    assert {(*run, "success") for run in complete_runs} <= set(actual)


def test_fetch_orders_lists_orders_per_shop_and_reports_errors(spark, dataset):
    def handle_request(request):
        query = dict(parse_qsl(urlsplit(request.full_url).query))
        orders = [
            {"order_sn": query[bound], "order_status": query["order_status"]}
            for bound in ("time_from", "time_to")
        ]
        bodies = {
            "1": {"response": {"more": True, "order_list": orders}},
            "2": {"error": "busy"},
            "3": [],
        }
        return 200, json.dumps(bodies[query["shop_id"]])

    accounts = [
        {"shop_id": shop_id, "platform": platform}
        for shop_id in (1, 2, 3)
        for platform in ("shopee", "lazada")
    ]
    input_dfs = make_input_df(spark, "shop_accounts", accounts), make_valid_tokens_df(
        spark, accounts
    )
    assert collect_rows(
        fetch_orders(dataset, make_client(handle_request), *input_dfs, "SHIPPED", 5, 9)
    ) == [
        (1, "5", "SHIPPED", 1, True, None),
        (1, "9", "SHIPPED", 2, True, None),
        (2, None, None, None, None, "busy"),
        (3, None, None, None, None, "unreadable"),
    ]


def test_params_are_sent_in_query_for_get_and_body_for_post(spark, dataset):
    def handle_request(request):
        return (
            200,
            f"{request.get_method()} {'marker' in request.full_url} {b'marker' in (request.data or b'')}",
        )

    accounts = [{"shop_id": 1, "platform": platform} for platform in PLATFORMS]
    calls_df = spark.createDataFrame(
        [
            (1, platform, "/any", {"q": "marker"}, method)
            for platform in PLATFORMS
            for method in (None, "POST")
        ],
        "shop_id bigint, platform string, path string, params map<string, string>, method string",
    )
    responses_df = call_api(
        dataset,
        make_client(handle_request),
        calls_df,
        make_valid_tokens_df(spark, accounts),
    )
    assert (
        collect_rows(responses_df, "method", "body")
        == [(None, "GET True False")] * 3 + [("POST", "POST False True")] * 3
    )


def test_client_signatures_match_bulk_signing(spark):
    sent_urls = []
    client = make_client(
        lambda request: (sent_urls.append(request.full_url) or 200, "")
    )
    for platform in PLATFORMS:
        call = {
            "platform": platform,
            "shop_id": 7,
            "path": "/a/b",
            "params": {"Q": "trà &"},
            "access_token": "fake",
        }
        client.attempt(call)
    urls, signatures = zip(*(url.split("&sign=") for url in sent_urls))
    request_log = [
        {"request_id": n, "platform": PLATFORMS[n], "url": url}
        for n, url in enumerate(urls)
    ]
    signatures_df = request_signatures(
        make_input_df(spark, "api_requests", request_log), SECRET
    )
    assert collect_rows(signatures_df, "request_id", "signature") == list(
        enumerate(signatures)
    )


def test_authorize_exchanges_codes_and_stores_tokens(spark, dataset):
    grants = [
        (1, "shopee", "code-1"),
        (2, "lazada", "code-2"),
        (REVOKED, "lazada", f"code-{REVOKED}"),
    ]
    authorize(
        dataset,
        make_client(),
        spark.createDataFrame(grants, "shop_id bigint, platform string, code string"),
    )
    assert collect_rows(dataset.read(TOKEN_SAVES), "shop_id", "access_token") == [
        (1, "good-1"),
        (2, "good-2"),
    ]


def test_tokens_are_stored_despite_concurrent_commit(spark, dataset, monkeypatch):
    original_publish = Commit._publish

    def publish_after_concurrent_commit(commit):
        monkeypatch.undo()
        with dataset.commit() as concurrent_commit:
            concurrent_commit.append(
                TOKEN_SAVES,
                make_valid_tokens_df(spark, [{"shop_id": 2, "platform": "lazada"}]),
            )
        original_publish(commit)

    monkeypatch.setattr(Commit, "_publish", publish_after_concurrent_commit)
    authorize(
        dataset,
        make_client(),
        spark.createDataFrame(
            [(1, "shopee", "code-1")], ["shop_id", "platform", "code"]
        ),
    )
    assert collect_rows(dataset.read(TOKEN_SAVES), "access_token") == [
        ("good-1",),
        ("good-2",),
    ]


def test_consent_urls_include_app_key_but_not_secret():
    for platform, key_name in [("shopee", "partner_id"), ("lazada", "client_id")]:
        url = build_consent_url(
            make_client(), platform, "https://shop.example/back?a=b"
        )
        query = dict(parse_qsl(urlsplit(url).query))
        assert (
            query[key_name] == "42"
            and "https://shop.example/back?a=b" in query.values()
        )
        assert SECRET not in url + repr(make_client())


def test_error_lists_missing_credentials(monkeypatch):
    monkeypatch.setenv("LAZADA_APP_KEY", "42")
    monkeypatch.delenv("LAZADA_APP_SECRET", raising=False)
    with pytest.raises(ValueError, match="settings: LAZADA_APP_SECRET."):
        apps_from_environment(["lazada"])


def test_region_determines_gateway(monkeypatch):
    for name, value in {"APP_KEY": "42", "APP_SECRET": SECRET, "REGION": "MY"}.items():
        monkeypatch.setenv(f"LAZADA_{name}", value)
    assert urlsplit(
        apps_from_environment(["lazada"])["lazada"].gateway
    ).hostname.endswith(".my")
    monkeypatch.setenv("LAZADA_REGION", "XX")
    with pytest.raises(ValueError, match="Unknown region"):
        apps_from_environment(["lazada"])
