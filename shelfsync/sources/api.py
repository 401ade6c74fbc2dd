"""Send a DataFrame of API calls from the executors.

Spark jobs determine which calls to make. Tasks only timestamp, sign and send each call; signing cannot be done in
advance because signatures expire after a few minutes. Tasks never sleep between retries: a failed call is returned
as a row and retried in a later pass.
"""

from __future__ import annotations

import hmac
import json
import os
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from itertools import count
from urllib.parse import urlencode
from urllib.request import Request

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, map_values, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfsync.operators.frames import union_all
from shelfsync.operators.keyed import lookup_join
from shelfsync.schemas import ACCOUNT_KEY, PLATFORMS
from shelfsync.shipping import ship_package
from shelfsync.storage import materialize

# Public API gateways. Redmart uses Lazada's API, which has one gateway per region and a separate one for tokens.
_SHOPEE_GATEWAY = "https://partner.shopeemobile.com"
_LAZADA_TOKEN_GATEWAY = "https://auth.lazada.com/rest"
_LAZADA_GATEWAYS = {
    "VN": "https://api.lazada.vn/rest",
    "SG": "https://api.lazada.sg/rest",
    "MY": "https://api.lazada.com.my/rest",
    "TH": "https://api.lazada.co.th/rest",
    "PH": "https://api.lazada.com.ph/rest",
    "ID": "https://api.lazada.co.id/rest",
}
_DEFAULT_REGION = "SG"

_TIMEOUT_SECONDS = 30
_CALLS_PER_BATCH = 200
_JSON_HEADERS = {"Content-Type": "application/json"}
_FORM_HEADERS = {"Content-Type": "application/x-www-form-urlencoded"}
_TRANSIENT_STATUSES = (429, 500, 502, 503, 504)

# A rejected access token is reported in the HTTP status, Shopee's `error` field or Lazada's `code` field.
_AUTH_ERROR_STATUSES = (401, 403)
_AUTH_ERROR_PATTERN = (
    r'"(error|code)"\s*:\s*"(error_auth|invalid_access_token|IllegalAccessToken)"'
)

_RESPONSE_SCHEMA = "sent_at timestamp_ntz, fetched_at timestamp_ntz, url string, http_status int, elapsed_ms bigint, body string"

Response = tuple[int | None, str | None]


@dataclass(frozen=True)
class AppConfig:
    """Application credentials and gateway URLs for one marketplace."""

    key: str
    secret: str = field(repr=False)
    gateway: str
    token_gateway: str

    def digest(self, message: str) -> str:
        return hmac.digest(self.secret.encode(), message.encode(), "sha256").hex()


def apps_from_environment(platforms: Sequence[str] = PLATFORMS) -> dict[str, AppConfig]:
    """Load each marketplace's config from environment variables such as `LAZADA_APP_KEY` and `LAZADA_APP_SECRET`.

    `LAZADA_REGION` and `REDMART_REGION` select a gateway by country, and `<PLATFORM>_GATEWAY` overrides the URL.
    """
    required = [
        f"{platform.upper()}_APP_{suffix}"
        for platform in platforms
        for suffix in ("KEY", "SECRET")
    ]
    missing = [name for name in required if not os.environ.get(name)]
    if missing:
        raise ValueError(f"Missing required settings: {', '.join(missing)}.")
    return {platform: _app_from_environment(platform) for platform in platforms}


def _app_from_environment(platform: str) -> AppConfig:
    def get_setting(name: str, default: str = "") -> str:
        return os.environ.get(f"{platform.upper()}_{name}", default)

    if platform == "shopee":
        gateway = token_gateway = get_setting("GATEWAY", _SHOPEE_GATEWAY)
    elif (region := get_setting("REGION", _DEFAULT_REGION)) in _LAZADA_GATEWAYS:
        gateway = get_setting("GATEWAY", _LAZADA_GATEWAYS[region])
        token_gateway = _LAZADA_TOKEN_GATEWAY
    else:
        raise ValueError(
            f"Unknown region {region!r}; choose one of {', '.join(_LAZADA_GATEWAYS)}."
        )
    return AppConfig(
        get_setting("APP_KEY"), get_setting("APP_SECRET"), gateway, token_gateway
    )


class ConnectionPool:
    """An HTTP transport with one persistent connection per host. Each task gets its own pool."""

    def __init__(self):
        self._open: dict[tuple[str, str], HTTPConnection] = {}

    def __reduce__(self):
        return ConnectionPool, ()

    def __call__(self, request: Request) -> Response:
        """Send a request and return the response status and body, or `(None, None)` on a transport error."""
        if (host := (request.type, request.host)) not in self._open:
            connection_cls = (
                HTTPConnection if request.type == "http" else HTTPSConnection
            )
            self._open[host] = connection_cls(request.host, timeout=_TIMEOUT_SECONDS)
        try:
            self._open[host].request(
                request.get_method(), request.selector, request.data, request.headers
            )
            response = self._open[host].getresponse()
            return response.status, response.read().decode(errors="replace")
        except (OSError, HTTPException):
            self._open.pop(host).close()
            return None, None


@dataclass(frozen=True)
class ApiClient:
    """A client that signs and sends API calls. `connections` limits concurrent calls and defaults to one per core."""

    apps: Mapping[str, AppConfig]
    transport: Callable[[Request], Response] = field(default_factory=ConnectionPool)
    clock: Callable[[], float] = time.time
    retries: int = 3
    retry_delay_seconds: float = 60
    connections: int | None = None

    def now(self) -> datetime:
        return datetime.fromtimestamp(self.clock(), timezone.utc).replace(tzinfo=None)

    def equip(self, calls: DataFrame) -> DataFrame:
        """Return `calls` unchanged. Subclasses can override this to add columns they need to send the calls."""
        return calls

    def attempt(self, call: dict) -> dict:
        """Send one call without retrying and return it with the response and timing fields added."""
        build_request = (
            self._shopee_request
            if call["platform"] == "shopee"
            else self._lazada_request
        )
        app = self.apps[call["platform"]]
        params = dict(call["params"] or {})
        request = build_request(app, call, params)
        sent_at = self.now()
        status, body = self._exchange(call, request)
        fetched_at = self.now()
        return {
            **call,
            "sent_at": sent_at,
            "fetched_at": fetched_at,
            "url": (
                f"{app.gateway}{call['path']}?{urlencode(params)}"
                if call["access_token"]
                else None
            ),
            "http_status": status,
            "elapsed_ms": int((fetched_at - sent_at).total_seconds() * 1000),
            "body": body,
        }

    def _exchange(self, call: dict, request: Request) -> Response:
        return self.transport(request)

    def _shopee_request(self, app: AppConfig, call: dict, params: dict) -> Request:
        path = call["path"]
        token = call["access_token"]
        shop_id = call["shop_id"]
        common_params = {"partner_id": app.key, "timestamp": int(self.clock())}
        message = f"{app.key}{path}{common_params['timestamp']}"
        if token is None:
            body = json.dumps(
                {**params, "shop_id": shop_id, "partner_id": int(app.key)}
            ).encode()
            query = urlencode({**common_params, "sign": app.digest(message)})
            return Request(f"{app.token_gateway}{path}?{query}", body, _JSON_HEADERS)
        auth_params = {
            "shop_id": shop_id,
            "access_token": token,
            "sign": app.digest(f"{message}{token}{shop_id}"),
        }
        if call.get("method") == "POST":
            return Request(
                f"{app.gateway}{path}?{urlencode(common_params | auth_params)}",
                json.dumps(params).encode(),
                _JSON_HEADERS,
            )
        return Request(
            f"{app.gateway}{path}?{urlencode(params | common_params | auth_params)}"
        )

    def _lazada_request(self, app: AppConfig, call: dict, params: dict) -> Request:
        path, token = call["path"], call["access_token"]
        common_params = {
            "app_key": app.key,
            "sign_method": "sha256",
            "timestamp": str(int(self.clock() * 1000)),
        }
        sorted_params = sorted(
            (
                params
                | common_params
                | ({} if token is None else {"access_token": token})
            ).items()
        )
        query = urlencode(
            [
                *sorted_params,
                (
                    "sign",
                    app.digest(path + "".join(map("".join, sorted_params))).upper(),
                ),
            ]
        )
        if token is None:
            return Request(f"{app.token_gateway}{path}", query.encode(), _FORM_HEADERS)
        if call.get("method") == "POST":
            return Request(f"{app.gateway}{path}", query.encode(), _FORM_HEADERS)
        return Request(f"{app.gateway}{path}?{query}")


def send_calls(
    client: ApiClient,
    calls: DataFrame,
    renew_tokens: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Send all `calls` and return one materialized row per `attempt`, with each call's last attempt marked `final`.

    Each call has `platform`, `shop_id`, `path`, a `params` map and an `access_token`, which is null for token
    requests. An optional `method` may be POST. Other columns are passed through. Calls are distributed evenly
    across partitions regardless of shop. Tokens and signatures are omitted from the logged `url`.

    Transient failures are retried together after a shared delay. Before each retry pass, `renew_tokens` receives
    the calls that failed authentication and returns each account's current `access_token`. Those calls are
    retried only if the token has changed.

    Responses are persisted as they arrive, so losing an executor repeats only the calls in its unfinished tasks.
    """
    attempts, pending_calls = [], calls
    for attempt in count():
        responses = _send_once(client, pending_calls).withColumn(
            "attempt", lit(attempt)
        )
        last_failure_expr = F.max(when(_is_transient_error(), col("fetched_at")))
        last_failed_at, auth_error_count = responses.agg(
            last_failure_expr, count_if(_is_auth_error())
        ).first()
        if attempt == client.retries or not (
            last_failed_at or (auth_error_count and renew_tokens)
        ):
            return union_all(
                [*attempts, responses.withColumn("final", lit(True))]
            ).drop("access_token", "params")
        if last_failed_at:
            time.sleep(
                max(
                    0,
                    client.retry_delay_seconds
                    - (client.now() - last_failed_at).total_seconds(),
                )
            )
        with_tokens_df = responses.withColumn("_token", col("access_token"))
        if renew_tokens:
            tokens = renew_tokens(responses.where(_is_auth_error())).withColumnRenamed(
                "access_token", "_token"
            )
            with_tokens_df = lookup_join(responses, tokens, ACCOUNT_KEY)
        has_new_token = ~col("_token").eqNullSafe(col("access_token"))
        flagged_df = with_tokens_df.withColumn(
            "final", ~(_is_transient_error() | (_is_auth_error() & has_new_token))
        )
        attempts.append(flagged_df.drop("_token"))
        pending_calls = (
            flagged_df.where("not final")
            .withColumn("access_token", col("_token"))
            .select(*calls.columns)
        )


def _is_transient_error() -> Column:
    return isnull("http_status") | col("http_status").isin(*_TRANSIENT_STATUSES)


def _is_auth_error() -> Column:
    return (
        col("http_status").isin(*_AUTH_ERROR_STATUSES)
        | col("body").rlike(_AUTH_ERROR_PATTERN)
    ).eqNullSafe(True)


def _send_once(client: ApiClient, calls: DataFrame) -> DataFrame:
    schema = StructType(
        [*calls.schema.toNullable(), *StructType.fromDDL(_RESPONSE_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _CALLS_PER_BATCH):
                chunk = batch.slice(start, _CALLS_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [client.attempt(call) for call in chunk], arrow_schema
                )

    ship_package(calls.sparkSession)
    num_partitions = (
        client.connections or calls.sparkSession.sparkContext.defaultParallelism
    )
    partitioned_calls = client.equip(calls).repartition(
        num_partitions, "platform", "shop_id", map_values("params")
    )
    return materialize(partitioned_calls.mapInArrow(send_batches, schema))
