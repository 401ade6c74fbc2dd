"""Input table schemas, plus the keys and constants shared by all jobs.

An *account* is one shop on one marketplace, and a *run* fetches one account's full catalog. Run start times
are non-decreasing in run id. The tables are:

* `api_pages`: one landed response per row. Rows with the same run, feed and page number are duplicates.
* `api_requests`: one HTTP request per row. May contain duplicates.
* `products`: a catalog, with one row per product key.
* `staged_products`: flattened records extracted by runs, sequenced by `seq`. May contain duplicates.
* `sync_runs`, `shop_accounts`, `sync_schedules`: one row per run, account and schedule, respectively.
* `token_saves`: one write of an account's tokens per row. May contain duplicates.
* `shop_orders`: one reported state of a Shopee order per row, with Unix timestamps.
* `order_pages`: one landed Shopee order list response per row. Rows with the same call id are duplicates.
* `match_labels`: product pairs, some of them labelled as matches or non-matches.

Every timestamp is a TIMESTAMP_NTZ in UTC, so results do not depend on the session time zone.
"""

PLATFORMS = ("shopee", "redmart", "lazada")

# Sentinel platform_id for records with no source id.
MISSING_ID = "None"

PAGE_KEY = ["run_id", "feed", "page_no"]
ACCOUNT_KEY = ["shop_id", "platform"]
PRODUCT_KEY = ["store_id", "platform_id"]

# Sort key for staged records in extraction order; a product's latest record is its current state.
EXTRACTION_ORDER = ["run_id", "seq"]

LISTING_FIELDS = ["product_name", "barcode", "image_url", "stock"]
COMPACT_COLUMNS = ["platform_id", *LISTING_FIELDS, "store_id"]
PRODUCT_COLUMNS = [*COMPACT_COLUMNS, "item_id", "rpc"]

# The column that holds each marketplace's native numeric id.
RAW_ID_COLUMN = {"shopee": "item_id", "redmart": "rpc", "lazada": "item_id"}

COMPACT_SCHEMA = "platform_id string, product_name string, barcode string, image_url string, stock bigint, store_id string"
PRODUCT_SCHEMA = f"{COMPACT_SCHEMA}, item_id bigint, rpc bigint"

TABLE_SCHEMAS = {
    "api_pages": (
        "run_id bigint, feed string, page_no bigint, shop_id bigint, platform string, page_offset bigint, "
        "page_size bigint, fetched_at timestamp_ntz, landed_at timestamp_ntz, body string"
    ),
    "api_requests": (
        "request_id bigint, run_id bigint, feed string, page_no bigint, shop_id bigint, platform string, "
        "sent_at timestamp_ntz, url string, http_status int, elapsed_ms bigint"
    ),
    "products": PRODUCT_SCHEMA,
    "staged_products": f"run_id bigint, seq bigint, shop_id bigint, extracted_at timestamp_ntz, {PRODUCT_SCHEMA}",
    "sync_runs": (
        "run_id bigint, shop_id bigint, platform string, schedule_name string, retry_of bigint, "
        "started_at timestamp_ntz, ended_at timestamp_ntz, status string"
    ),
    "shop_accounts": (
        "shop_id bigint, platform string, schedule_name string, enabled_at timestamp_ntz, disabled_at timestamp_ntz"
    ),
    "sync_schedules": "schedule_name string, platform string, cron string, time_zone string",
    "token_saves": (
        "save_id bigint, shop_id bigint, platform string, saved_at timestamp_ntz, "
        "access_token string, refresh_token string, token_expiry string"
    ),
    "shop_orders": "order_sn string, shop_id bigint, order_status string, create_time bigint, update_time bigint",
    "order_pages": (
        "call_id bigint, shop_id bigint, asked_status string, time_from bigint, time_to bigint, "
        "fetched_at timestamp_ntz, landed_at timestamp_ntz, body string"
    ),
    "match_labels": (
        "pair_id bigint, left_store_id string, left_platform_id string, "
        "right_store_id string, right_platform_id string, same_product boolean"
    ),
}
