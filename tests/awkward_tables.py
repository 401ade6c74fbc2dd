"""Generate small random tables full of edge cases: nulls, ties, duplicates, skewed keys and out-of-order IDs.

All data is synthetic, including the tokens and the malformed response bodies.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

from shelfsync.schemas import PLATFORMS, RAW_ID_COLUMN
from tests.support import page

_START = datetime(2025, 3, 1)
_ABSENT = object()

_SHOPS = [1, 1, 1, 2, 3]
_NAMES = [
    None,
    "",
    " \t",
    "Red  Tea",
    "red tea\n",
    "Trà xanh 😀",
    "a b c d e",
    "a b c d",
    "e d c b a f",
    "None",
]
_EQUIVALENT_GTINS = ["96385074", " 96385074", "00000096385074"]
_BARCODES = [
    None,
    "",
    "00",
    "00000000",
    "SKU-1",
    *_EQUIVALENT_GTINS,
    "96385075",
    "4006381333931",
]
_IMAGES = [
    None,
    "",
    "a.jpg",
    "b.jpg",
    "c.jpg",
    "d.jpg",
    "https://img.example/" + "é" * 60,
]
_STOCKS = [None, -1, 0, 0, 3, 5, 2**40]
_JSON_IDS = [*range(1, 9), "7", "x", None, _ABSENT]
_JSON_INTEGERS = [0, 4, -2, "12", "", "n/a", 1.5, 2**63, None, _ABSENT]
_MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    '{"code": "0", "data": {',
    "502 Bad Gateway",
    "{} x",
    "null",
    "[]",
    '"ok"',
    "{}",
]
_EXPIRIES = [
    None,
    "",
    "never",
    "2025-02-30T00:00:00",
    "2025-03-15T02:03:00",
    "2025-03-15T10:03:00.5+08:00",
]


class _EdgeCaseGenerator(Random):
    def some(self, factory, max_size: int = 3) -> object:
        """Return a list of up to `max_size` generated values, None, or `_ABSENT`."""
        return self.choice(
            [
                None,
                _ABSENT,
                *[[factory() for _ in range(self.randint(0, max_size))]] * 6,
            ]
        )

    def fields(self, **values: object) -> dict:
        return {name: value for name, value in values.items() if value is not _ABSENT}

    def maybe(self, value: object) -> object:
        return self.choice([None, value, value, value])

    def time(self, step_minutes: int, steps: int) -> datetime:
        return _START + timedelta(minutes=step_minutes * self.randrange(steps))

    def with_copies(self, records: list[dict]) -> list[dict]:
        records = (
            records
            + self.sample(records, len(records) // 8)
            + records[:1] * (len(records) // 3)
        )
        self.shuffle(records)
        return records

    def shopee_record(self) -> dict:
        stock = self.fields(
            seller_stock=self.some(
                lambda: self.maybe(self.fields(stock=self.choice(_JSON_INTEGERS)))
            ),
            total_available_stock=self.choice(_JSON_INTEGERS),
        )
        return self.fields(
            item_id=self.choice(_JSON_IDS),
            item_name=self.choice(_NAMES),
            gtin_code=self.choice(_BARCODES),
            item_sku=self.choice([None, "", "SKU-2", 42]),
            image=self.maybe(
                self.fields(image_url_list=self.some(lambda: self.choice(_IMAGES)))
            ),
            stock_info_v2=self.maybe(stock),
        )

    def redmart_record(self) -> dict:
        barcodes = self.some(lambda: self.choice([*_BARCODES, 96385074]))
        return self.fields(
            rpc=self.choice(_JSON_IDS),
            title=self.choice(_NAMES),
            barcodes=barcodes,
            tags=[[True], {}],
        )

    def lazada_record(self) -> dict:
        def make_variant() -> dict:
            images = {
                self.choice(["Images", "Images", "images"]): self.some(
                    lambda: self.choice(_IMAGES)
                )
            }
            return self.fields(
                SellerSku=self.choice(_BARCODES),
                quantity=self.choice(_JSON_INTEGERS),
                **images,
            )

        return self.fields(
            item_id=self.choice(_JSON_IDS),
            attributes=self.maybe({"name": self.choice(_NAMES)}),
            skus=self.some(lambda: self.maybe(make_variant())),
        )

    def body(self, feed: str, offset: int, force_valid: bool) -> str | None:
        if not force_valid and self.random() < 0.2:
            return self.choice(_MALFORMED_BODIES)
        total = self.choice([*_JSON_INTEGERS, 51])
        if feed == "shopee_list":
            statuses = ["NORMAL"] * 6 + ["normal", _ABSENT]
            items = self.some(
                lambda: self.fields(
                    item_id=self.choice(_JSON_IDS), item_status=self.choice(statuses)
                ),
                12,
            )
            response = self.fields(
                item=items,
                total_count=total,
                has_next_page=force_valid or self.choice([True] * 6 + [False, None]),
                next_offset=(
                    offset + 50
                    if force_valid
                    else self.choice([offset + 50, offset + 100, "0", None, _ABSENT])
                ),
            )
            payload = {"response": response}
        elif feed == "shopee_detail":
            payload = {
                "response": self.fields(item_list=self.some(self.shopee_record, 6))
            }
        else:
            make_record = (
                self.redmart_record if feed == "redmart" else self.lazada_record
            )
            records = self.choice(
                [make_record(), self.some(make_record, 5), self.some(make_record, 5)]
            )
            payload = (
                {"result": self.fields(data=records, total=total)}
                if feed == "redmart"
                else {"data": self.fields(products=records, total_products=total)}
            )
        failed = not force_valid and self.random() < 0.15
        envelope = self.fields(
            error=self.choice(["busy", "auth"] if failed else ["", None, _ABSENT]),
            code=self.choice([0, None, "00", "", 503] if failed else ["0", _ABSENT]),
            message=self.choice([None, _ABSENT, "", "Thử lại"]),
        )
        return json.dumps(
            envelope | payload,
            indent=self.choice([None, 1]),
            ensure_ascii=self.random() < 0.5,
        )

    def pages(self) -> list[dict]:
        records = []
        for run_id in range(100, 136):
            platform = PLATFORMS[run_id % 3]
            shop_id = self.choice(_SHOPS)
            started_at = self.time(700, 4)
            force_valid = run_id in (102, 104)
            for feed in (
                ["shopee_list", "shopee_detail"] if platform == "shopee" else [platform]
            ):
                for page_no in (
                    range(1, 30)
                    if force_valid
                    else self.sample(range(1, 6), self.randint(0, 5))
                ):
                    offset = (page_no - 1) * 50
                    fetched_at = started_at + timedelta(
                        minutes=20 * page_no, microseconds=self.randrange(2)
                    )
                    columns = {
                        "shop_id": shop_id,
                        "page_offset": (
                            offset
                            if force_valid
                            else self.choice([offset] * 5 + [0, None])
                        ),
                        "fetched_at": fetched_at,
                        "landed_at": fetched_at
                        + timedelta(minutes=self.choice([0, 59, 60, 61])),
                    }
                    records.append(
                        page(
                            feed,
                            self.body(feed, offset, force_valid),
                            run_id,
                            page_no,
                            **columns,
                        )
                    )
        return records

    def requests(self, pages: list[dict]) -> list[dict]:
        return [
            {
                **api_page,
                "request_id": request_id,
                "page_no": api_page["page_no"] + self.choice([0, 0, 0, 1]),
                "sent_at": api_page["fetched_at"]
                + timedelta(seconds=self.choice([-60, -59, -30, 0, 0, 1])),
                "url": "https://shop.example/rest/get?item_id_list="
                + self.choice(["1%2C2,,x,02,1", "", "3#4"]),
                "http_status": self.choice([200, 200, 429, None]),
                "elapsed_ms": self.maybe(self.randrange(900)),
            }
            for request_id, api_page in enumerate(self.choices(pages, k=300))
        ]

    def listing(
        self, store: str, item_id: int | None, stable_attributes: bool = False
    ) -> dict:
        rng = Random(item_id or 0) if stable_attributes else self
        return {
            "platform_id": str(item_id),
            "store_id": store,
            RAW_ID_COLUMN[store]: item_id,
            "product_name": rng.choice(_NAMES),
            "barcode": rng.choice(_BARCODES),
            "image_url": rng.choice(_IMAGES),
            "stock": self.choice(_STOCKS),
        }

    def runs(self) -> list[dict]:
        records = []
        for run_id in range(1, 130):
            started_at = self.choice([self.time(30, 12), self.time(30, 700)])
            records.append(
                {
                    "run_id": run_id,
                    "shop_id": self.choice(_SHOPS),
                    "platform": self.choice(PLATFORMS),
                    "schedule_name": self.choice([None, "hourly", "night"]),
                    "retry_of": self.choice(
                        [
                            None,
                            run_id - 1,
                            run_id - 1,
                            run_id - 2,
                            run_id,
                            run_id + 1,
                            -5,
                        ]
                    ),
                    "started_at": started_at,
                    "ended_at": self.maybe(
                        started_at
                        + timedelta(minutes=self.choice([-30, 0, 30, 30, 90, 3000]))
                    ),
                    "status": self.choice(["success", "success", "failure", None]),
                }
            )
        return records

    def staged(self, runs: list[dict]) -> list[dict]:
        return [
            {
                **self.listing(
                    run["platform"],
                    self.choice([None, 1, 1, 1, *range(2, 14)]),
                    self.random() < 0.8,
                ),
                **{
                    "run_id": run["run_id"],
                    "seq": seq,
                    "shop_id": run["shop_id"],
                    "extracted_at": run["started_at"],
                },
            }
            for run in runs
            for seq in range(self.randrange(9))
        ]

    def saves(self) -> list[dict]:
        return [
            {
                "save_id": save_id,
                "shop_id": self.choice([*_SHOPS, 4]),
                "platform": self.choice(PLATFORMS),
                "saved_at": self.choice(
                    [
                        self.time(700, 4),
                        _START - timedelta(days=self.choice([9, 16, 17])),
                    ]
                ),
                "access_token": f"fake-access-{save_id}",
                "refresh_token": self.choice(
                    [None, "", "fake-refresh-1", "fake-refresh-2"]
                ),
                "token_expiry": self.choice(
                    [*_EXPIRIES, f"{self.time(20, 150) + timedelta(minutes=5):%FT%T}Z"]
                ),
            }
            for save_id in range(60)
        ]

    def orders(self) -> list[dict]:
        return [
            {
                "order_sn": f"N{self.randrange(700)}",
                "shop_id": self.choice(_SHOPS),
                "order_status": self.choice(
                    ["COMPLETED"] * 4 + ["completed", "SHIPPED", "UNKNOWN", None]
                ),
                "create_time": self.choice(
                    [None, -1, 1_740_787_199, *[1_740_787_200, 1_741_737_600] * 3]
                ),
                "update_time": self.randrange(3),
            }
            for _ in range(1_200)
        ]

    def order_body(self) -> str | None:
        if self.random() < 0.2:
            return self.choice(_MALFORMED_BODIES)
        order_sns = [f"N{self.randrange(20)}", " N1", 7, "", None, _ABSENT]
        statuses = ["SHIPPED", "shipped", "", _ABSENT]
        orders = self.some(
            lambda: self.fields(
                order_sn=self.choice(order_sns), order_status=self.choice(statuses)
            ),
            6,
        )
        response = self.fields(
            order_list=orders, more=self.choice([True, False, None, _ABSENT])
        )
        error = self.choice(["", "", None, _ABSENT, "busy"])
        message = self.choice(["", "Try later", _ABSENT])
        return json.dumps(
            self.fields(error=error, message=message, response=self.maybe(response))
        )

    def order_pages(self) -> list[dict]:
        calls = []
        for call_id, start in enumerate(self.choices(range(-20, 150), k=400)):
            fetched_at = datetime(1970, 1, 1) + timedelta(
                seconds=self.randrange(-2, 7) / 2
            )
            request_params = {
                "shop_id": self.choice(_SHOPS),
                "asked_status": self.choice(["A", "a"]),
                "time_from": start,
            }
            times = {
                "time_to": start + self.randint(-1, 5),
                "fetched_at": fetched_at,
                "landed_at": fetched_at,
            }
            calls.append(
                {
                    "call_id": call_id,
                    **request_params,
                    **times,
                    "body": self.order_body(),
                }
            )
        return [
            *calls,
            {
                **calls[0],
                "call_id": -1,
                "time_from": -(2**63),
                "time_to": 2**63 - 1,
                "body": None,
            },
        ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    pages, runs = generator.pages(), generator.runs()
    return {
        "api_pages": generator.with_copies(pages),
        "api_requests": generator.with_copies(generator.requests(pages)),
        "products": [
            generator.listing(store, item_id)
            for store in PLATFORMS
            for item_id in [None, *range(2, 24, 2)]
        ],
        "staged_products": generator.with_copies(generator.staged(runs)),
        "sync_runs": generator.sample(runs, len(runs) - 10),
        "shop_accounts": [
            {
                "shop_id": shop_id,
                "platform": platform,
                "schedule_name": generator.choice([None, "hourly", "night", "unknown"]),
                "enabled_at": generator.choice([None, generator.time(30, 20)]),
                "disabled_at": generator.choice([None, generator.time(30, 700)]),
            }
            for shop_id in (1, 2, 4, 5)
            for platform in PLATFORMS
        ],
        "sync_schedules": [
            {
                "schedule_name": "hourly",
                "cron": "0 * * * *",
                "time_zone": "Asia/Kolkata",
            },
            {
                "schedule_name": "night",
                "platform": "shopee",
                "cron": "30 2 * * *",
                "time_zone": "America/New_York",
            },
        ],
        "token_saves": generator.with_copies(generator.saves()),
        "shop_orders": generator.with_copies(generator.orders()),
        "order_pages": generator.with_copies(generator.order_pages()),
    }
