"""The four marketplace feeds: where a response keeps its records, and the declared schema of a record.

Integers are declared as text because marketplaces sometimes quote them; `json_integer` converts them.
Field names are case-sensitive, and undeclared fields are skipped by the parser.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from shelfsync.schemas import PLATFORMS


@dataclass(frozen=True)
class Feed:
    """A response looks like `{container: {records: [record, ...], total: n}}`."""

    name: str
    platform: str
    container: str
    records: str
    total: str | None
    id_field: str
    fields: Mapping[str, str] = field(compare=False)
    """The type of each further field of a record."""
    lone_record: bool = False
    """Whether a single record may stand in place of the list."""
    chained: bool = True
    """Whether each page is asked for because of the one before, so that a failed page ends the feed."""

    @property
    def record_schema(self) -> str:
        return ", ".join(
            f"{name} {kind}"
            for name, kind in {self.id_field: "string", **self.fields}.items()
        )

    def only(self, *names: str) -> Feed:
        """This feed with just the id and the named fields of its records, which saves parsing the others."""
        return replace(self, fields={name: self.fields[name] for name in names})


SHOPEE_LIST = Feed(
    name="shopee_list",
    platform="shopee",
    container="response",
    records="item",
    total="total_count",
    id_field="item_id",
    fields={"item_status": "string"},
)

SHOPEE_DETAIL = Feed(
    name="shopee_detail",
    platform="shopee",
    container="response",
    records="item_list",
    total=None,
    id_field="item_id",
    fields={
        "item_name": "string",
        "gtin_code": "string",
        "item_sku": "string",
        "image": "struct<image_url_list array<string>>",
        "stock_info_v2": "struct<seller_stock array<struct<stock string>>, total_available_stock string>",
    },
    chained=False,
)

REDMART = Feed(
    name="redmart",
    platform="redmart",
    container="result",
    records="data",
    total="total",
    id_field="rpc",
    fields={"title": "string", "barcodes": "array<string>"},
    lone_record=True,
)

LAZADA = Feed(
    name="lazada",
    platform="lazada",
    container="data",
    records="products",
    total="total_products",
    id_field="item_id",
    fields={
        "attributes": "struct<name string>",
        "skus": "array<struct<SellerSku string, quantity string, Images array<string>>>",
    },
    lone_record=True,
)

FEEDS = (SHOPEE_LIST, SHOPEE_DETAIL, REDMART, LAZADA)
CHAINED_FEEDS = tuple(feed for feed in FEEDS if feed.chained)
PRODUCT_FEEDS = (SHOPEE_DETAIL, REDMART, LAZADA)

# All feeds with no more than it takes to tell which ids a run loads.
ID_FEEDS = (SHOPEE_LIST, *(feed.only() for feed in PRODUCT_FEEDS))


def in_feeds(feeds: Sequence[Feed]) -> Column:
    """Whether a row belongs to one of `feeds`."""
    return col("feed").isin([feed.name for feed in feeds])


def by_feed(values: Mapping[Feed, Column | str]) -> Column:
    """The value given for a row's feed, or null."""
    return coalesce(
        *(when(col("feed") == feed.name, value) for feed, value in values.items())
    )


def get_platform_feeds(
    platforms: Sequence[str], among: Sequence[Feed] = FEEDS
) -> list[Feed]:
    """The feeds of the named marketplaces."""
    if not platforms or set(platforms) - set(PLATFORMS):
        raise ValueError(
            f"Expected some of the marketplaces {', '.join(PLATFORMS)}, not {list(platforms)}."
        )
    return [feed for feed in among if feed.platform in platforms]
