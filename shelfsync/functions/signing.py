"""Marketplace request signatures as column expressions, using HMAC-SHA256 (RFC 2104) built from two `sha2` calls."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    concat,
    get,
    sha2,
    sort_array,
    substring,
    transform,
    unhex,
    when,
)

from shelfsync.functions.urls import get_param_values

# SHA-256's block size, and the inner and outer padding bytes of HMAC.
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def signing_key(spark: SparkSession, secret: str) -> Column:
    """Derive the concatenated inner and outer padded keys for `hmac_sha256` from `secret`.

    The result is a scalar subquery over a single row, because a literal would leak into query plans and event logs.
    """
    key = secret.encode()
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    padded_keys = bytes(
        byte ^ pad
        for pad in (_INNER_PAD, _OUTER_PAD)
        for byte in key.ljust(_BLOCK_BYTES, b"\0")
    )
    return spark.createDataFrame(pa.table({"signing_key": [padded_keys]})).scalar()


def hmac_sha256(key: Column, message: Column) -> Column:
    """Return the HMAC of the UTF-8 encoded `message` as lowercase hex."""
    inner_key, outer_key = (
        substring(key, start, _BLOCK_BYTES) for start in (1, _BLOCK_BYTES + 1)
    )
    inner_digest = unhex(sha2(concat(inner_key, message.cast("binary")), 256))
    return sha2(concat(outer_key, inner_digest), 256)


def _single_value(params: Column, name: str) -> Column:
    values = get_param_values(params, name)
    return when(array_size(values) == 1, get(values, 0))


def shopee_signature(key: Column, path: Column, params: Column) -> Column:
    """Sign the partner ID, path, timestamp, token and shop ID. Return null unless each has exactly one value."""
    suffix_values = (
        _single_value(params, name) for name in ("timestamp", "access_token", "shop_id")
    )
    return hmac_sha256(
        key, concat(_single_value(params, "partner_id"), path, *suffix_values)
    )


def lazada_signature(key: Column, path: Column, params: Column) -> Column:
    """Return the uppercase hex Lazada/Redmart signature of the path and all parameters sorted by name.

    The signature is null if there are no parameters or a parameter name is duplicated.
    """
    param_strings = transform(
        sort_array(params), lambda param: concat(param["name"], param["value"])
    )
    signature = F.hex(
        unhex(hmac_sha256(key, concat(path, array_join(param_strings, ""))))
    )
    param_count = array_size(params)
    return when(
        (param_count > 0) & (array_size(array_distinct(params["name"])) == param_count),
        signature,
    )
