"""Request URL parsing. Spark's built-in URL functions reject malformed escapes and duplicate parameter names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    transform,
    url_decode,
)


def api_path(url: Column) -> Column:
    """Extract the undecoded path and strip the gateway's `/rest` prefix, which is not part of the API name."""
    path = regexp_extract(url, r"\A[^:/?#]+://[^/?#]*([^?#]*)", 1)
    return regexp_replace(path, r"\A/rest(?=/|\z)", "")


def parse_query_pairs(url: Column) -> Column:
    """Parse the query string into decoded `(name, value)` pairs in URL order, skipping those without a value."""
    query = regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)
    # Encode percent signs that do not start a valid escape sequence so that decoding preserves them.
    raw_params = split(regexp_replace(query, "%(?![0-9A-Fa-f]{2})", "%25"), "&")
    pairs = F.filter(
        transform(raw_params, lambda param: split(param, "=", 2)),
        lambda pair: get(pair, 1) != "",
    )
    return transform(
        pairs,
        lambda pair: struct(
            url_decode(pair[0]).alias("name"), url_decode(pair[1]).alias("value")
        ),
    )


def get_param_values(params: Column, name: Column | str) -> Column:
    """Return all values of the query parameter `name`."""
    return F.filter(params, lambda param: param["name"] == name)["value"]
