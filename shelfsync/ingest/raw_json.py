"""Schemaless parsing of raw product records. Numbers are kept as bytes to preserve their original formatting."""

from __future__ import annotations

import json
from itertools import chain, compress, count, repeat

import numpy as np
import pandas as pd

from shelfsync.ingest.feeds import Feed

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bytes: "number",
    bool: "boolean",
    type(None): "null",
}


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON.")


_DECODER = json.JSONDecoder(
    parse_int=str.encode, parse_float=str.encode, parse_constant=_reject_constant
)


def parse_raw_records(feed: Feed, body: str | None) -> list:
    """Return a product page's records, or an empty list if `shelfsync.ingest.envelopes` would not classify it as ok."""
    try:
        page = _DECODER.decode(body)
        payload = page[feed.container][feed.records]
    except (ValueError, RecursionError, KeyError, TypeError):
        return []
    if (
        page.get("error") not in (None, "")
        if feed.platform == "shopee"
        else page.get("code", "0") != "0"
    ):
        return []
    if feed.lone_record and isinstance(payload, dict):
        return [payload]
    return payload if isinstance(payload, list) else []


def count_paths(pages: list[list], fetched_at: np.ndarray) -> pd.DataFrame:
    """Compute `occurrences`, `records`, `first_at` and `last_at` per `path` and `json_type` in the pages' records.

    The traversal is breadth-first and processes each nesting level in bulk to avoid a per-value loop.
    """
    values = list(chain.from_iterable(pages))
    times = np.repeat(fetched_at, list(map(len, pages)))
    record_ids, path_ids, paths, levels = (
        np.arange(len(values)),
        np.zeros(len(values), int),
        [""],
        [],
    )
    while values:
        json_types = np.array(
            list(map(_JSON_TYPES.__getitem__, map(type, values))), object
        )
        labels = np.array([_escape_surrogates(path[1:]) for path in paths], object)
        levels.append(
            pd.DataFrame(
                {
                    "path": labels[path_ids],
                    "json_type": json_types,
                    "record": record_ids,
                    "at": times[record_ids],
                }
            )
        )
        parents, names, values = _get_children(values, json_types)
        path_keys = list(zip(path_ids[parents].tolist(), names))
        path_id_by_key = dict(zip(dict.fromkeys(path_keys), count()))
        paths = [
            paths[path_id] + ("[]" if name is None else f".{name}")
            for path_id, name in path_id_by_key
        ]
        record_ids = record_ids[parents]
        path_ids = np.fromiter(map(path_id_by_key.__getitem__, path_keys), int)
    grouped = pd.concat(levels[1:]).groupby(["path", "json_type"], as_index=False)
    return grouped.agg(
        occurrences=("record", "size"),
        records=("record", "nunique"),
        first_at=("at", "min"),
        last_at=("at", "max"),
    )


def _get_children(
    values: list, json_types: np.ndarray
) -> tuple[np.ndarray, chain, list]:
    """Return the parent indices, field names (None for array elements) and values of the children of `values`."""
    is_object = json_types == "object"
    is_array = json_types == "array"
    objects = list(compress(values, is_object))
    arrays = list(compress(values, is_array))
    container_indices = np.append(np.flatnonzero(is_object), np.flatnonzero(is_array))
    parents = np.repeat(container_indices, np.fromiter(map(len, objects + arrays), int))
    return (
        parents,
        chain(*objects, repeat(None)),
        list(chain(*map(dict.values, objects), *arrays)),
    )


def format_json(record: object) -> str:
    """Pretty-print JSON, one field or element per line. Non-ASCII text is not escaped, except for lone surrogates."""
    parts, stack = [], [("", record, "\n")]
    while stack:
        prefix, value, indent = stack.pop()
        if isinstance(value, (dict, list)) and value:
            is_object, child_indent = isinstance(value, dict), f"{indent}  "
            entries = (
                [(f"{_format_scalar(name)}: ", value[name]) for name in value]
                if is_object
                else zip(repeat(""), value)
            )
            lines = [
                ("," * bool(i) + child_indent + label, child, child_indent)
                for i, (label, child) in enumerate(entries)
            ]
            stack += [(indent, b"}" if is_object else b"]", indent), *reversed(lines)]
            value = b"{" if is_object else b"["
        parts.append(prefix + _format_scalar(value))
    return _escape_surrogates("".join(parts))


def _format_scalar(value: object) -> str:
    return (
        value.decode()
        if isinstance(value, bytes)
        else json.dumps(value, ensure_ascii=False)
    )


def _escape_surrogates(text: str) -> str:
    """Escape lone surrogates, which UTF-8 cannot encode. They occur when text is truncated inside an emoji."""
    return text.encode(errors="backslashreplace").decode()
