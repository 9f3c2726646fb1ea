"""Row-level content hashing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import md5, struct, to_json

# By default, to_json omits null fields and truncates timestamps to milliseconds.
_FINGERPRINT_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def row_fingerprint(columns: Iterable[str]) -> Column:
    """Return the MD5 hash of the columns serialized as JSON. Keys are sorted, so column order does not matter."""
    return md5(to_json(struct(*sorted(columns)), _FINGERPRINT_JSON_OPTIONS))
