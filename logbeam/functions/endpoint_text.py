"""Normal form of an endpoint, used to find spellings that count separately.

Percent-escapes are decoded as UTF-8 (escapes that do not form valid UTF-8
are kept as written), the text is lower-cased by Unicode rules, and one
trailing ``/`` is dropped unless the result is ``/``.

The work runs in Python through an Arrow-batched pandas UDF, applied only
to distinct endpoint spellings.  The module is shipped to executors by
value, so workers do not need the package installed.
"""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")


def _utf8_len(lead: int) -> int:
    if lead < 0x80:
        return 1
    if 0xC2 <= lead <= 0xDF:
        return 2
    if 0xE0 <= lead <= 0xEF:
        return 3
    if 0xF0 <= lead <= 0xF4:
        return 4
    return 0


def _decode_escapes(run: str) -> str:
    data = bytes.fromhex(run.replace("%", ""))
    out = []
    i = 0
    while i < len(data):
        size = _utf8_len(data[i])
        if size:
            try:
                out.append(data[i : i + size].decode("utf-8"))
                i += size
                continue
            except UnicodeDecodeError:
                pass
        out.append(run[3 * i : 3 * i + 3])
        i += 1
    return "".join(out)


def normal_endpoint_text(endpoint: str | None) -> str | None:
    """Percent-escapes decoded as UTF-8 (invalid ones kept), lower-cased, one trailing ``/`` dropped."""
    if endpoint is None:
        return None
    text = _ESCAPES.sub(lambda m: _decode_escapes(m.group(0)), endpoint).lower()
    if text.endswith("/") and text != "/":
        text = text[:-1]
    return text


@F.pandas_udf(StringType())
def normal_endpoint(endpoints: pd.Series) -> pd.Series:
    return endpoints.map(normal_endpoint_text)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
