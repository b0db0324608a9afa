"""Request events for sharing: client addresses replaced by tokens.

A token is a keyed hash (HMAC with SHA-256) of the address, so equal addresses
have equal tokens wherever they occur, while nobody without the key can find an
address by trying them all. The hash runs in a function of its own: built-in
functions would take the key as a constant, which query plans and logs show.
"""

from __future__ import annotations

import hmac

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbeam.operators.classify import parsed_events


def shareable_events(classified: DataFrame, key: bytes) -> DataFrame:
    """The typed events with ``client_token`` in place of ``ip``; rejected lines have no row."""
    if len(key) < 16:
        raise ValueError("the key needs at least 16 random bytes")

    @F.arrow_udf("string")
    def client_token(addresses: pa.Array) -> pa.Array:
        coded = addresses.dictionary_encode()
        tokens = [hmac.new(key, address.encode(), "sha256").hexdigest() for address in coded.dictionary.to_pylist()]
        return pa.array(tokens, pa.string()).take(coded.indices)

    events = parsed_events(classified)
    return events.select(client_token("ip").alias("client_token"), *events.drop("ip").columns)
