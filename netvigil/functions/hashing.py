"""Keyed hashing in Spark expressions (HMAC-SHA256 per RFC 2104)."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64


def _pads(secret: str) -> tuple[str, str]:
    key = secret.encode("utf-8")
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\0")
    ipad = bytes(b ^ 0x36 for b in key).hex()
    opad = bytes(b ^ 0x5C for b in key).hex()
    return ipad, opad


def hmac_sha256_hex(secret: str, message: Column) -> Column:
    """Lower-case hex HMAC-SHA256 of ``message`` (text, hashed as UTF-8) keyed by ``secret``.

    Two nested ``sha2`` calls over the padded keys; stays inside the JVM.
    """
    if not secret:
        raise ValueError("the signing secret must not be empty")
    ipad, opad = _pads(secret)
    inner = F.unhex(F.sha2(F.concat(F.unhex(F.lit(ipad)), F.encode(message, "UTF-8")), 256))
    return F.sha2(F.concat(F.unhex(F.lit(opad)), inner), 256)
