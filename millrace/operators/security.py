"""Encryption of supplier phone numbers.

The phone is encrypted with AES-128 in ECB mode with PKCS#7 padding, as the
operational database's AES encryption does with its default settings.  That
function folds a key of any length into 16 bytes by XOR-ing byte ``i`` into
position ``i mod 16``; the same fold is applied here, once, on the driver,
since the key is a parameter and not data.  Encryption itself runs in the
JVM through Spark's ``aes_encrypt``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold_key(key: bytes | str, size: int = 16) -> bytes:
    """Working key: zeros, with byte ``i`` of ``key`` XOR-ed into ``i mod size``."""
    raw = key.encode("utf-8") if isinstance(key, str) else bytes(key)
    folded = bytearray(size)
    for i, byte in enumerate(raw):
        folded[i % size] ^= byte
    return bytes(folded)


# Cipher modes with their padding: ECB with PKCS#7 padding matches ciphertexts
# made by the operational database; GCM is authenticated and gives a different
# ciphertext each time, for data that no other system has to match.
PADDING = {"ECB": "PKCS", "GCM": "NONE"}


def encrypt_phone(phone: F.Column, key: bytes | str, mode: str = "ECB") -> F.Column:
    """Ciphertext of the UTF-8 bytes of ``phone``; NULL stays NULL."""
    working = F.lit(fold_key(key))
    return F.aes_encrypt(phone.cast("binary"), working, F.lit(mode), F.lit(PADDING[mode]))


def encrypt_supplier_phones(suppliers: DataFrame, key: bytes | str, mode: str = "ECB") -> DataFrame:
    """Suppliers with ``encrypted_phone`` filled from ``phone_number`` as stored."""
    return suppliers.withColumn("encrypted_phone", encrypt_phone(F.col("phone_number"), key, mode)).select(
        "supplier_id", "supplier_name", "address", "phone_number", "encrypted_phone"
    )


def decrypt_phone(cipher: F.Column, key: bytes | str, mode: str = "ECB") -> F.Column:
    return F.aes_decrypt(cipher, F.lit(fold_key(key)), F.lit(mode), F.lit(PADDING[mode])).cast("string")
