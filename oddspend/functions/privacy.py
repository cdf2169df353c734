"""Masking and authenticated encryption of text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    concat,
    length,
    lit,
    repeat,
    right,
    to_binary,
    try_aes_decrypt,
    unhex,
    when,
)


def mask(text: Column, visible: int = 4) -> Column:
    """Mask all but the last ``visible`` characters with asterisks. Text of that length or shorter is fully masked."""
    suffix_length = when(length(text) > visible, visible).otherwise(0)
    return concat(
        repeat(lit("*"), length(text) - suffix_length), right(text, suffix_length)
    )


def encrypt(text: Column, key: Column) -> Column:
    """Encrypt text with AES-GCM and hex-encode it. The nonce is random, so equal values get different ciphertexts."""
    return F.hex(aes_encrypt(text, key, lit("GCM")))


def decrypt(ciphertext: Column, key: Column) -> Column:
    """Decrypt hex-encoded ciphertext. A wrong key or tampered ciphertext fails the job."""
    return aes_decrypt(to_binary(ciphertext, lit("hex")), key, lit("GCM")).cast(
        "string"
    )


def try_decrypt(ciphertext: Column, key: Column) -> Column:
    """Decrypt hex-encoded ciphertext, returning null for a wrong key or tampered ciphertext."""
    return try_aes_decrypt(unhex(ciphertext), key, lit("GCM")).cast("string")
