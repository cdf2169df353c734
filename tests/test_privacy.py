"""Tests for column masking and encryption. All keys and account values are dummy test data."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import translate

from oddspend.operators.privacy import decrypt_columns, encrypt_columns, mask_columns
from oddspend.sources.table import Table
from tests.building import make_df
from tests.comparing import assert_same_rows

KEY = b"made-up test key"
OTHER_KEY = b"another test key"


@pytest.fixture
def accounts(spark):
    return make_df(
        spark,
        "owner int, password string",
        enumerate(["sesame", "sesame", "", "é😀" * 500, None]),
    )


def test_masking_skips_missing_columns_and_preserves_non_sensitive_columns(accounts):
    assert mask_columns(accounts).first() == (0, "**same")


def test_encryption_round_trips_with_correct_key(spark, folder, accounts):
    encrypted_df = Table(spark, folder).replace(encrypt_columns(accounts, KEY)).read()
    assert_same_rows(decrypt_columns(encrypted_df, KEY), accounts)
    ciphertexts = {row.password for row in encrypted_df.dropna().collect()}
    assert len(ciphertexts) == 4 and not ciphertexts & {"sesame", ""}


def test_decryption_rejects_wrong_key_or_tampered_ciphertext(spark, folder, accounts):
    encrypted_df = Table(spark, folder).replace(encrypt_columns(accounts, KEY)).read()
    tampered_df = encrypted_df.withColumn(
        "password", translate("password", "0123456789", "1234567890")
    )
    for df, key in ((encrypted_df, OTHER_KEY), (tampered_df, KEY)):
        assert decrypt_columns(df, key, strict=False).dropna().isEmpty()
        with pytest.raises(Exception, match="AES_CRYPTO_ERROR"):
            decrypt_columns(df, key).collect()


def test_encryption_key_does_not_leak_into_query_plans(accounts, capsys):
    encrypted_df = encrypt_columns(accounts, KEY)
    encrypted_df.collect()
    encrypted_df.explain("extended")
    plans = capsys.readouterr().out.lower()
    assert KEY.hex() not in plans and KEY.decode() not in plans


def test_encryption_rejects_invalid_key_length(accounts):
    with pytest.raises(ValueError, match="16, 24 or 32"):
        encrypt_columns(accounts, b"short")
