"""Column encryption and decryption with AES-256-GCM, using Spark's built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aes_decrypt, aes_encrypt, col, transform_values
from pyspark.sql.types import BinaryType, StructType

from fieldlake.functions.names import as_column

# Takes a value and the encryption key.
_CipherFunction = Callable[[Column, Column], Column]


def _decrypt_to_string(cell: Column, key: Column) -> Column:
    return aes_decrypt(cell, key).cast("string")


def _build_type_handlers(
    data_type: str, cipher_fn: _CipherFunction
) -> dict[str, _CipherFunction]:
    """Return handlers, keyed by column type, that apply `cipher_fn` to scalars and map values of `data_type`."""

    def transform_map_values(map_column: Column, key: Column) -> Column:
        return transform_values(map_column, lambda _, cell: cipher_fn(cell, key))

    return {data_type: cipher_fn, f"map<string,{data_type}>": transform_map_values}


class Cipher:
    """Encrypts and decrypts columns with a 32-byte key.

    The key is passed to tasks as a data row, so it never appears in query plans, event logs or error messages.

    Encrypted columns are binary. Each value gets a random nonce, so ciphertexts do not reveal which values are
    equal. Decrypting with the wrong key fails. Nulls are preserved, and value lengths are not hidden.
    """

    def __init__(self, spark: SparkSession, key: bytes) -> None:
        if len(key) != 32:
            raise ValueError("A key has 32 bytes")
        self._key = spark.createDataFrame(pa.table({"key": [key]}))

    def encrypt(self, df: DataFrame, columns: Iterable[str]) -> DataFrame:
        """Encrypt the string and string-map columns among `columns`. Map keys remain in plaintext."""
        return self._apply(df, columns, _build_type_handlers("string", aes_encrypt))

    def decrypt(self, df: DataFrame) -> DataFrame:
        """Decrypt all binary columns and map values to strings. Columns unused downstream add no cost."""
        return self._apply(
            df, df.columns, _build_type_handlers("binary", _decrypt_to_string)
        )

    def encrypt_bytes(self, df: DataFrame, column: str) -> DataFrame:
        """Encrypt a column whose plaintext is binary, such as file contents."""
        return self._apply(df, [column], {"binary": aes_encrypt})

    def decrypt_bytes(self, df: DataFrame, column: str) -> DataFrame:
        """Decrypt a column encrypted by `encrypt_bytes`."""
        return self._apply(df, [column], {"binary": aes_decrypt})

    def _apply(
        self,
        df: DataFrame,
        columns: Iterable[str],
        type_handlers: Mapping[str, _CipherFunction],
    ) -> DataFrame:
        handlers = {
            name: type_handlers[data_type]
            for name, data_type in df.dtypes
            if data_type in type_handlers
        }
        updates = {
            name: handlers[name](as_column(name), col("_key"))
            for name in columns
            if name in handlers
        }
        return (
            df.withColumn("_key", self._key.scalar()).withColumns(updates).drop("_key")
            if updates
            else df
        )


def get_encrypted_columns(schema: StructType) -> list[str]:
    """Return the names of the encrypted (binary) columns in a survey response table."""
    return [column.name for column in schema if column.dataType == BinaryType()]
