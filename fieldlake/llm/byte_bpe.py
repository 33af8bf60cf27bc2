"""Byte-level BPE: encode text to token ids with character offsets, and decode ids losslessly to bytes."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from fieldlake.llm.arrays import (
    binary_array,
    lengths_to_bounds,
    flatten_bytes,
    list_array,
)
from fieldlake.llm.corpus import make_batch_udf, document_id, whole_text
from fieldlake.llm.fragments import FragmentEncoder
from fieldlake.llm.vocabulary import bytes_to_token_string, token_string_to_bytes

_UNKNOWN_TOKEN_BYTES = "\N{REPLACEMENT CHARACTER}".encode()
_INT_LIST_TYPE = pa.list_(pa.int32())


def _build_token_bytes(token_to_id: Mapping[str, int]) -> pa.Array:
    id_to_bytes = {
        token_id: token_string_to_bytes(token)
        for token, token_id in token_to_id.items()
    }
    return pa.array(
        [id_to_bytes.get(i, _UNKNOWN_TOKEN_BYTES) for i in range(max(id_to_bytes) + 2)],
        pa.binary(),
    )


@dataclass(frozen=True)
class ByteBpe:
    """A vocabulary in the `tokenizers` JSON format. It ships in the task closure, so executors need no file.

    Attributes:
        tokens: token bytes indexed by id, with a final entry used for unknown ids.
    """

    definition: str
    tokens: pa.Array

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> ByteBpe:
        """Build a vocabulary from token ranks. The adjacent pair forming the lowest-ranked token is merged first."""
        token_to_id = {
            bytes_to_token_string(token): ranks[token]
            for token in sorted(ranks, key=ranks.get)
        }
        splits = (
            (token[:i], token[i:])
            for token in token_to_id
            for i in range(1, len(token))
        )
        merges = [
            (left, right)
            for left, right in splits
            if left in token_to_id and right in token_to_id
        ]
        tokenizer = Tokenizer(models.BPE(token_to_id, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls(tokenizer.to_str(), _build_token_bytes(token_to_id))

    @classmethod
    def from_json(cls, path: str | Path) -> ByteBpe:
        """Load a `tokenizers` JSON file. Special tokens are dropped, so their strings are encoded as plain text."""
        definition = json.loads(Path(path).read_bytes())
        pre_tokenizer = definition["pre_tokenizer"] or {}
        if (
            definition["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError(
                f"{path} is not a byte-level tokenizer that leaves its texts as they are"
            )
        stripped = definition | {
            "added_tokens": [],
            "post_processor": None,
            "truncation": None,
            "padding": None,
        }
        return cls(
            json.dumps(stripped, ensure_ascii=False),
            _build_token_bytes(stripped["model"]["vocab"]),
        )

    def codec(self) -> BpeCodec:
        """Create a codec for use within a single task."""
        return BpeCodec(self)


class BpeCodec:
    """Per-task encoder and decoder for Arrow arrays. Token ids are ragged arrays: flat values plus row bounds.

    Attributes:
        tokens: token bytes indexed by id.
    """

    def __init__(self, vocabulary: ByteBpe) -> None:
        tokenizer = Tokenizer.from_str(vocabulary.definition)
        self.tokens = vocabulary.tokens
        self._token_lengths = np.diff(flatten_bytes(self.tokens)[1])
        self.encode = FragmentEncoder(
            lambda text: tokenizer.encode(text).ids, self._token_lengths
        )

    def offsets(
        self, texts: pa.Array, ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's [start, end) character offsets. Tokens that split a character all include it."""
        data, text_bounds = flatten_bytes(texts)
        char_counts = lengths_to_bounds(data & 0xC0 != 0x80)
        token_bounds = lengths_to_bounds(self._token_lengths[ids])
        text_starts = np.repeat(char_counts[text_bounds[:-1]], np.diff(bounds))
        starts = char_counts[token_bounds[:-1] + 1] - 1 - text_starts
        ends = char_counts[token_bounds[1:]] - text_starts
        return starts.astype(np.int32), ends.astype(np.int32)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Decode each row of ids by concatenating token bytes, which restores characters split across tokens."""
        unk_id = len(self.tokens) - 1
        data, token_bounds = flatten_bytes(
            self.tokens.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        )
        return binary_array(data, token_bounds[bounds])


def encode_documents(
    docs: DataFrame,
    vocabulary: ByteBpe,
    *,
    offsets: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize every row in a single scan without a shuffle, returning `doc_id` and `token_ids`.

    With `offsets`, `token_starts` and `token_ends` hold each token's zero-based code point offsets in the
    text. With `round_trip`, the same task also decodes the ids into the binary column `decoded`.

    Special tokens are neither added nor matched. Null or empty text yields no tokens. Null ids and duplicate
    rows are processed normally, other columns are ignored, and empty input returns no rows.
    """
    fields = {
        "token_ids": _INT_LIST_TYPE,
        **(
            {"token_starts": _INT_LIST_TYPE, "token_ends": _INT_LIST_TYPE}
            if offsets
            else {}
        ),
        **({"decoded": pa.binary()} if round_trip else {}),
    }

    def make_encoder() -> Callable[[pa.Array], pa.Array]:
        codec = BpeCodec(vocabulary)

        def encode(texts: pa.Array) -> pa.Array:
            ids, bounds = codec.encode(texts)
            token_arrays = [
                ids,
                *(codec.offsets(texts, ids, bounds) if offsets else ()),
            ]
            columns = [list_array(values, bounds) for values in token_arrays]
            if round_trip:
                columns.append(codec.decode(ids, bounds))
            return pa.StructArray.from_arrays(columns, list(fields))

        return encode

    encoded = make_batch_udf(make_encoder, pa.struct(fields))(whole_text())
    return docs.select(document_id(), encoded.alias("encoded")).select(
        "doc_id", "encoded.*"
    )


def decode_documents(tokens: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Decode rows of `doc_id` and `token_ids` into `doc_id`, `decoded` (the exact bytes) and `text`.

    If the ids start or end mid-character, as a truncated sequence may, `text` has U+FFFD for the partial
    character. Null and out-of-vocabulary ids also decode to U+FFFD, and a null list is treated as empty.
    """

    def make_decoder() -> Callable[[pa.Array], pa.Array]:
        codec = BpeCodec(vocabulary)

        def decode(id_lists: pa.Array) -> pa.Array:
            lengths = id_lists.value_lengths().fill_null(0).to_numpy()
            return codec.decode(
                id_lists.flatten().fill_null(-1).to_numpy(), lengths_to_bounds(lengths)
            )

        return decode

    decoded = tokens.select(
        document_id(),
        make_batch_udf(make_decoder, pa.binary())("token_ids").alias("decoded"),
    )
    return decoded.withColumn("text", make_valid_utf8(col("decoded").cast("string")))
