"""Byte-level BPE: encode texts to token ids, and decode ids to bytes.

A regex pre-tokenizes texts into pieces. Within each batch, merges run once per distinct piece
(:mod:`rigbooks.llm.merge_tree`), and the resulting ids are reused for every occurrence. There is
no shuffle, and only the vocabulary is broadcast.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType, StructType

from rigbooks.llm.batches import (
    TARGET_BATCH_BYTES,
    Batches,
    to_binary_array,
    chunk_ranges_by_size,
    flatten_binary_array,
    map_batches,
    map_texts,
    sizes_to_offsets,
)
from rigbooks.llm.merge_tree import NO_TOKEN, PairRanks, merge_pieces, pair_key

# Pre-tokenization pattern used by public byte-level vocabularies. Matches contractions, words,
# numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


class Vocabulary:
    """A BPE vocabulary. A token's rank is its id, and pairs that form lower ranks merge first."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte."
            )
        self.ranks, self.pattern = dict(ranks), pattern

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        with open(path, "rb") as file:
            entries = filter(None, map(bytes.split, file))
            return cls(
                {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
            )

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )

    @cached_property
    def _pair_ranks(self) -> PairRanks:
        ranks = self.ranks
        ranks_by_pair = {
            pair_key(ranks[token[:split]], ranks[token[split:]]): rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        return PairRanks(
            of_bytes=np.array([ranks[bytes([byte])] for byte in range(256)]),
            by_key=ranks_by_pair,
            keys=pd.Index(ranks_by_pair, np.int64),
            ranks=np.array([*ranks_by_pair.values(), NO_TOKEN]),
        )

    def _piece_ids(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct pieces. Pieces in the vocabulary skip merging."""
        token_ids = pc.index_in(pieces, self._tokens)
        is_token = token_ids.is_valid().to_numpy(zero_copy_only=False)
        direct_ids = pa.ListArray.from_arrays(
            np.arange(is_token.sum() + 1), token_ids.drop_null()
        )
        merged_ids = merge_pieces(pieces.filter(~is_token), self._pair_ranks)
        indices = (
            np.where(
                is_token, np.cumsum(is_token), len(direct_ids) + np.cumsum(~is_token)
            )
            - 1
        )
        return pa.concat_arrays([direct_ids, merged_ids]).take(indices)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode an array of UTF-8 texts into lists of token ids."""
        pretokenize = regex.compile(self.pattern).findall
        pieces = []
        piece_offsets = [0]
        for text in texts.to_pylist():
            pieces += pretokenize(text.decode(errors="replace"), concurrent=False)
            piece_offsets.append(len(pieces))
        dict_encoded = pa.array(pieces, pa.binary()).dictionary_encode()
        ids = self._piece_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(piece_offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids into bytes."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None)).fill_null(
            _REPLACEMENT_CHAR_BYTES
        )
        data, offsets = flatten_binary_array(tokens)
        return to_binary_array(data, offsets[sizes_to_offsets(_token_counts(ids))])


def _token_counts(ids: pa.ListArray) -> np.ndarray:
    return ids.value_lengths().fill_null(0).to_numpy()


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and token ``ids``. No special tokens are added.

    Null or empty text yields an empty list. Texts and pieces are never truncated, and invalid UTF-8
    is treated as U+FFFD. Among pairs of equal rank, the leftmost merges first. Each input row
    produces one output row, regardless of its id or any duplicates. Other columns are ignored.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return map_texts(
        docs,
        ["doc_id"],
        lambda texts: [broadcast_vocab.value.encode(texts)],
        "ids array<int>",
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and the ``decoded`` bytes.

    A null list decodes to empty bytes, and a null or unknown id decodes to U+FFFD. Each input row
    produces one output row. Other columns are ignored.
    """
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_ranges_by_size(
                _token_counts(batch["ids"]), TARGET_BATCH_BYTES
            ):
                doc_ids, ids = batch[start:end].columns
                yield pa.record_batch(
                    {"doc_id": doc_ids, "decoded": broadcast_vocab.value.decode(ids)}
                )

    input_df = encoded_df.select(
        "doc_id", col("ids").try_cast("array<int>").alias("ids")
    )
    schema = StructType([input_df.schema["doc_id"]]).add("decoded", BinaryType())
    return map_batches(input_df, decode_batches, schema)


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run :func:`encode` then :func:`decode` in a single pass, returning both results."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = broadcast_vocab.value.encode(texts)
        return [ids, broadcast_vocab.value.decode(ids)]

    return map_texts(docs, ["doc_id"], round_trip, "ids array<int>, decoded binary")
