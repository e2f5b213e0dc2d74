"""Byte-level BPE encoding and decoding, run as SQL in a per-task embedded DuckDB database."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from itertools import batched, pairwise

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.batches import apply_text_kernel, matrix_to_lists
from tallyhouse.llm.vocabulary import Vocabulary

# Ids are packed as little-endian unsigned 32-bit integers.
PACKED_ID = np.dtype("<u4")

_SLICE_BYTES = 2 << 20
_MAX_CACHE_BYTES = 16 << 20
_PIECES_PER_QUERY = 20_000
_IDS_PER_QUERY = 250_000
_SEGMENT_BYTES = 48
_OVERLAP_IDS = 4

# Each row holds one token of a piece, its byte range and the next token. Each iteration joins these
# pairs to the merge table and merges the leftmost lowest-rank pair in every piece: the left row is
# dropped, the right row becomes the merged token, and the preceding row's `follower` is updated.
MERGE_PAIRS_SQL = """
WITH RECURSIVE state(piece, start, stop, token, follower, is_final) AS (
    SELECT piece, start, start + 1, token, follower, false FROM piece_bytes
    UNION ALL
    SELECT
        piece,
        CASE WHEN state.start = best.stop THEN best.start ELSE state.start END,
        state.stop,
        CASE WHEN state.start = best.stop THEN best.rank ELSE token END,
        CASE WHEN state.stop = best.start THEN best.rank ELSE follower END,
        best.rank IS NULL
    FROM state LEFT JOIN (
        SELECT
            piece,
            min(rank) AS rank,
            arg_min(start, (rank::BIGINT << 32) + start) AS start,
            arg_min(stop, (rank::BIGINT << 32) + start) AS stop
        FROM state JOIN merges USING (token, follower)
        WHERE NOT is_final
        GROUP BY piece
    ) AS best USING (piece)
    WHERE NOT is_final AND state.start IS DISTINCT FROM best.start
)
SELECT piece, token FROM state WHERE is_final ORDER BY piece, start
"""

# Tokens may not be valid UTF-8 and DuckDB only concatenates text, so concatenate them as hex.
CONCATENATE_TOKENS_SQL = """
SELECT
    sequence,
    unhex(array_to_string(list(spelling ORDER BY position), '')),
    count(spelling) = count(*)
FROM sequence_ids LEFT JOIN spellings USING (token)
GROUP BY sequence
"""


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Tokenize each text, adding or replacing the ``token_ids`` and ``n_tokens`` columns.

    The ids match tiktoken's output without special tokens. Null or empty text yields no tokens.
    Rows are processed independently, so there is no shuffle and duplicates are preserved.
    """

    def encode(slices: Iterator[pa.Array]) -> Iterator[Sequence]:
        with closing(Codec(vocabulary)) as codec:
            for texts in slices:
                ids = codec.encode(texts)
                yield ids, ids.value_lengths()

    return apply_text_kernel(
        docs, text_col, encode, "token_ids array<int>, n_tokens long", _SLICE_BYTES
    )


def decode_tokens(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids to bytes, adding or replacing the ``decoded`` column.

    The result is null if the id array is null or contains a null or out-of-vocabulary id.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(Codec(vocabulary)) as codec:
            for sequences in batches:
                yield pa.array(codec.decode(sequences), pa.binary())

    return df.withColumn("decoded", arrow_udf(decode, "binary")(ids_col))


def verify_round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Encode as in ``encode_texts`` and decode in one pass, to check that a shard is lossless.

    Adds ``packed_ids`` (four bytes per id, as stored in training shards) and ``decoded``.
    """

    def encode_and_decode(slices: Iterator[pa.Array]) -> Iterator[Sequence]:
        with closing(Codec(vocabulary)) as codec:
            for texts in slices:
                ids = codec.encode(texts)
                yield _pack_ids(ids), codec.decode(ids)

    schema = "packed_ids binary, decoded binary"
    return apply_text_kernel(docs, text_col, encode_and_decode, schema, _SLICE_BYTES)


class Codec:
    """Per-task BPE codec with an in-memory database and a bounded cache of encoded pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self._ranks = vocabulary.ranks
        self._spellings = {rank: token for token, rank in self._ranks.items()}
        self._byte_ids = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._split = vocabulary.split

        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        ids = np.fromiter(self._ranks.values(), np.int32)
        vocab_table = pa.table(
            {"token": ids, "spelling": [token.hex() for token in self._ranks]}
        )
        self._database.from_arrow(vocab_table).create("spellings")
        self._database.from_arrow(_build_merge_table(self._ranks)).create("merges")

        # A piece that is already in the vocabulary maps directly to its token, bypassing merges.
        self._tokens = _build_piece_batch(
            list(self._ranks), matrix_to_lists(ids[:, None])
        )
        self._known = self._tokens

    def close(self) -> None:
        self._database.close()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids for each text, querying the database only for uncached pieces."""
        pretokenized = pa.array(
            list(map(self._split, texts.to_pylist())), pa.list_(pa.binary())
        )
        pieces = pretokenized.values.dictionary_encode()
        piece_indices = pc.index_in(self._known["piece"], pieces.dictionary)
        cache_indices = np.full(len(pieces.dictionary), -1)
        cache_indices[piece_indices.drop_null().to_numpy()] = np.flatnonzero(
            piece_indices.is_valid()
        )

        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        new_entries = self._encode_pieces(
            pieces.dictionary.take(cache_misses).to_pylist()
        )
        cache = pa.concat_batches([self._known, new_entries])
        self._known = cache if cache.nbytes < _MAX_CACHE_BYTES else self._tokens

        ids = cache["ids"].take(cache_indices).take(pieces.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(pretokenized.offsets), ids.values
        )

    def decode(self, sequences: pa.Array) -> list[bytes | None]:
        """Decode each id sequence to bytes, or None if it is null or has a null or unknown id."""
        ids = sequences.flatten()
        end_offsets = np.cumsum(pc.fill_null(sequences.value_lengths(), 0).to_numpy())
        decoded_chunks: list[list[bytes]] = [[] for _ in end_offsets]
        is_valid = sequences.is_valid().to_pylist()
        for start in range(0, len(ids), _IDS_PER_QUERY):
            batch = ids[start : start + _IDS_PER_QUERY]
            counts = np.diff(np.clip(end_offsets - start, 0, len(batch)), prepend=0)
            columns = {
                "sequence": np.repeat(
                    np.arange(len(end_offsets), dtype=np.int32), counts
                ),
                "position": np.arange(len(batch), dtype=np.int32),
                "token": batch,
            }
            self._database.register("sequence_ids", pa.table(columns))
            for sequence, chunk, all_known in self._database.execute(
                CONCATENATE_TOKENS_SQL
            ).fetchall():
                decoded_chunks[sequence].append(chunk)
                is_valid[sequence] &= all_known
        return [
            b"".join(chunks) if valid else None
            for chunks, valid in zip(decoded_chunks, is_valid)
        ]

    def _encode_pieces(self, pieces: Sequence[bytes]) -> pa.RecordBatch:
        packed = self._contract(
            piece for piece in pieces if len(piece) <= _SEGMENT_BYTES
        )
        long_pieces = [piece for piece in pieces if len(piece) > _SEGMENT_BYTES]
        packed.update(zip(long_pieces, self._contract_long(long_pieces)))
        return _build_piece_batch(
            pieces, _unpack_ids([packed[piece] for piece in pieces])
        )

    def _contract(self, pieces: Iterable[bytes]) -> dict[bytes, bytes]:
        """Apply BPE merges until no mergeable pair remains, and return packed ids by piece."""
        packed = {}
        for batch in batched(set(pieces), _PIECES_PER_QUERY):
            lengths = np.fromiter(map(len, batch), np.int32)
            end_offsets = np.cumsum(lengths, dtype=np.int32)
            tokens = self._byte_ids[np.frombuffer(b"".join(batch), np.uint8)]
            next_tokens = np.roll(tokens, -1)
            next_tokens[end_offsets - 1] = -1
            columns = {
                "piece": np.repeat(np.arange(len(batch), dtype=np.int32), lengths),
                "start": np.arange(end_offsets[-1], dtype=np.int32)
                - np.repeat(end_offsets - lengths, lengths),
                "token": tokens,
                "follower": next_tokens,
            }
            self._database.register("piece_bytes", pa.table(columns))
            merged = self._database.execute(MERGE_PAIRS_SQL).fetchnumpy()
            ids = merged["token"].astype(PACKED_ID).tobytes()
            offsets = (
                np.searchsorted(merged["piece"], np.arange(len(batch) + 1))
                * PACKED_ID.itemsize
            )
            packed.update(
                zip(
                    batch,
                    (ids[start:stop] for start, stop in pairwise(offsets.tolist())),
                )
            )
        return packed

    def _contract_long(self, pieces: Iterable[bytes]) -> list[bytes]:
        """Encode long pieces, on which ``_contract`` (one merge per step) would be quadratic.

        Each piece is encoded segment by segment, in windows that overlap the last few output tokens.
        If the first overlapping token is unchanged, no earlier token could have changed either, so
        the result is exact. Otherwise, retry with twice the overlap. The likely windows are
        precomputed in bulk.
        """
        segmented = [
            list(map(bytes, batched(piece, _SEGMENT_BYTES))) for piece in pieces
        ]
        default_overlap = _OVERLAP_IDS * PACKED_ID.itemsize
        window_cache = self._contract(
            segment for segments in segmented for segment in segments
        )
        window_cache |= self._contract(
            self._spell(window_cache[prev_segment][-default_overlap:]) + segment
            for segments in segmented
            for prev_segment, segment in pairwise(segments)
        )

        def append_segment(packed: bytearray, segment: bytes, overlap: int) -> None:
            tail = packed[-overlap:]
            window = self._spell(tail) + segment
            if window not in window_cache:
                window_cache.update(self._contract([window]))
            if overlap >= len(packed) or window_cache[window].startswith(
                tail[: PACKED_ID.itemsize]
            ):
                packed[-overlap:] = window_cache[window]
            else:
                append_segment(packed, segment, 2 * overlap)

        results = [bytearray() for _ in segmented]
        for packed, segments in zip(results, segmented):
            for segment in segments:
                append_segment(packed, segment, default_overlap)
        return list(map(bytes, results))

    def _spell(self, packed: bytes) -> bytes:
        return b"".join(
            self._spellings[id_] for id_ in np.frombuffer(packed, PACKED_ID).tolist()
        )


def _build_merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Return every token pair that concatenates to another token, with the merged token's rank."""
    merges = [
        (ranks[token[:split_at]], ranks[token[split_at:]], rank)
        for token, rank in ranks.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    columns = np.array(merges, np.int32).reshape(-1, 3).T
    return pa.table(dict(zip(("token", "follower", "rank"), columns)))


def _build_piece_batch(pieces: Sequence[bytes], ids: pa.Array) -> pa.RecordBatch:
    return pa.record_batch({"piece": pa.array(pieces, pa.binary()), "ids": ids})


def _pack_ids(ids: pa.Array) -> list[bytes]:
    flat_ids = ids.values.to_numpy().astype(PACKED_ID)
    return [
        flat_ids[start:stop].tobytes()
        for start, stop in pairwise(ids.offsets.to_pylist())
    ]


def _unpack_ids(packed: Sequence[bytes]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, packed)]) // PACKED_ID.itemsize
    ids = np.frombuffer(b"".join(packed), PACKED_ID).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, ids)
