"""SentencePiece encoding with seeded BPE dropout, and lossless decoding.

Text is first split into characters. Every adjacent pair that forms a vocabulary piece is a merge
candidate, and the best-ranked candidate is merged until none remain. With dropout, a hash of the
seed, document key, position and piece determines whether a candidate is skipped (Provilkov et al.,
"BPE-Dropout", 2020). A word's segmentation therefore varies by position and seed, but the ids are
deterministic across task retries and repartitioning.
"""

import heapq
import os
from collections.abc import Iterator, Sequence
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from shelfspark.errors import SettingError
from shelfspark.llm.arrays import (
    code_points,
    map_characters,
    map_texts,
    mix,
    counts_to_offsets,
    run_starts,
)
from shelfspark.llm.frames import with_struct_fields

if TYPE_CHECKING:
    import sentencepiece

_DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARK = "▁"
# A candidate entry packs its rank into the high bits and its position into the low bits, so the
# smallest entry is the next merge.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NO_CANDIDATE = np.iinfo(np.int64).max
# Segments up to this many characters use vectorized merging. Longer ones each use a heap.
_MAX_VECTORIZED_CHARS = 48
# Segments are merged in batches of about this many characters, regardless of text length.
_MERGE_BATCH_CHARS = 128 * 1024


def encode(
    docs: DataFrame,
    vocabulary: "Vocabulary",
    *,
    dropout: float = 0.1,
    seed: int = 0,
    keys: Sequence[str] = ("doc_id",),
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each ``text`` without truncation and add the result as an ``ids`` column.

    Null text gives null ids, and empty text gives an empty array. Rows with the same ``keys`` and
    text get the same ids, and null is a valid key. Out-of-vocabulary characters use byte fallback,
    as does a literal SentencePiece whitespace marker, which would not round-trip otherwise. Apart
    from that, a ``dropout`` of 0 gives the same ids as the SentencePiece library. Equally ranked
    merges are applied leftmost first. Text of any length is encoded in bounded steps. Existing
    columns with the output names are overwritten. Empty input returns no rows.

    Args:
        dropout: the probability of skipping a candidate merge.
        keys: the integer columns hashed with the seed to select the skipped merges. Include the
            epoch number if a document is sampled more than once.
        with_decoded: also add ``decoded``, the text that the ids decode to.
    """
    if not 0 <= dropout <= 1:
        raise SettingError("dropout must lie between 0 and 1")

    def encode_batch(
        texts: Sequence[bytes], null_mask: pa.Array, keys: pa.Array
    ) -> dict[str, pa.Array]:
        offsets, ids = vocabulary.encode(texts, keys.to_numpy(), dropout)
        id_lists = pa.ListArray.from_arrays(
            offsets, ids, mask=pa.array(null_mask.to_pylist())
        )
        return {
            "ids": id_lists,
            "decoded": vocabulary.decode(id_lists) if with_decoded else None,
        }

    schema = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    key = xxhash64(lit(seed), *(col(name).cast("long") for name in keys))
    text = col("text")
    return with_struct_fields(
        docs, map_texts(encode_batch, schema, text, text.isNull(), key)
    )


def decode(df: DataFrame, vocabulary: "Vocabulary") -> DataFrame:
    """Decode each row's ``ids`` and add the result as a ``text`` column.

    A null array gives null text. Control pieces, null elements and out-of-vocabulary ids are
    skipped. Invalid UTF-8 bytes become the replacement character.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(vocabulary.decode, batches)

    return df.withColumn("text", arrow_udf(decode_batches, "string")("ids"))


def load_vocabulary(path: str | None = None) -> "Vocabulary":
    """Load a SentencePiece BPE model that has byte fallback and does not normalize text.

    Args:
        path: the model file. Defaults to ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.
            Executors do not need the file.
    """
    # Imported lazily: only model loading needs the package, so other operators work without it.
    import sentencepiece

    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise SettingError(
            "give the path of a SentencePiece model, or set TOKENIZER_DIR"
        )
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    probe = "  Ａ ﬁ\t\n\U0010fffd "
    if model.decode(model.encode(probe)) != probe:
        raise SettingError(
            f"{path} changes text or has no byte pieces, so it is not lossless"
        )
    return Vocabulary(model)


class Vocabulary:
    """Lookup tables of a model's pieces, sent to every task. They do not grow with the data."""

    def __init__(self, model: "sentencepiece.SentencePieceProcessor") -> None:
        size = model.get_piece_size()
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in range(size)
            if not any(check(piece_id) for check in special_checks)
        }
        self.prefix = (
            " " if model.encode("a", out_type=str)[0].startswith(_SPACE_MARK) else ""
        )
        # Sentinels outside the id range: an out-of-vocabulary character and an empty slot.
        self.foreign, self.nothing = size, size + 1
        self.characters = {
            piece: piece_id for piece, piece_id in ids.items() if len(piece) == 1
        }
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        scores = np.array([model.get_score(piece_id) for piece_id in range(size)])
        self.ranks = np.unique(-scores, return_inverse=True)[1] << _POSITION_BITS
        self.salts = mix(np.arange(1, size + 1)).astype(np.uint32) | 1

        splits = [
            (piece[:idx], piece[idx:]) for piece in ids for idx in range(1, len(piece))
        ]
        self.merges = {
            self.pair(ids[left], ids[right]): ids[left + right]
            for left, right in splits
            if left in ids and right in ids
        }
        self._pairs = pd.Index(list(self.merges))
        self._merged = np.array([*self.merges.values(), -1])
        bigrams = {(left[-1], right[0]) for left, right in splits}
        self._adjacent = pd.Index(
            [self.pair(ids[left], ids[right]) for left, right in bigrams]
        )

        piece_bytes = {piece_id: piece.encode() for piece, piece_id in ids.items()}
        piece_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }
        self._surfaces = pa.array(
            [piece_bytes.get(piece_id, b"") for piece_id in range(size + 2)]
        )

    def pair(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
        """Encode two adjacent symbols as a single integer key."""
        return left * (self.nothing + 1) + right

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each symbol pair, or -1 if there is none."""
        return self._merged[self._pairs.get_indexer(self.pair(left, right))]

    def segment_starts(self, symbols: np.ndarray) -> np.ndarray:
        """Return segment start offsets, splitting at character bigrams that occur in no piece.

        No merge can cross such a boundary.
        """
        is_boundary = (
            self._adjacent.get_indexer(self.pair(symbols[:-1], symbols[1:])) < 0
        )
        return np.flatnonzero(np.append(True, is_boundary))

    def encode(
        self, texts: Sequence[bytes], keys: np.ndarray, dropout: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts`` and return per-text offsets and a flat array of token ids."""
        prefixed = (
            self.prefix + text.decode(errors="replace") if text else ""
            for text in texts
        )
        char_codes, lengths = code_points([f"{text}\0" for text in prefixed])
        offsets = counts_to_offsets(lengths)
        symbols = map_characters(
            char_codes, lambda c: self.characters.get(c, self.foreign), np.intp
        )
        symbols[offsets[1:] - 1] = self.nothing
        position_keys = np.repeat(keys - offsets[:-1], lengths) + np.arange(
            len(char_codes)
        )
        starts = self.segment_starts(symbols)
        batches = np.split(starts, run_starts(starts // _MERGE_BATCH_CHARS)[1:])
        for batch_starts, stop in zip(
            batches, [*(batch[0] for batch in batches[1:]), len(symbols)]
        ):
            span = slice(batch_starts[0], stop)
            candidates = _MergeCandidates(
                self, symbols[span], position_keys[span], dropout
            )
            symbols[span] = candidates.work_off(batch_starts - batch_starts[0])

        token_positions = np.flatnonzero(symbols != self.nothing)
        oov_positions = np.flatnonzero(symbols == self.foreign)
        oov_bytes = "".join(map(chr, char_codes[oov_positions].tolist())).encode()
        id_counts = np.ones(len(token_positions), np.intp)
        id_counts[np.searchsorted(token_positions, oov_positions)] += np.digitize(
            char_codes[oov_positions], (2**7, 2**11, 2**16)
        )
        token_positions = np.repeat(token_positions, id_counts)
        ids = symbols[token_positions].astype(np.int32)
        ids[ids == self.foreign] = self.byte_ids[np.frombuffer(oov_bytes, np.uint8)]
        return np.searchsorted(token_positions, offsets), ids

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        lookup_ids = np.where((ids >= 0) & (ids < self.foreign), ids, self.nothing)
        offsets = counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        pieces = pa.ListArray.from_arrays(
            offsets, self._surfaces.take(lookup_ids), mask=id_lists.is_null()
        )
        texts = [
            (
                None
                if text is None
                else text.decode(errors="replace").removeprefix(self.prefix)
            )
            for text in pc.binary_join(pieces, b"").to_pylist()
        ]
        return pa.array(texts, pa.string())


def position_salts(position_keys: np.ndarray) -> np.ndarray:
    """Hash each position key (document key plus character position) to an odd 32-bit salt.

    A candidate's dropout hash is the product of its position salt and its piece salt.
    """
    return mix(position_keys).astype(np.uint32) | 1


class _MergeCandidates:
    """A batch of symbols as a linked list, with the candidate merge starting at each position."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        symbols: np.ndarray,
        position_keys: np.ndarray,
        dropout: float,
    ) -> None:
        symbols = np.append(symbols, vocabulary.nothing)
        self._vocabulary = vocabulary
        self._symbols = symbols
        self._salts = position_salts(position_keys)
        self._skip_below = int(dropout * 2**32)
        positions = np.arange(len(symbols))
        self._before = positions - 1
        self._after = np.roll(positions, -1)
        self._entries = np.full(len(symbols), _NO_CANDIDATE)
        self._pieces = np.empty_like(symbols)

    def work_off(self, starts: np.ndarray) -> np.ndarray:
        """Merge within the segments at ``starts`` until no candidates remain; return the symbols."""
        lengths = np.diff(starts, append=len(self._symbols))
        self._propose(np.delete(np.arange(len(self._symbols)), starts - 1))
        is_long = lengths > _MAX_VECTORIZED_CHARS
        for start, length in zip(starts[is_long], lengths[is_long]):
            self._merge_by_heap(self._entries[start : start + length])
        self._merge_in_lockstep(starts[lengths > 1])
        return self._symbols[:-1]

    def _propose(self, left_pos: np.ndarray) -> None:
        vocabulary = self._vocabulary
        pieces = vocabulary.merged(
            self._symbols[left_pos], self._symbols[self._after[left_pos]]
        )
        can_merge = (pieces >= 0) & (
            self._salts[left_pos] * vocabulary.salts[pieces] >= self._skip_below
        )
        self._entries[left_pos] = np.where(
            can_merge, vocabulary.ranks[pieces] | left_pos, _NO_CANDIDATE
        )
        self._pieces[left_pos] = pieces

    def _merge(self, left_pos: np.ndarray | int) -> None:
        right_pos = self._after[left_pos]
        next_pos = self._after[right_pos]
        self._symbols[left_pos], self._symbols[right_pos] = (
            self._pieces[left_pos],
            self._vocabulary.nothing,
        )
        self._after[left_pos], self._before[next_pos] = next_pos, left_pos
        self._entries[right_pos] = _NO_CANDIDATE

    def _merge_in_lockstep(self, starts: np.ndarray) -> None:
        """Repeatedly apply the best remaining merge in each segment, vectorized across segments."""
        while len(starts):
            best = np.minimum.reduceat(self._entries, starts)
            active = np.flatnonzero(best != _NO_CANDIDATE)
            starts = starts[active]
            left_pos = best[active] & _POSITION_MASK
            self._merge(left_pos)
            self._propose(left_pos)
            self._propose(self._before[left_pos[left_pos != starts]])

    def _merge_by_heap(self, entries: np.ndarray) -> None:
        """Apply the same merges as the vectorized path to one segment, in O(n log n) time."""
        vocabulary = self._vocabulary
        symbols = self._symbols
        heap = sorted(entries[entries != _NO_CANDIDATE].tolist())
        while heap:
            entry = heapq.heappop(heap)
            merge_pos = entry & _POSITION_MASK
            if self._entries[merge_pos] != entry:
                continue
            self._merge(merge_pos)
            for left_pos in (merge_pos, self._before.item(merge_pos)):
                pair = vocabulary.pair(
                    symbols.item(left_pos), symbols.item(self._after[left_pos])
                )
                piece, self._entries[left_pos] = (
                    vocabulary.merges.get(pair),
                    _NO_CANDIDATE,
                )
                if piece is None:
                    continue
                dropout_hash = (
                    self._salts.item(left_pos) * vocabulary.salts.item(piece) % 2**32
                )
                if dropout_hash >= self._skip_below:
                    self._pieces[left_pos] = piece
                    self._entries[left_pos] = entry = (
                        vocabulary.ranks.item(piece) | left_pos
                    )
                    heapq.heappush(heap, entry)
