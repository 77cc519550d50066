"""Vectorised Golomb coding of sorted integer lists.

Each delta between consecutive values is divided by a power of two near the mean delta. The remainder is
encoded in binary and the quotient in unary. For uniform hashes, this is within 0.1 bits of their entropy.
"""

import numpy as np
import pyarrow as pa

from tierfold.llm.arrays import binary_rows, flat_bytes, lengths_to_offsets, row_sums

CODE_SCHEMA = "length int, shift tinyint, remainders binary, quotients binary"


def pack_bits(bits: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack ``bits`` into rows of the given bit ``lengths``, each zero-padded to a byte boundary."""
    data_mask = _data_bit_mask(lengths)
    padded = np.zeros(len(data_mask), np.uint8)
    padded[data_mask] = bits
    return binary_rows(np.packbits(padded), lengths_to_offsets((lengths + 7) // 8))


def unpack_bits(rows: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """Unpack the output of ``pack_bits`` into a flat bit array, dropping the padding."""
    return np.unpackbits(flat_bytes(rows)[0])[_data_bit_mask(lengths)]


def encode(values: np.ndarray, lengths: np.ndarray) -> dict[str, pa.Array]:
    """Encode non-empty rows of ascending, non-negative 64-bit ``values`` as ``CODE_SCHEMA`` columns."""
    row_starts = lengths_to_offsets(lengths)[:-1]
    deltas = np.diff(values, prepend=0)
    deltas[row_starts] = values[row_starts]
    shift = max(0, int(deltas.mean()).bit_length() - 1) if len(deltas) else 0
    remainders = np.unpackbits(
        deltas.astype("<i8").view(np.uint8).reshape(-1, 8),
        1,
        count=shift,
        bitorder="little",
    )
    unary_lengths = (deltas >> shift) + 1
    unary_bits = np.zeros(unary_lengths.sum(), np.uint8)
    unary_bits[np.cumsum(unary_lengths) - 1] = 1
    return {
        "length": pa.array(lengths, pa.int32()),
        "shift": pa.array(np.full(len(lengths), shift, np.int8)),
        "remainders": pack_bits(remainders.ravel(), lengths * shift),
        "quotients": pack_bits(unary_bits, row_sums(unary_lengths, lengths)),
    }


def decode(rows: pa.Table) -> np.ndarray:
    """Decode ``rows`` into one flat array of values. The rows may come from different ``encode`` calls."""
    lengths, shifts = (
        rows[name].to_numpy().astype(np.int64) for name in ("length", "shift")
    )
    row_starts = lengths_to_offsets(lengths)[:-1]
    value_shifts = np.repeat(shifts, lengths)

    unary_bytes, byte_offsets = flat_bytes(rows["quotients"])
    stop_positions = np.flatnonzero(np.unpackbits(unary_bytes).view(bool))
    quotients = np.diff(stop_positions, prepend=0) - 1
    quotients[row_starts] = stop_positions[row_starts] - 8 * byte_offsets[:-1]

    remainders = np.zeros((len(stop_positions), 8), np.uint8)
    for shift in set(shifts.tolist()) - {0}:
        bits = unpack_bits(
            rows["remainders"].filter(shifts == shift), lengths[shifts == shift] * shift
        )
        remainders[value_shifts == shift, : (shift + 7) // 8] = np.packbits(
            bits.reshape(-1, shift), 1, "little"
        )

    deltas = (quotients << value_shifts) | remainders.view("<i8").ravel()
    prefix_sums = np.cumsum(deltas)
    return prefix_sums - np.repeat(
        prefix_sums[row_starts] - deltas[row_starts], lengths
    )


def _data_bit_mask(lengths: np.ndarray) -> np.ndarray:
    """Return a mask over byte-aligned rows that is true for data bits and false for padding."""
    return np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack([lengths, -lengths % 8]).ravel(),
    )
