"""Distributed duplicate detection that shuffles only a few bytes per hash.

Implements the distributed single-shot Bloom filter of Sanders, Schlag and Mueller (2013):

1. Each *sender*, a bounded chunk of a partition, truncates its hashes to fingerprints, sorts them and
   sends each fingerprint range to its *owner* as a Golomb-coded message.
2. Each owner merges its messages and replies with a bitmap marking the duplicate fingerprints.
3. Each sender maps the bitmaps back to its items.

There are no false negatives, but fingerprint collisions can cause false positives. To limit skew, a
sender sends each fingerprint at most twice, so a hot key adds only two entries per sender to its owner.

With very many owners, each message would hold a single fingerprint and would not compress. Senders then
address wider ranges, and *relays* merge the messages for one range and act as the senders of the next hop.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tierfold.frames import with_columns
from tierfold.llm import golomb
from tierfold.llm.arrays import (
    binary_rows,
    flat_bytes,
    compress_arrays,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_lengths,
    run_starts,
    decompress_arrays,
)
from tierfold.llm.tasks import map_chunks
from tierfold.workspace import materialise

# Expected maximum number of fingerprints per owner, and bytes of input text per sender.
ITEMS_PER_OWNER = 2**20
BYTES_PER_SENDER = 2**22

MAX_BITS = 62

_LIST_SCHEMA = f"owner long, slot long, {golomb.CODE_SCHEMA}, notes binary"
_SENDER_SCHEMA = f"messages array<struct<{_LIST_SCHEMA}>>, state binary"
_REPLY_SCHEMA = f"sender long, asked int, bitmap binary, {_LIST_SCHEMA}"
_HEADER_COLUMNS = ["sender", "owner", "slot", "length"]


class SenderItems(NamedTuple):
    """A sender's input: 64-bit hashes, a sender-local label for each, and passthrough arrays in ``kept``.

    ``notes`` are values to aggregate per fingerprint. They are sent only if the exchange sets ``combine``.
    """

    hashes: np.ndarray
    labels: np.ndarray
    notes: np.ndarray | None = None
    kept: Sequence[np.ndarray] = ()


class DuplicateItems(NamedTuple):
    """A sender's result: the labels of its duplicate items, sorted by fingerprint, and its passthrough arrays.

    If the exchange sets ``combine``, it also holds the items' fingerprints and globally aggregated notes.
    """

    labels: np.ndarray
    kept: Sequence[np.ndarray]
    fingerprints: np.ndarray | None = None
    notes: np.ndarray | None = None


@dataclass(frozen=True)
class Exchange:
    """An exchange of ``bits``-bit fingerprints, partitioned among owners by their leading ``owner_bits`` bits.

    If ``combine`` is set, e.g. to ``np.add``, owners also aggregate notes by fingerprint. Each hop
    resolves another ``hop_bits`` bits of the owner id, and ``hop`` is the current hop number.
    """

    bits: int
    owner_bits: int
    combine: np.ufunc | None = None
    note_type: type = np.uint32
    hop_bits: int = 13
    hop: int = 1

    @classmethod
    def sized(
        cls,
        num_items: int,
        spare_bits: int,
        combine: np.ufunc | None = None,
        note_type: type = np.uint32,
    ) -> Self:
        """Size an exchange for ``num_items`` hashes and a false positive rate of about one in ``2 ** spare_bits``."""
        bits = min(MAX_BITS, num_items.bit_length() + spare_bits)
        return cls(
            bits, (num_items // ITEMS_PER_OWNER).bit_length(), combine, note_type
        )

    def run(
        self,
        texts: DataFrame,
        build_items: Callable[[pa.RecordBatch], SenderItems],
        handle_duplicates: Callable[[DuplicateItems], pa.Table],
        schema: str,
        sender_bytes: int = BYTES_PER_SENDER,
    ) -> DataFrame:
        """Build ``SenderItems`` for each chunk of ``texts`` and map its ``DuplicateItems`` to rows of ``schema``.

        Senders are materialised before the shuffle, so their ids and slots survive executor loss.
        """
        encoded_senders = map_chunks(
            texts,
            lambda chunk: self._post(build_items(chunk)),
            _SENDER_SCHEMA,
            sender_bytes,
        )
        return self._deliver(encoded_senders, handle_duplicates, schema)

    def _deliver(
        self,
        encoded_senders: DataFrame,
        handle_duplicates: Callable[[DuplicateItems], pa.Table],
        schema: str,
    ) -> DataFrame:
        def build_replies(messages: pa.Table) -> pa.Table:
            return self._answer(messages)

        def read_replies(sender: pa.Table, replies: pa.Table) -> pa.Table:
            return handle_duplicates(
                self._repeats(sender["state"][0].as_py(), replies.sort_by("slot"))
            )

        senders = materialise(
            with_columns(encoded_senders, sender="monotonically_increasing_id()")
        )
        messages = senders.selectExpr("sender", "inline(messages)")
        if self._unresolved_bits:
            replies = self._relay(messages)
        else:
            replies = messages.groupBy("owner").applyInArrow(
                build_replies, _REPLY_SCHEMA
            )
        states = senders.selectExpr("sender AS addressee", "state").groupBy("addressee")
        return states.cogroup(replies.groupBy("sender")).applyInArrow(
            read_replies, schema
        )

    def _relay(self, messages: DataFrame) -> DataFrame:
        """Route ``messages`` through relays and return the replies. Each range has as many relays as owners."""
        next_hop = replace(self, hop=self.hop + 1)

        def forward_messages(batch: pa.Table) -> pa.Table:
            hashes = self._fingerprints(batch).astype(np.uint64) << (64 - self.bits)
            notes = self._notes(batch) if self.combine else None
            headers = [batch[name].to_numpy() for name in _HEADER_COLUMNS]
            return pa.table(
                next_hop._post(
                    SenderItems(
                        hashes, np.arange(len(hashes), dtype=np.uint32), notes, headers
                    )
                )
            )

        def build_relay_replies(duplicates: DuplicateItems) -> pa.Table:
            headers = pa.table(list(duplicates.kept), names=_HEADER_COLUMNS)
            order = np.argsort(duplicates.labels)
            is_duplicate = np.zeros(headers["length"].to_numpy().sum(), bool)
            is_duplicate[duplicates.labels] = True
            if not self.combine:
                return self._replies(headers, is_duplicate)
            return self._replies(
                headers,
                is_duplicate,
                duplicates.fingerprints[order] % self._range,
                duplicates.notes[order],
            )

        relays = with_columns(
            messages, relay=f"pmod(xxhash64(sender), {2**self._unresolved_bits})"
        ).groupBy("owner", "relay")
        return next_hop._deliver(
            relays.applyInArrow(forward_messages, _SENDER_SCHEMA),
            build_relay_replies,
            _REPLY_SCHEMA,
        )

    def _post(self, items: SenderItems) -> pa.RecordBatch:
        """Encode a sender as one row holding its messages and the state needed to decode the replies."""
        fingerprints = (items.hashes >> (64 - self.bits)).astype(np.int64)
        order = np.argsort(fingerprints)
        fingerprints = fingerprints[order]
        is_sent = np.ones(len(order), bool)
        is_sent[2:] = fingerprints[2:] != fingerprints[:-2]
        notes = (
            self.combine.reduceat(items.notes[order], np.flatnonzero(is_sent))
            if self.combine
            else None
        )

        owners, values = np.divmod(fingerprints[is_sent], self._range)
        starts = run_starts(owners)
        encoded_lists = self._lists(values, run_lengths(starts), notes)
        messages = pa.record_batch(
            {"owner": owners[starts], "slot": np.flatnonzero(starts), **encoded_lists}
        )
        return pa.record_batch(
            {
                "messages": pa.ListArray.from_arrays(
                    [0, len(messages)], messages.to_struct_array()
                ),
                "state": [compress_arrays(is_sent, items.labels[order], *items.kept)],
            }
        )

    def _answer(self, messages: pa.Table) -> pa.Table:
        """Find the duplicate fingerprints in one owner's messages and build its replies."""
        values = golomb.decode(messages)
        lengths = messages["length"].to_numpy()
        order = np.argsort(values, kind="stable")
        starts = run_starts(values[order])
        group_ids = np.empty(len(values), np.int64)
        group_ids[order] = np.cumsum(starts) - 1
        is_duplicate = (run_lengths(starts) > 1)[group_ids]
        if not self.combine:
            return self._replies(messages, is_duplicate)
        notes = self.combine.reduceat(
            self._notes(messages)[order], np.flatnonzero(starts)
        )
        return self._replies(
            messages, is_duplicate, values[is_duplicate], notes[group_ids[is_duplicate]]
        )

    def _replies(
        self,
        headers: pa.Table,
        is_duplicate: np.ndarray,
        values: np.ndarray | None = None,
        notes: np.ndarray | None = None,
    ) -> pa.Table:
        """Build a bitmap for each message with duplicates, plus their ``values`` and ``notes`` if ``combine`` is set."""
        lengths = headers["length"].to_numpy()
        duplicate_counts = row_sums(is_duplicate, lengths)
        reply_headers = headers.select(_HEADER_COLUMNS).filter(duplicate_counts > 0)
        if self.combine:
            payload = self._lists(values, duplicate_counts[duplicate_counts > 0], notes)
        else:
            empty_columns = self._lists(
                duplicate_counts[:0], duplicate_counts[:0], None
            )
            payload = {
                name: pa.nulls(len(reply_headers), column.type)
                for name, column in empty_columns.items()
            }
        return pa.table(
            {
                "sender": reply_headers["sender"],
                "asked": reply_headers["length"],
                "bitmap": golomb.pack_bits(is_duplicate, lengths).filter(
                    duplicate_counts > 0
                ),
                "owner": reply_headers["owner"],
                "slot": reply_headers["slot"],
                **payload,
            }
        )

    def _repeats(self, state: bytes, replies: pa.Table) -> DuplicateItems:
        is_sent, labels, *passthrough = decompress_arrays(state)
        bitmap_lengths = replies["asked"].to_numpy()
        is_duplicate = np.zeros(np.count_nonzero(is_sent), bool)
        is_duplicate[concat_ranges(replies["slot"].to_numpy(), bitmap_lengths)] = (
            golomb.unpack_bits(replies["bitmap"], bitmap_lengths)
        )
        item_counts = run_lengths(is_sent)
        duplicate_labels = labels[np.repeat(is_duplicate, item_counts)]
        if not self.combine:
            return DuplicateItems(duplicate_labels, passthrough)
        payload = self._fingerprints(replies), self._notes(replies)
        return DuplicateItems(
            duplicate_labels,
            passthrough,
            *(np.repeat(values, item_counts[is_duplicate]) for values in payload),
        )

    def _lists(
        self, values: np.ndarray, lengths: np.ndarray, notes: np.ndarray | None
    ) -> dict[str, pa.Array]:
        if notes is None:
            return golomb.encode(values, lengths) | {
                "notes": pa.nulls(len(lengths), pa.binary())
            }
        packed_notes = binary_rows(
            notes.astype(self.note_type), lengths_to_offsets(lengths)
        )
        return golomb.encode(values, lengths) | {"notes": packed_notes}

    def _fingerprints(self, encoded_lists: pa.Table) -> np.ndarray:
        return np.repeat(
            encoded_lists["owner"].to_numpy(), encoded_lists["length"].to_numpy()
        ) * self._range + golomb.decode(encoded_lists)

    def _notes(self, encoded_lists: pa.Table) -> np.ndarray:
        return flat_bytes(encoded_lists["notes"])[0].view(self.note_type)

    @property
    def _unresolved_bits(self) -> int:
        return max(0, self.owner_bits - self.hop * self.hop_bits)

    @property
    def _range(self) -> int:
        """The size of the fingerprint range routed to each destination in this hop."""
        return 1 << (self.bits - self.owner_bits + self._unresolved_bits)


def total_text_bytes(texts: DataFrame) -> int:
    """Return the total text size in bytes, used to estimate the number of items in an exchange."""
    return texts.selectExpr("sum(octet_length(text))").first()[0] or 0
