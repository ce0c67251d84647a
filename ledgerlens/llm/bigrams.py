"""Encode a corpus as word ids and partition its bigrams across a 2D grid of blocks.

Documents are read in chunks. Word ids are assigned per vocabulary shard, so the full vocabulary is
never collected. A bigram's first word determines its grid row and its second word the column, which
limits skew by distributing even the most frequent word across a whole row. Each chunk sends each of
its distinct bigrams only once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerlens.llm import parcels
from ledgerlens.llm.arrays import merge_counts, sizes_to_offsets, row_sums
from ledgerlens.llm.parcels import (
    Inbox,
    Message,
    run_superstep,
    concat_message_arrays,
    filter_by_kind,
    iter_address_slices,
)
from ledgerlens.llm.tables import store, stores_result
from ledgerlens.llm.words import Words, hash_strings


@dataclass(frozen=True)
class Grid:
    """A ``side`` by ``side`` grid of bigram blocks, with the same number of vocabulary shards.

    Word id ``n`` is at index ``n // size`` of shard ``n % size`` and maps to grid row and column
    ``n % side``. Index 0 of each shard is reserved for out-of-vocabulary words.
    """

    side: int

    @classmethod
    def for_corpus(cls, docs: DataFrame, bytes_per_block: int) -> "Grid":
        """Size the grid so that an average block covers about ``bytes_per_block`` bytes of text."""
        total_bytes = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
        return cls(max(2, math.ceil(math.sqrt(total_bytes / bytes_per_block))))

    @property
    def size(self) -> int:
        """The number of blocks, which equals the number of shards."""
        return self.side**2

    @stores_result
    def spread(self, docs: DataFrame) -> DataFrame:
        """Convert rows of ``doc_id``, ``text`` and ``trains`` into three kinds of messages.

        - "bigrams", from a chunk to a block: distinct bigrams and their training counts;
        - "documents", one per chunk: ids, word statistics, and each token's index into the bigrams;
        - "vocabulary", one per shard: total training tokens and distinct training words.
        """
        chunks_df = store(
            docs.mapInArrow(self._read_chunks, from_arrow_schema(parcels.SCHEMA))
        )
        word_ids_df = store(
            run_superstep(self._number_words, filter_by_kind(chunks_df, "words"))
        )
        bigrams_df = run_superstep(
            self._pair_up,
            filter_by_kind(chunks_df, "tokens"),
            filter_by_kind(word_ids_df, "numbers"),
        )
        return bigrams_df.unionByName(filter_by_kind(word_ids_df, "vocabulary"))

    def _read_chunks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch_idx, batch in enumerate(batches):
            chunk = TaskContext.get().partitionId() << 32 | batch_idx
            yield parcels.serialize_messages(self._read_chunk(chunk, batch))

    def _read_chunk(self, chunk: int, docs: pa.RecordBatch) -> Iterator[Message]:
        words = Words(pc.ascii_lower(docs["text"]))
        # The empty string is the end-of-document token.
        keys = np.append(hash_strings(words.distinct), hash_strings(pa.array([""])))
        codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
        is_train = docs["trains"].to_numpy(zero_copy_only=False)
        lengths = words.counts + 1
        counts = np.bincount(codes[np.repeat(is_train, lengths)], minlength=len(keys))
        shards = (keys % np.uint64(self.size)).astype(np.int64)
        order = np.argsort(shards, kind="stable")
        for shard, part in iter_address_slices(shards[order]):
            yield Message(
                "words", shard, chunk, [keys[order[part]], counts[order[part]]]
            )
        ids = docs["doc_id"].fill_null(0).to_numpy()
        is_null_id = docs["doc_id"].is_null().to_numpy(zero_copy_only=False)
        yield Message(
            "tokens", chunk, chunk, [ids, is_null_id, is_train, lengths, codes, shards]
        )

    def _number_words(self, shard: int, inbox: Inbox) -> Iterator[Message]:
        keys, counts = merge_counts(message.arrays for message in inbox["words"])
        # Assign small ids to frequent words for better compression.
        local_ids = np.empty(len(keys), np.int64)
        local_ids[np.argsort(-counts, kind="stable")] = np.arange(1, len(keys) + 1)
        local_ids[counts == 0] = 0
        for message in inbox["words"]:
            key_idx = keys.searchsorted(message.arrays[0])
            yield Message(
                "numbers", message.sender, shard, [local_ids[key_idx], counts[key_idx]]
            )
        yield Message(
            "vocabulary", 0, shard, totals=[counts.sum(), np.count_nonzero(counts)]
        )

    def _pair_up(self, chunk: int, inbox: Inbox) -> Iterator[Message]:
        ids, is_null_id, is_train, lengths, codes, shards = inbox["tokens"][0].arrays
        local_ids, counts = np.empty((2, len(shards)), np.int64)
        order = np.argsort(shards, kind="stable")
        local_ids[order], counts[order] = concat_message_arrays(inbox["numbers"])
        offsets = sizes_to_offsets(lengths)
        num_known = row_sums((counts > 0)[codes], offsets)
        log_counts = row_sums(np.log10(counts + 1)[codes], offsets)

        # np.roll makes an end token the context of each document's first word.
        word_ids, word_idx = np.unique(
            local_ids * self.size + shards, return_inverse=True
        )
        tokens = word_idx[codes]
        pairs, pair_idx = np.unique(
            np.roll(tokens, 1) << 32 | tokens, return_inverse=True
        )
        train_counts = np.bincount(
            pair_idx[np.repeat(is_train, lengths)], minlength=len(pairs)
        )
        block_pos, grid_coord = np.divmod(word_ids, self.side)
        first, second = pairs >> 32, pairs & 0xFFFFFFFF
        blocks = grid_coord[first] * self.side + grid_coord[second]
        order = np.argsort(blocks.astype(np.min_scalar_type(self.size)), kind="stable")
        for block, part in iter_address_slices(blocks[order]):
            idx = order[part]
            deltas = np.diff(block_pos[first[idx]], prepend=0)
            yield Message(
                "bigrams",
                block,
                chunk,
                [deltas, block_pos[second[idx]], train_counts[idx]],
            )

        output_pos = np.empty(len(order), np.int64)
        output_pos[order] = np.arange(len(order))
        payload = [
            ids,
            is_null_id,
            is_train,
            lengths,
            num_known,
            log_counts,
            output_pos[pair_idx],
        ]
        yield Message("documents", chunk, chunk, payload)


def encode_bigram_keys(message: Message) -> np.ndarray:
    """Pack a message's bigrams into keys, using 32 bits for each word's index within the block."""
    return np.cumsum(message.arrays[0]) << 32 | message.arrays[1]


def count_bigrams(messages: list[Message]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys of a block's distinct bigrams, and their training counts."""
    return merge_counts(
        (encode_bigram_keys(message), message.arrays[2]) for message in messages
    )
