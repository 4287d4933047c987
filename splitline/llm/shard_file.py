"""File format for token ids, bit-packed to the width the vocabulary needs. Reading requires NumPy but not Spark.

All numbers are little-endian. The file layout is:

    blocks          ``BLOCK_IDS`` ids each (the last may have fewer), least significant bit first
    block offsets   int64: the start of each block, followed by the end of the last
    documents       int64 doc_id and uint8 has_id for each document
    starts          int64: the token offset of each document, followed by the total token count
    trailer         ``_TRAILER_FORMAT``
"""

import struct

import numpy as np
import pyarrow as pa

from splitline.llm.batches import lengths_to_offsets

BLOCK_IDS = 4096
_MAGIC = b"SPLTIDS1"
# Bits per id, ids per block, block count, document count, magic bytes.
_TRAILER_FORMAT = "<IIqq8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?")])
# 64 ids fill a whole number of 64-bit words at any bit width.
_IDS_PER_ROW = 64


def required_bit_width(max_token_id: int) -> int:
    return max(max_token_id.bit_length(), 1)


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack the ids, zero-padding to a multiple of 64 ids."""
    if len(ids) and not 0 <= ids.min() <= ids.max() < 1 << bits:
        raise ValueError(f"an id does not fit in {bits} bits")
    columns = np.ascontiguousarray(
        np.pad(ids, (0, -len(ids) % _IDS_PER_ROW)).reshape(-1, _IDS_PER_ROW).T,
        np.uint64,
    )
    words = np.zeros((bits, columns.shape[1]), "<u8")
    for index, column in enumerate(columns):
        word, shift = divmod(index * bits, 64)
        words[word] |= column << shift
        if shift + bits > 64:
            words[word + 1] |= column >> (64 - shift)
    return words.T.tobytes()


def unpack_ids(packed: bytes, bits: int) -> np.ndarray:
    """Unpack the output of `pack_ids`, including its padding."""
    words = np.ascontiguousarray(np.frombuffer(packed, "<u8").reshape(-1, bits).T)
    columns = np.empty((_IDS_PER_ROW, words.shape[1]), "<u4")
    for index in range(_IDS_PER_ROW):
        word, shift = divmod(index * bits, 64)
        column = words[word] >> shift
        if shift + bits > 64:
            column |= words[word + 1] << (64 - shift)
        columns[index] = column & ((1 << bits) - 1)
    return columns.T.ravel()


class ShardWriter:
    """Streams documents to a shard file, buffering at most one block of ids."""

    def __init__(self, sink: pa.NativeFile, bits: int):
        self._sink, self._bits = sink, bits
        self._unwritten = np.zeros(0, np.uint32)
        self._documents: list[np.ndarray] = [np.zeros(0, _DOCUMENT_DTYPE)]
        self._lengths: list[np.ndarray] = [np.zeros(0, np.int64)]
        self.n_documents = self.n_tokens = 0

    def add(self, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Append documents, where ``ids`` holds their concatenated token ids."""
        documents = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
        documents["doc_id"], documents["has_id"] = (
            doc_ids.fill_null(0),
            doc_ids.is_valid(),
        )
        self._documents.append(documents)
        self._lengths.append(lengths)
        self.n_documents += len(documents)
        self.n_tokens += len(ids)
        ids = np.concatenate([self._unwritten, ids])
        n_to_flush = len(ids) - len(ids) % BLOCK_IDS
        self._sink.write(pack_ids(ids[:n_to_flush], self._bits))
        self._unwritten = ids[n_to_flush:]

    def close(self) -> None:
        self._sink.write(pack_ids(self._unwritten, self._bits))
        end = self._sink.tell()
        block_offsets = np.append(
            np.arange(0, end, BLOCK_IDS * self._bits // 8), end
        ).astype("<i8")
        starts = lengths_to_offsets(np.concatenate(self._lengths)).astype("<i8")
        for table in (block_offsets, np.concatenate(self._documents), starts):
            self._sink.write(table.tobytes())
        self._sink.write(
            struct.pack(
                _TRAILER_FORMAT,
                self._bits,
                BLOCK_IDS,
                len(block_offsets) - 1,
                self.n_documents,
                _MAGIC,
            )
        )
        self._sink.close()


class ShardReader:
    """Random-access reader for a shard file. ``doc_ids`` and ``starts`` hold each document's id and token offset."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        trailer_offset = source.size() - _TRAILER_BYTES
        trailer = source.read_at(_TRAILER_BYTES, max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("not a complete file of packed token ids")
        self.bits, self._block_ids, n_blocks, n_documents, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        layout = np.dtype(
            [
                ("block_offsets", "<i8", (n_blocks + 1,)),
                ("documents", _DOCUMENT_DTYPE, (n_documents,)),
                ("starts", "<i8", (n_documents + 1,)),
            ]
        )
        tables = np.frombuffer(
            source.read_at(layout.itemsize, trailer_offset - layout.itemsize), layout
        )[0]
        self._block_offsets = tables["block_offsets"].copy()
        self.starts = tables["starts"].copy()
        self.doc_ids = pa.array(
            tables["documents"]["doc_id"].copy(), mask=~tables["documents"]["has_id"]
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.starts[-1]:
            raise IndexError(f"no ids {start} to {stop} in a file of {self.starts[-1]}")
        first_block, offset = divmod(start, self._block_ids)
        byte_start, byte_end = self._block_offsets[
            [first_block, -(-stop // self._block_ids)]
        ].tolist()
        return unpack_ids(
            self._source.read_at(byte_end - byte_start, byte_start), self.bits
        )[offset : offset + stop - start]

    def document(self, index: int) -> np.ndarray:
        return self.ids(self.starts[index], self.starts[index + 1])
