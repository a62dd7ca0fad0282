"""Binary file format for token ids. All numbers are little-endian. The sections are, in order:

==========  ================================================================================
words       the Simple-8b words, 64 bits each
escapes     the escaped ids, 32 bits each
blocks      id, word and escape offsets of each block, followed by the totals, 64 bits each
documents   per document: id and token count, 64 bits each, and a flag set if the id is null
footer      block count, document count, escape value and magic bytes
==========  ================================================================================
"""

import struct

import numpy as np
import pyarrow as pa

from ridewait.llm.kernels import simple8b

_MAGIC = b"S8BTOK01"
_FOOTER = struct.Struct("<QQQ8s")
_BLOCK_DTYPE = np.dtype(("<i8", 3))
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("is_null", "?")])


class TokenFileWriter:
    """Streams packed words to a token file, buffering only the small trailing tables."""

    def __init__(self, stream: pa.NativeFile, escape: int = simple8b.ESCAPE) -> None:
        self.n_documents = self.n_tokens = 0
        self._stream, self._escape = stream, escape
        self._escapes: list[np.ndarray] = []
        self._blocks = [np.zeros((1, 3), np.int64)]
        self._documents: list[np.ndarray] = []

    def append(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Append documents, given their flattened token ``ids`` and boundary ``offsets``."""
        packed = simple8b.pack(ids, self._escape)
        self._stream.write(packed.words.astype("<u8").tobytes())
        self._escapes.append(packed.escapes.astype("<u4"))
        self._blocks.append(packed.blocks)
        columns = [doc_ids.fill_null(0), np.diff(offsets), doc_ids.is_null()]
        self._documents.append(np.rec.fromarrays(columns, _DOCUMENT_DTYPE))
        self.n_documents += len(doc_ids)
        self.n_tokens += len(ids)

    def finish(self) -> None:
        """Write the tables and the footer. The file is unreadable until this is called."""
        blocks = np.concatenate(self._blocks).cumsum(axis=0).astype("<i8")
        for section in (*self._escapes, blocks, *self._documents):
            self._stream.write(section.tobytes())
        self._stream.write(
            _FOOTER.pack(len(blocks) - 1, self.n_documents, self._escape, _MAGIC)
        )


class TokenFile:
    """Random-access token file reader. Raises ValueError if the file is truncated or invalid."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self._stream = stream
        footer_offset = stream.size() - _FOOTER.size
        footer = (
            stream.read_at(_FOOTER.size, footer_offset) if footer_offset >= 0 else b""
        )
        if not footer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        n_blocks, n_documents, self._escape, _ = _FOOTER.unpack(footer)

        documents_offset = footer_offset - n_documents * _DOCUMENT_DTYPE.itemsize
        blocks_offset = documents_offset - (n_blocks + 1) * _BLOCK_DTYPE.itemsize
        self._blocks = self._read(_BLOCK_DTYPE, max(blocks_offset, 0), 0, n_blocks + 1)
        documents = self._read(
            _DOCUMENT_DTYPE, max(documents_offset, 0), 0, n_documents
        )
        self.doc_ids = pa.array(
            documents["doc_id"].copy(), mask=documents["is_null"].copy()
        )
        self.lengths = documents["n_tokens"].copy()

        self.n_tokens, n_words, n_escapes = self._blocks[-1].tolist()
        self._escapes_at = 8 * n_words
        if (
            self._escapes_at + 4 * n_escapes != blocks_offset
            or self.lengths.sum() != self.n_tokens
        ):
            raise ValueError("the tables of the token file do not match its size")

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(f"{start} to {stop} is not within {self.n_tokens} ids")
        start_block = self._blocks[
            np.searchsorted(self._blocks[:, 0], start, side="right") - 1
        ]
        stop_block = self._blocks[np.searchsorted(self._blocks[:, 0], stop)]
        words = self._read(np.dtype("<u8"), 0, start_block[1], stop_block[1])
        escapes = self._read(
            np.dtype("<u4"), self._escapes_at, start_block[2], stop_block[2]
        )
        ids = simple8b.unpack(words, escapes, self._escape)
        if len(ids) != stop_block[0] - start_block[0]:
            raise ValueError("a block of the token file is damaged")
        return ids[start - start_block[0] : stop - start_block[0]]

    def _read(
        self, dtype: np.dtype, section_offset: int, start: int, stop: int
    ) -> np.ndarray:
        size = (stop - start) * dtype.itemsize
        offset = section_offset + start * dtype.itemsize
        return np.frombuffer(self._stream.read_at(size, offset), dtype)
