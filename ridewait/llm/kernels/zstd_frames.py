"""Zstandard framing for ``.warc.zst`` files: an optional dictionary, then one frame per record.

The dictionary is stored in a leading skippable frame and may itself be compressed. The frame layout
follows RFC 8878.
"""

import struct
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for data frames, the dictionary frame and skippable frames.
_DATA_MAGIC = 0xFD2FB528
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)

_RUN_LENGTH_BLOCK = 1
_DICTIONARY_BYTES = 2**15


class ArchiveError(ValueError):
    """Raised when part of an archive is malformed."""


class Frame(NamedTuple):
    """A frame's file offset and size, with either its decompressed content or an error message."""

    offset: int
    size: int
    content: bytes | None = None
    error: str | None = None


def start_file(
    stream: BinaryIO, samples: list[bytes], level: int
) -> zstandard.ZstdCompressor:
    """Write a dictionary trained on ``samples`` and return the compressor for the records.

    If there are too few samples to train on, no dictionary is written.
    """
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=256, d=8, f=16
        )
    except zstandard.ZstdError:
        return zstandard.ZstdCompressor(level, write_checksum=True)
    content = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    stream.write(struct.pack("<II", _DICTIONARY_MAGIC, len(content)) + content)
    return zstandard.ZstdCompressor(level, dictionary, write_checksum=True)


def read_frames(stream: BinaryIO, max_bytes: int) -> Iterator[Frame]:
    """Yield decompressed data frames, each limited to ``max_bytes`` of content.

    Frames are delimited by their headers, so corrupt content affects only its own frame. If the
    framing or the dictionary is corrupt, a final error frame covers the rest of the file.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic := stream.read(4):
            frame_type = int.from_bytes(magic, "little")
            if frame_type == _DATA_MAGIC:
                frame = _read_rest_of_frame(stream, magic, max_bytes)
                try:
                    yield Frame(
                        offset, len(frame), _decompress(decompressor, frame, max_bytes)
                    )
                except (ArchiveError, zstandard.ZstdError) as error:
                    yield Frame(offset, len(frame), error=f"frame: {error}")
            elif frame_type in _SKIPPABLE_MAGIC_RANGE:
                content = _read_exactly(
                    stream,
                    int.from_bytes(_read_exactly(stream, 4), "little"),
                    max_bytes,
                )
                if frame_type == _DICTIONARY_MAGIC and offset == 0:
                    decompressor = _create_decompressor(content, max_bytes)
            else:
                raise ArchiveError("no Zstandard frame starts here")
            offset = stream.tell()
    except (ArchiveError, zstandard.ZstdError) as error:
        yield Frame(offset, stream.seek(0, 2) - offset, error=f"rest of file: {error}")


def _create_decompressor(content: bytes, max_bytes: int) -> zstandard.ZstdDecompressor:
    if int.from_bytes(content[:4], "little") == _DATA_MAGIC:
        content = _decompress(zstandard.ZstdDecompressor(), content, max_bytes)
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_FULLDICT)
    return zstandard.ZstdDecompressor(dictionary)


def _read_rest_of_frame(stream: BinaryIO, magic: bytes, max_bytes: int) -> bytearray:
    frame = bytearray(magic + _read_exactly(stream, 1))
    frame += _read_exactly(stream, zstandard.frame_header_size(frame) - len(frame))
    has_checksum = zstandard.get_frame_parameters(frame).has_checksum
    is_last = False
    while not is_last:
        frame += _read_exactly(stream, 3)
        header = int.from_bytes(frame[-3:], "little")
        is_last = header & 1
        block_type = header >> 1 & 3
        size = header >> 3
        stored_size = 1 if block_type == _RUN_LENGTH_BLOCK else size
        frame += _read_exactly(stream, stored_size, 2 * max_bytes - len(frame))
    return frame + _read_exactly(stream, 4 * has_checksum)


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise ArchiveError(f"it holds more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _read_exactly(stream: BinaryIO, size: int, max_size: int | None = None) -> bytes:
    if max_size is not None and size > max_size:
        raise ArchiveError("a frame is too large")
    content = stream.read(size)
    if len(content) < size:
        raise ArchiveError("it ends within a frame")
    return content
