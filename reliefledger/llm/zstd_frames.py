"""Zstandard frame handling for WARC files (RFC 8878 and the IIPC's "Zstandard Compression for WARC Files")."""

from __future__ import annotations

import struct
from collections.abc import Iterator

import zstandard

# Magic numbers for compressed frames, the sixteen skippable frame types, and the dictionary frame.
COMPRESSED_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

# An empty skippable frame, which readers ignore. All its bytes happen to be ASCII.
EMPTY_FRAME = struct.pack("<II", SKIPPABLE_MAGICS[0], 0)

# Maximum decompressed frame size, to guard against decompression bombs.
MAX_CONTENT_BYTES = 2**30

_MAX_FRAME_HEADER_BYTES = 18
_RUN_LENGTH_BLOCK = 1


class ArchiveError(ValueError):
    """Raised when an archive or one of its records is malformed."""


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the leading skippable frame that stores an archive's compression dictionary."""
    compressed = zstandard.compress(dictionary)
    return struct.pack("<II", DICTIONARY_MAGIC, len(compressed)) + compressed


def decompress_frames(
    archive: memoryview,
) -> Iterator[tuple[int, int, bytes | ArchiveError]]:
    """Yield (offset, length, content) for each compressed frame, with an ``ArchiveError`` as content on failure.

    A leading dictionary frame may be raw or compressed. Corrupt content affects only its own frame. If a frame's
    end cannot be found, the rest of the archive is skipped and included in that frame's length.
    """
    decompressor = zstandard.ZstdDecompressor()
    start = 0
    while start < len(archive):
        end = len(archive)
        try:
            magic = _read_uint_le(archive, start, 4)
            if magic == DICTIONARY_MAGIC:
                if start:
                    raise ArchiveError("a dictionary frame does not come first")
                decompressor = _build_decompressor(
                    archive[8 : _find_frame_end(archive, start)]
                )
            end = _find_frame_end(archive, start)
            if magic == COMPRESSED_MAGIC:
                yield start, end - start, _decompress_frame(
                    decompressor, archive[start:end]
                )
        except (ArchiveError, zstandard.ZstdError) as error:
            yield start, end - start, ArchiveError(str(error))
        start = end


def _build_decompressor(dict_data: memoryview) -> zstandard.ZstdDecompressor:
    is_compressed = _read_uint_le(dict_data, 0, 4) == COMPRESSED_MAGIC
    dictionary = (
        _decompress_frame(zstandard.ZstdDecompressor(), dict_data)
        if is_compressed
        else bytes(dict_data)
    )
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: memoryview
) -> bytes:
    chunks, size = [], 0
    for chunk in decompressor.read_to_iter(frame):
        size += len(chunk)
        if size > MAX_CONTENT_BYTES:
            raise ArchiveError(f"a frame holds more than {MAX_CONTENT_BYTES} bytes")
        chunks.append(chunk)
    return b"".join(chunks)


def _find_frame_end(archive: memoryview, start: int) -> int:
    """Return the end offset of the frame at ``start``, reading only its frame and block headers."""
    magic = _read_uint_le(archive, start, 4)
    if magic in SKIPPABLE_MAGICS:
        end = start + 8 + _read_uint_le(archive, start + 4, 4)
    elif magic == COMPRESSED_MAGIC:
        frame_header = bytes(archive[start : start + _MAX_FRAME_HEADER_BYTES])
        end = start + zstandard.frame_header_size(frame_header)
        is_last = False
        while not is_last:
            block_header = _read_uint_le(archive, end, 3)
            is_last = block_header & 1
            block_type = block_header >> 1 & 3
            block_size = block_header >> 3
            end += 3 + (1 if block_type == _RUN_LENGTH_BLOCK else block_size)
        end += 4 * zstandard.get_frame_parameters(frame_header).has_checksum
    else:
        raise ArchiveError("not a Zstandard frame")
    if end > len(archive):
        raise ArchiveError("the archive ends inside a frame")
    return end


def _read_uint_le(archive: memoryview, start: int, width: int) -> int:
    if start + width > len(archive):
        raise ArchiveError("the archive ends inside a frame")
    return int.from_bytes(archive[start : start + width], "little")
