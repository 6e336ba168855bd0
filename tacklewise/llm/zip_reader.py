"""List ZIP members from the central directory and read byte ranges without extracting them.

Only the end of the file, the directory and the requested bytes are read. Struct layouts follow
section 4.3 of the ZIP application note; unused fields are skipped as padding.
"""

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

# Signature, entry count, directory size, directory offset and comment length.
END_OF_CENTRAL_DIRECTORY = struct.Struct("<4s6xHIIH")
# Signature and the offset of the ZIP64 end record.
ZIP64_LOCATOR = struct.Struct("<4s4xQ4x")
# Signature, entry count, directory size and directory offset.
ZIP64_END_OF_CENTRAL_DIRECTORY = struct.Struct("<4s28xQQQ")
# Signature, flags, method, compressed size, size, name/extra/comment lengths and header offset.
DIRECTORY_ENTRY = struct.Struct("<4s4xHH8xIIHHH8xI")
# Signature, name length and extra field length.
LOCAL_HEADER = struct.Struct("<4s22xHH")
# Tag and length.
EXTRA_FIELD = struct.Struct("<HH")

SIGNATURES = {
    END_OF_CENTRAL_DIRECTORY: b"PK\x05\x06",
    ZIP64_LOCATOR: b"PK\x06\x07",
    ZIP64_END_OF_CENTRAL_DIRECTORY: b"PK\x06\x06",
    DIRECTORY_ENTRY: b"PK\x01\x02",
    LOCAL_HEADER: b"PK\x03\x04",
}
STORED, DEFLATED = 0, 8
ENCRYPTED_FLAG, UTF8_FLAG = 0x1, 0x800
ZIP64_TAG = 1
ZIP64_SENTINEL = 0xFFFFFFFF
MAX_COMMENT_BYTES = 0xFFFF


class CorruptArchiveError(ValueError):
    """Raised when an archive's contents do not match its directory, index or headers."""


@dataclass(frozen=True)
class Member:
    flags: int
    method: int
    size: int
    packed_size: int
    header_offset: int


class ZipReader:
    """Reads the ``members`` of an open ZIP file by name. ``name`` identifies the file in errors."""

    def __init__(self, file: pa.NativeFile, name: str):
        self.file, self.name = file, name
        self.members = dict(self._directory(*self._find_directory()))
        self._data_offsets: dict[str, int] = {}

    def read_range(self, name: str, offset: int, length: int) -> bytes:
        """Read a byte range from an uncompressed member."""
        member = self.members.get(name)
        if member is None or member.method != STORED:
            raise CorruptArchiveError(f"{self.name} has no stored member {name}.")
        if not 0 <= offset <= offset + length <= member.size:
            raise CorruptArchiveError(
                f"{name} in {self.name} ends before {offset + length}."
            )
        return self._read(self._data_offset(name) + offset, length)

    def read_member(self, name: str) -> bytes:
        """Read an entire stored or deflated member."""
        member = self.members[name]
        if member.method != DEFLATED:
            return self.read_range(name, 0, member.size)
        compressed = self._read(self._data_offset(name), member.packed_size)
        return zlib.decompress(compressed, -zlib.MAX_WBITS)

    def _find_directory(self) -> tuple[int, int, int]:
        """Return the central directory's entry count, size and offset."""
        tail_offset = max(
            0, self.file.size() - END_OF_CENTRAL_DIRECTORY.size - MAX_COMMENT_BYTES
        )
        tail = self._read(tail_offset, self.file.size() - tail_offset)
        pos = len(tail) - END_OF_CENTRAL_DIRECTORY.size + 1
        # The signature may also appear in the comment; the real record's comment ends at EOF.
        while (
            pos > 0
            and (pos := tail.rfind(SIGNATURES[END_OF_CENTRAL_DIRECTORY], 0, pos + 3))
            >= 0
        ):
            *directory, comment_length = self._fields(
                END_OF_CENTRAL_DIRECTORY, tail, pos
            )
            if pos + END_OF_CENTRAL_DIRECTORY.size + comment_length == len(tail):
                return self._zip64_directory(tail_offset + pos) or tuple(directory)
        raise CorruptArchiveError(f"{self.name} does not end in a ZIP directory.")

    def _zip64_directory(self, end_offset: int) -> tuple[int, int, int] | None:
        if end_offset < ZIP64_LOCATOR.size:
            return None
        locator = self._read(end_offset - ZIP64_LOCATOR.size, ZIP64_LOCATOR.size)
        if not locator.startswith(SIGNATURES[ZIP64_LOCATOR]):
            return None
        (offset,) = self._fields(ZIP64_LOCATOR, locator)
        return self._fields(
            ZIP64_END_OF_CENTRAL_DIRECTORY,
            self._read(offset, ZIP64_END_OF_CENTRAL_DIRECTORY.size),
        )

    def _directory(
        self, entry_count: int, size: int, offset: int
    ) -> Iterator[tuple[str, Member]]:
        directory, pos = self._read(offset, size), 0
        for _ in range(entry_count):
            flags, method, compressed_size, size, *lengths, header_offset = (
                self._fields(DIRECTORY_ENTRY, directory, pos)
            )
            name_pos = pos + DIRECTORY_ENTRY.size
            extra_pos = name_pos + lengths[0]
            pos = name_pos + sum(lengths)
            name = directory[name_pos:extra_pos].decode(
                "utf-8" if flags & UTF8_FLAG else "cp437"
            )
            values_64 = _zip64_values(directory[extra_pos : extra_pos + lengths[1]])
            values_32 = (size, compressed_size, header_offset)
            values = [
                next(values_64, value) if value == ZIP64_SENTINEL else value
                for value in values_32
            ]
            yield name, Member(flags, method, *values)

    def _data_offset(self, name: str) -> int:
        """Return a member's data offset, which can only be determined from its local header."""
        if name not in self._data_offsets:
            member = self.members[name]
            if member.flags & ENCRYPTED_FLAG:
                raise CorruptArchiveError(f"{name} in {self.name} is encrypted.")
            header = self._read(member.header_offset, LOCAL_HEADER.size)
            lengths = self._fields(LOCAL_HEADER, header)
            self._data_offsets[name] = (
                member.header_offset + LOCAL_HEADER.size + sum(lengths)
            )
        return self._data_offsets[name]

    def _fields(self, layout: struct.Struct, content: bytes, pos: int = 0) -> tuple:
        if pos + layout.size > len(content) or not content.startswith(
            SIGNATURES[layout], pos
        ):
            raise CorruptArchiveError(f"The ZIP structure of {self.name} is damaged.")
        return layout.unpack_from(content, pos)[1:]

    def _read(self, offset: int, length: int) -> bytes:
        if offset + length > self.file.size():
            raise CorruptArchiveError(f"{self.name} is cut short.")
        return self.file.read_at(length, offset)


def _zip64_values(extra: bytes) -> Iterator[int]:
    """Yield the ZIP64 extra field values that replace an entry's overflowed 32-bit fields."""
    while len(extra) >= EXTRA_FIELD.size:
        tag, length = EXTRA_FIELD.unpack_from(extra)
        if tag == ZIP64_TAG:
            yield from struct.unpack_from(f"<{length // 8}Q", extra, EXTRA_FIELD.size)
        extra = extra[EXTRA_FIELD.size + length :]
