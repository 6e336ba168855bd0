"""Build and parse WARC 1.1 records of HTTP responses and their CDXJ index lines."""

import base64
import hashlib
import json
import re
import uuid
import zlib
from dataclasses import dataclass
from urllib.parse import quote

from tacklewise.llm.zip_reader import CorruptArchiveError

BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_WBITS = zlib.MAX_WBITS | 16
COMPRESSION_LEVEL = 1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Characters that would corrupt a header or an index line.
UNSAFE_URL_CHAR_PATTERN = re.compile(r"[\s\x00-\x1f\x7f]")
HOST_AND_PATH_PATTERN = re.compile(r"[a-z]+://(?:www\.)?([^/?#]*)([^#]*)")


@dataclass(frozen=True)
class Record:
    """A WARC record with header ``fields`` and a content ``block`` (HTTP headers and payload)."""

    fields: dict[str, str]
    block: bytes

    @classmethod
    def of_page(
        cls,
        page_id: int,
        url: str | None,
        payload: bytes,
        date: str,
        original: int | None,
    ) -> "Record":
        """Build a response record, or a revisit with no payload if an ``original`` page id is given."""
        fields = {
            "WARC-Type": "response" if original is None else "revisit",
            "WARC-Record-ID": _record_id(page_id, date),
            "WARC-Date": date,
            "WARC-Target-URI": _target_uri(page_id, url),
            "WARC-Page-ID": str(page_id),
            "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
            "Content-Type": "application/http; msgtype=response",
        }
        http_headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        http_headers = http_headers % len(payload) + BLANK_LINE
        if original is None:
            return cls(fields, http_headers + payload)
        revisit_fields = {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, date),
        }
        return cls(fields | revisit_fields, http_headers)

    @classmethod
    def parse(cls, content: bytes) -> "Record":
        """Parse an uncompressed or gzipped record, lowercasing its field names."""
        if content.startswith(GZIP_MAGIC):
            content = zlib.decompress(content, GZIP_WBITS)
        header, _, body = content.partition(BLANK_LINE)
        unfolded = (
            header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
        )
        version, *lines = unfolded.split("\r\n")
        pairs = (line.partition(":") for line in lines)
        fields = {name.lower(): value.strip() for name, _, value in pairs}
        length = fields.get("content-length", "")
        if (
            not version.startswith("WARC/")
            or not length.isdecimal()
            or int(length) > len(body)
        ):
            raise CorruptArchiveError("This is not a whole WARC record.")
        return cls(fields, body[: int(length)])

    def gzipped(self) -> bytes:
        """Serialise the record as a separate gzip member so that it can be read independently."""
        fields = {**self.fields, "Content-Length": len(self.block)}
        header = "\r\n".join(
            ["WARC/1.1", *[f"{name}: {value}" for name, value in fields.items()]]
        )
        content = b"".join([header.encode(), BLANK_LINE, self.block, BLANK_LINE])
        return zlib.compress(content, COMPRESSION_LEVEL, GZIP_WBITS)

    def index_line(self, filename: str, offset: int, length: int) -> str:
        url = self.fields["WARC-Target-URI"]
        entry = {
            "url": url,
            "mime": (
                "warc/revisit" if self.fields["WARC-Type"] == "revisit" else "text/html"
            ),
            "status": 200,
            "digest": self.fields["WARC-Payload-Digest"],
            "filename": filename,
            "offset": offset,
            "length": length,
        }
        timestamp = re.sub(r"\D", "", self.fields["WARC-Date"])
        return f"{_surt_key(url)} {timestamp} {json.dumps(entry)}\n"


def parse_index_line(line: bytes) -> tuple[str, int, int]:
    """Return a record's filename, offset and length from its CDXJ index line."""
    entry = json.loads(line.split(b" ", 2)[2])
    return entry["filename"], int(entry["offset"]), int(entry["length"])


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _record_id(page_id: int, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}:{date}').urn}>"


def _target_uri(page_id: int, url: str | None) -> str:
    return (
        UNSAFE_URL_CHAR_PATTERN.sub(lambda match: quote(match[0]), url)
        if url
        else f"urn:page:{page_id}"
    )


def _surt_key(url: str) -> str:
    """Return the index sort key: the URL in SURT form, with its host labels reversed."""
    parts = HOST_AND_PATH_PATTERN.match(url.lower())
    return (
        f"{','.join(reversed(parts[1].split('.')))}){parts[2] or '/'}"
        if parts
        else url.lower()
    )
