"""Read and write WARC 1.1 records as separate gzip members of files in shared storage."""

import base64
import hashlib
import os
import uuid
import zlib
from collections import OrderedDict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Self
from urllib.parse import quote, urlparse

import pyarrow as pa
import pyarrow.fs

_GZIP_WBITS = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_SCAN_BYTES = 1 << 16
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class Record:
    fields: Mapping[str, str]
    block: bytes

    @classmethod
    def info(cls, filename: str, date: str) -> Self:
        """Build the ``warcinfo`` record written at the start of a file."""
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, filename).urn}>",
            "WARC-Date": date,
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        }
        return cls(fields, b"software: hearthmark\r\nformat: WARC File Format 1.1\r\n")

    @classmethod
    def capture(
        cls, page: Mapping, payload: bytes, original: Mapping | None, date: str
    ) -> Self:
        """Build a response record, or a revisit record if ``original`` identifies a page with the same payload."""
        digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"

        def make_record_id(target_page: Mapping) -> str:
            return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {digest} ' + target_page['key']).urn}>"

        fields = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": make_record_id(page),
            "WARC-Date": date,
            "WARC-Target-URI": _as_uri(page["url"]),
            "WARC-Payload-Digest": digest,
            "Content-Type": "application/http; msgtype=response",
            "Capture-Key": page["key"],
        }
        http_header = (
            b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
            % len(payload)
        )
        if not original:
            return cls(fields, http_header + payload)
        revisit_fields = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original),
            "WARC-Refers-To-Target-URI": _as_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Capture-Key": original["key"],
        }
        return cls(fields | revisit_fields, http_header)

    @classmethod
    def parse(cls, content: bytes) -> Self:
        header, _, body = content.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = {
            name: value.strip(" \t")
            for name, _, value in (line.partition(":") for line in lines)
        }
        if (
            not version.startswith("WARC/")
            or len(body) != int(fields.get("Content-Length", -1)) + 4
        ):
            raise ValueError("not one whole WARC record")
        return cls(fields, body[:-4])

    @property
    def payload(self) -> bytes:
        return self.block.partition(b"\r\n\r\n")[2]

    def __bytes__(self) -> bytes:
        lines = "".join(f"{name}: {value}\r\n" for name, value in self.fields.items())
        return (
            f"WARC/1.1\r\n{lines}Content-Length: {len(self.block)}\r\n\r\n".encode()
            + self.block
            + b"\r\n\r\n"
        )


def _as_uri(url: str | None) -> str:
    return quote(url, safe="%/:?#[]@!$&'()*+,;=") if url else "about:blank"


class Folder:
    """A folder on any Arrow-supported filesystem, with an LRU cache of open files for range reads."""

    _OPEN_FILES = 64

    def __init__(self, location: str) -> None:
        parsed = urlparse(location)
        if parsed.scheme in ("", "file"):
            self._system = pa.fs.LocalFileSystem()
            self._root = os.path.abspath(location.removeprefix("file:"))
        else:
            self._system, self._root = pa.fs.FileSystem.from_uri(location)
        self._open: OrderedDict[str, pa.NativeFile] = OrderedDict()

    def create(self, filename: str) -> pa.NativeFile:
        path = f"{self._root}/{filename}"
        self._system.create_dir(path.rpartition("/")[0])
        return self._system.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        )

    def read_member(self, filename: str, offset: int, length: int) -> bytes:
        """Read and decompress the gzip member in the given byte range, verifying its checksum."""
        if filename not in self._open:
            if len(self._open) == self._OPEN_FILES:
                self._open.popitem(last=False)[1].close()
            self._open[filename] = self._system.open_input_file(
                f"{self._root}/{filename}"
            )
        self._open.move_to_end(filename)
        return zlib.decompress(
            self._open[filename].read_at(length, offset), _GZIP_WBITS
        )

    def scan_members(self, filename: str) -> Iterator[tuple[int, bytes | None]]:
        """Yield ``(offset, content)`` for each gzip member of a file, and ``(offset, None)`` once per corrupt region."""
        with self._system.open_input_file(f"{self._root}/{filename}") as file:
            offset, read_ahead, is_corrupt = 0, b"", False
            while offset < file.size():
                content, read_ahead = _inflate_member(file, read_ahead)
                if content is not None or not is_corrupt:
                    yield offset, content
                if is_corrupt := content is None:
                    file.seek(offset + 1)
                    read_ahead = _skip_to_member(file)
                offset = file.tell() - len(read_ahead)


def _inflate_member(
    file: pa.NativeFile, read_ahead: bytes
) -> tuple[bytes | None, bytes]:
    """Decompress the member starting with ``read_ahead``. Return its content (None if corrupt) and any unused bytes."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    try:
        while not decompressor.eof and (chunk := read_ahead or file.read(_SCAN_BYTES)):
            parts.append(decompressor.decompress(chunk))
            read_ahead = b""
    except zlib.error:
        return None, b""
    return b"".join(parts) if decompressor.eof else None, decompressor.unused_data


def _skip_to_member(file: pa.NativeFile) -> bytes:
    """Scan to the next gzip magic number, which may start a member, and return the buffered bytes from that point."""
    window = b""
    while chunk := file.read(_SCAN_BYTES):
        window = window[1 - len(_GZIP_MAGIC) :] + chunk
        if _GZIP_MAGIC in window:
            return window[window.index(_GZIP_MAGIC) :]
    return b""


class MemberFile:
    """Writer for a new multi-member gzip file. Its name is unique, so a retried task never overwrites a file in use."""

    def __init__(self, folder: Folder, pattern: str, level: int) -> None:
        self.name = pattern.format(uuid.uuid4().hex)
        self.size = 0
        self._level = level
        self._stream = folder.create(self.name)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._stream.close()

    def append(self, content: bytes) -> tuple[str, int, int]:
        """Write a gzip member and return its filename, offset and length."""
        length = self._stream.write(zlib.compress(content, self._level, _GZIP_WBITS))
        self.size += length
        return self.name, self.size - length, length
