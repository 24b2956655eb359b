"""Streaming writes and byte-range reads for files of independently compressed gzip members."""

import hashlib
import uuid
import zlib

from pyarrow import fs

_GZIP_WBITS = 16 + zlib.MAX_WBITS


class MemberWriter:
    """Writer for a single content-addressed file in a shared folder.

    The file is renamed to its content digest only when complete. A retried task therefore never changes
    a file referenced by an index, and a failed task leaves only a hidden temporary file.
    """

    def __init__(self, folder: str, level: int):
        self._system, self._folder = fs.FileSystem.from_uri(folder)
        self._system.create_dir(self._folder)
        self._unfinished = f"{self._folder}/_unfinished-{uuid.uuid4().hex}"
        self._stream = self._system.open_output_stream(
            self._unfinished, compression=None, buffer_size=2**20
        )
        self._digest = hashlib.sha256()
        self._level = level
        self.size = 0

    def append(self, data: bytes) -> tuple[int, int]:
        """Append a gzip member and return its offset and compressed length."""
        member = zlib.compress(data, self._level, _GZIP_WBITS)
        offset = self.size
        self._stream.write(member)
        self._digest.update(member)
        self.size += len(member)
        return offset, len(member)

    def finish(self, suffix: str) -> str:
        """Close the file, rename it to its content digest, and return the final name."""
        self._stream.close()
        filename = self._digest.hexdigest()[:32] + suffix
        self._system.move(self._unfinished, f"{self._folder}/{filename}")
        return filename


class MemberReader:
    """Byte-range reader for files in one folder. The most recently used file stays open until the context exits."""

    def __init__(self, folder: str):
        self._system, self._folder = fs.FileSystem.from_uri(folder)
        self._name = self._file = None

    def __enter__(self) -> "MemberReader":
        return self

    def __exit__(self, *_) -> None:
        self._close()

    def read(self, filename: str, offset: int, length: int) -> bytes:
        """Read and decompress one gzip member."""
        if filename != self._name:
            self._close()
            self._file, self._name = (
                self._system.open_input_file(f"{self._folder}/{filename}"),
                filename,
            )
        return zlib.decompress(self._file.read_at(length, offset), _GZIP_WBITS)

    def _close(self) -> None:
        if self._file is not None:
            self._file.close()
