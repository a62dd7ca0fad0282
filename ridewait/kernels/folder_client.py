"""A key-value client that stores hashes as files, for use with a static front end."""

import json
import uuid
from typing import Self
from urllib.parse import quote

from pyarrow import fs

HASHES_DIR = "hashes"


class FolderClient:
    """The subset of the Redis client API used by the jobs. Assumes one writer per key at a time.

    Each hash is stored in ``hashes/<key>.json``, which a transaction replaces with a single rename.
    Each channel is stored in ``<channel>.log``, with one line per message.
    """

    def __init__(self, folder: str) -> None:
        if folder.startswith("file:"):
            self._files = fs.LocalFileSystem()
            self._root = folder.removeprefix("file:")
        else:
            self._files, self._root = fs.FileSystem.from_uri(folder)
        self._changed: dict[str, dict[str, str]] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._changed.clear()

    def pipeline(self) -> Self:
        """Begin a transaction. Changes are buffered until :meth:`execute` is called."""
        return self

    def delete(self, key: str) -> None:
        """Remove all fields from a hash."""
        self._changed[key] = {}

    def hset(self, key: str, mapping: dict[str, str]) -> None:
        """Set the given fields of a hash."""
        self._changed[key] = self._fields(key) | mapping

    def hdel(self, key: str, *names: str) -> None:
        """Remove the given fields from a hash."""
        fields = self._fields(key)
        self._changed[key] = {
            name: fields[name] for name in fields if name not in names
        }

    def execute(self) -> None:
        """Write the hashes modified by the transaction."""
        while self._changed:
            key, fields = self._changed.popitem()
            temp_path = f"{self._root}/{HASHES_DIR}/_{uuid.uuid4().hex}"
            with self._files.open_output_stream(temp_path) as file:
                file.write(json.dumps({"store_key": key, "fields": fields}).encode())
            self._files.move(temp_path, self._path(key))

    def publish(self, channel: str, message: str) -> None:
        """Append a message to a channel."""
        with self._files.open_append_stream(f"{self._root}/{channel}.log") as file:
            file.write(f"{message}\n".encode())

    def _fields(self, key: str) -> dict[str, str]:
        if key in self._changed:
            return self._changed[key]
        if not self._files.get_file_info(self._path(key)).is_file:
            return {}
        with self._files.open_input_stream(self._path(key)) as file:
            return json.loads(file.read())["fields"]

    def _path(self, key: str) -> str:
        return f"{self._root}/{HASHES_DIR}/{quote(key, safe='')}.json"
