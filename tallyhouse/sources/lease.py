"""A lock file with which jobs in any number of applications take turns."""

from __future__ import annotations

import threading
import time
import uuid

from py4j.protocol import Py4JJavaError

from tallyhouse.sources.files import FileSystem

# The holder renews its lock four times within this span. One that is left alone for longer is taken over.
LEASE_SECONDS = 60
_POLL_SECONDS = 0.1
_LOCK_CONFLICT_EXCEPTIONS = (
    "FileAlreadyExistsException",
    "FileNotFoundException",
    "AlreadyBeingCreatedException",
)

# A local file system does not create files exclusively, so one application's threads try one at a time.
_acquire_lock = threading.RLock()


class Lease:
    """Entering waits until the lock is free or has expired."""

    def __init__(self, files: FileSystem, path: str) -> None:
        self._files = files
        self._path = path
        self._token = uuid.uuid4().hex
        self._released = threading.Event()

    def __enter__(self) -> Lease:
        while not self._try_to_take():
            time.sleep(_POLL_SECONDS)
        threading.Thread(target=self._keep_renewing, daemon=True).start()
        return self

    def __exit__(self, *_: object) -> None:
        self._released.set()
        with _acquire_lock:
            if self.is_held():
                self._files.remove(self._path)

    def is_held(self) -> bool:
        """Whether the lock is still this holder's."""
        with _acquire_lock:
            return (
                self._files.exists(self._path)
                and self._files.read_text(self._path) == self._token
            )

    def _try_to_take(self) -> bool:
        with _acquire_lock:
            try:
                if self._files.exists(self._path):
                    renewed_at = self._files.modified_at(self._path)
                    if time.time() - renewed_at < LEASE_SECONDS:
                        return False
                    self._files.move(self._path, f"{self._path}-expired-{renewed_at}")
                self._files.write_text(self._path, self._token)
            except FileExistsError:
                return False
            except Py4JJavaError as error:
                if not any(sign in str(error) for sign in _LOCK_CONFLICT_EXCEPTIONS):
                    raise
                return False
            return True

    def _keep_renewing(self) -> None:
        while not self._released.wait(LEASE_SECONDS / 4):
            with _acquire_lock:
                if self.is_held():
                    self._files.write_text(self._path, self._token, overwrite=True)
