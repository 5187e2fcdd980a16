"""Commit protocol for atomic folder replacement: stage the output, rename it into place, mark the step complete.

Overwriting a Parquet folder in place loses data if the job fails midway. Instead, a job writes to staging, records
the required renames in a write-ahead manifest, and only then applies them. If it fails before the manifest is
complete, nothing has changed; if it fails afterwards, the next job replays the manifest. A publisher's home contains::

    _staging/    uncommitted job output
    _switching/  manifests of in-progress commits
    _replaced/   archive of all replaced data, which is retained
    _steps/      markers for completed steps
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import quote

from pyspark.sql import SparkSession

from tallyhouse.sources.files import FileSystem
from tallyhouse.sources.lease import Lease

_leases: ContextVar[Mapping[str, Lease]] = ContextVar("leases")


class CommitPlan:
    """The renames required to commit one job's output."""

    def __init__(self, home: str) -> None:
        self.name = (
            f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"
        )
        self.moves: list[tuple[str, str]] = []
        self.staging, self._replaced = (
            f"{home}/_staging/",
            f"{home}/_replaced/{self.name}",
        )

    def new_folder(self) -> str:
        """Return a unique staging path."""
        return self.staging + uuid.uuid4().hex

    def retire(self, published_path: str) -> None:
        self.moves.append(
            (
                published_path,
                "/".join([self._replaced, *published_path.split("/")[-2:]]),
            )
        )

    def install(self, staged_path: str, published_path: str) -> None:
        self.moves.append((staged_path, published_path))


class Publisher:
    """Applies commit plans one job at a time. Calls ``on_recovery`` after recovering an interrupted commit."""

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        on_recovery: Callable[[], None] = lambda: None,
    ) -> None:
        self.files = FileSystem(spark, home)
        self.home = self.files.root
        self._on_recovery = on_recovery

    @contextmanager
    def exclusive(self) -> Iterator[None]:
        """Hold the exclusive commit lock. The lock is reentrant: jobs started inside the block share it."""
        if self.home in (held_leases := _leases.get({})):
            yield
            return
        with Lease(self.files, f"{self.home}/_lock") as lease:
            context_token = _leases.set({**held_leases, self.home: lease})
            try:
                for manifest_path in self._under_way():
                    self._carry_out(
                        manifest_path, **json.loads(self.files.read_text(manifest_path))
                    )
                    self._on_recovery()
                yield
            finally:
                _leases.reset(context_token)

    def settle(self) -> None:
        """Wait for any in-progress commit, or recover it if its job was interrupted."""
        if self._under_way():
            with self.exclusive():
                return

    def is_done(self, step: str | None) -> bool:
        if step is None:
            return False
        self.settle()
        return self.files.exists(self._step_file(step))

    def publish(self, plan: CommitPlan, step: str | None = None) -> None:
        """Apply a commit plan. Must be called inside :meth:`exclusive`."""
        if not _leases.get()[self.home].is_held():
            raise RuntimeError(
                f"Another job has taken over {self.home}; nothing was changed"
            )
        record = (
            self._step_file(step) if step else f"{self.home}/_replaced/{plan.name}.json"
        )
        temp_path = plan.new_folder()
        manifest_path = f"{self.home}/_switching/{plan.name}"
        self.files.write_text(
            temp_path, json.dumps({"moves": plan.moves, "record": record})
        )
        self.files.move(temp_path, manifest_path)
        self._carry_out(manifest_path, plan.moves, record)

    def note_done(self, manifest_path: str, record: str) -> None:
        self.files.move(manifest_path, record)

    def _carry_out(
        self, manifest_path: str, moves: list[tuple[str, str]], record: str
    ) -> None:
        destinations = {destination for _, destination in moves}
        for source, destination in moves:
            # Skip renames that were already applied: their source is gone, unless a later rename reused that path.
            if self.files.exists(source) and not (
                source in destinations and self.files.exists(destination)
            ):
                self.files.move(source, destination)
        self.note_done(manifest_path, record)

    def _under_way(self) -> list[str]:
        return self.files.children(f"{self.home}/_switching")

    def _step_file(self, step: str) -> str:
        return f"{self.home}/_steps/{quote(step, safe='')}.json"
