"""Lease-based locking across threads and independent processes, using only a shared directory."""

from __future__ import annotations

import logging
import random
import threading
import time
import uuid

from candlemill.sources.files import Folder

log = logging.getLogger(__name__)

LEASE_SECONDS = 60.0

_FIRST_PAUSE_SECONDS = 0.05
_LONGEST_PAUSE_SECONDS = 1.0


class LockLostError(RuntimeError):
    """The lease expired while the job was stalled, so another job may have acquired the lock. Rerun the job."""


class FolderLock:
    """A context manager that holds an exclusive lock on a directory, blocking until it is acquired.

    A contender creates a claim file and then lists the directory. If two race, at least one sees the other's claim,
    deletes its own and retries with backoff. A heartbeat renews the holder's claim. Claims older than the lease are
    assumed to belong to dead processes and are ignored. Timestamps come from the file system to avoid clock skew.
    """

    def __init__(self, folder: Folder, lease_seconds: float = LEASE_SECONDS):
        self._folder = folder
        self._lease_seconds = lease_seconds
        self._claim = f"claim-{uuid.uuid4().hex}"
        self._is_lost = False
        self._renewing = threading.Lock()
        self._released = threading.Event()
        self._heartbeat = threading.Thread(target=self._keep_renewing, daemon=True)

    def __enter__(self) -> FolderLock:
        backoff_seconds = _FIRST_PAUSE_SECONDS
        while not self._try_claim():
            time.sleep(random.uniform(0, backoff_seconds))
            backoff_seconds = min(2 * backoff_seconds, _LONGEST_PAUSE_SECONDS)
        self._heartbeat.start()
        return self

    def __exit__(self, *_: object) -> None:
        self._released.set()
        self._heartbeat.join()
        self._folder.remove(self._claim)

    def renew(self) -> None:
        """Renew the lease, or raise :class:`LockLostError` if it expired. Call immediately before any commit."""
        with self._renewing:
            renewed_at = self._folder.modification_times().get(self._claim, 0)
            self._folder.touch(self._claim)
            self._is_lost |= not self._is_live(
                renewed_at, self._folder.modification_times()[self._claim]
            )
            if self._is_lost:
                raise LockLostError(
                    f"the lock on {self._folder.uri} was not renewed for {self._lease_seconds} seconds"
                )

    def _try_claim(self) -> bool:
        self._folder.touch(self._claim)
        claim_mtimes = self._folder.modification_times()
        now = claim_mtimes.pop(self._claim)
        if any(self._is_live(renewed_at, now) for renewed_at in claim_mtimes.values()):
            self._folder.remove(self._claim)
            return False
        return True

    def _is_live(self, renewed_at: int, now: int) -> bool:
        return now - renewed_at < 1000 * self._lease_seconds

    def _keep_renewing(self) -> None:
        while not self._released.wait(self._lease_seconds / 4):
            try:
                self.renew()
            except LockLostError:
                return
            except Exception:
                log.warning(
                    "could not renew the lock on %s", self._folder.uri, exc_info=True
                )
