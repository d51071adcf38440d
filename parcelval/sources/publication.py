"""Publish results atomically, so readers see either the old version or the new one.

Results are written to a new directory and become visible when a small numbered manifest pointing
to them is renamed into ``_versions``. Nothing is overwritten: an interrupted writer leaves only an
orphaned directory, and readers of older versions are unaffected.
"""

from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from parcelval.errors import ConcurrentUpdateError, NoPublishedVersionError
from parcelval.sources.location import Location


@dataclass(frozen=True)
class Version:
    """A version number and its manifest. Numbers start at 1; 0 means nothing is published."""

    number: int
    note: dict


class VersionedOutput:
    """The version history of a single output under ``root``."""

    def __init__(self, root: Location):
        self.root = root

    def _note_file(self, version: int) -> Location:
        return self.root / "_versions" / f"{version:010d}.json"

    def note(self, version: int) -> dict:
        """Return the manifest for ``version``, or an empty dict for version 0."""
        return self._note_file(version).read_json() if version else {}

    def latest(self) -> Version:
        """Return the latest version, using binary search to stay cheap on long histories."""

        def is_unused(version: int) -> bool:
            return not self._note_file(version).exists()

        low, high = 0, 1
        while not is_unused(high):
            low, high = high, high * 2
        version = low + bisect_left(range(low + 1, high), True, key=is_unused)
        return Version(version, self.note(version))

    def draft(self) -> Location:
        """Return a unique staging path, invisible to readers until a manifest points to it."""
        return self.root / uuid4().hex

    def commit(self, manifest: dict, after: Version | None = None) -> None:
        """Commit a new version. If ``after`` is given, fail unless it is still the latest."""
        pending = self.root / "_versions" / f"pending-{uuid4().hex}"
        pending.write_json(manifest)
        while not pending.move_to(
            target := self._note_file((after or self.latest()).number + 1)
        ):
            if not target.exists():
                raise OSError(f"Cannot create {target.path}")
            if after:
                raise ConcurrentUpdateError(
                    f"{self.root.path} has moved past version {after.number}"
                )

    def publish(self, write: Callable[[Location], object], **metadata) -> Location:
        """Call ``write`` on a new directory, then commit it with ``metadata`` in its manifest."""
        folder = self.draft()
        write(folder)
        self.commit({"folder": folder.name, **metadata})
        return folder

    def current(self) -> Location:
        """Return the most recently published directory."""
        manifest = self.latest().note
        if "folder" not in manifest:
            raise NoPublishedVersionError("release", self.root.path)
        return self.root / manifest["folder"]

    def current_or_publish(self, write: Callable[[Location], object]) -> Location:
        """Return the current directory, publishing one with ``write`` only if none exists."""
        try:
            return self.current()
        except NoPublishedVersionError:
            pass
        return self.publish(write)
