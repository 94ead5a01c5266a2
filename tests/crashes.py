"""Fault injection at the critical points of a table commit."""

from candlemill.sources.files import Location
from candlemill.sources.versions import Version, publish_version


class InjectedCrash(RuntimeError):
    """A failure injected by a test."""


class CrashInjector:
    """Makes the next write to a table fail just before or just after it is committed."""

    def __init__(self) -> None:
        self._becomes_visible: dict[str, bool] = {}

    def before_write_shows(self, table_path: str) -> None:
        self._becomes_visible[table_path] = False

    def after_write_shows(self, table_path: str) -> None:
        self._becomes_visible[table_path] = True

    def publish(self, root: Location, version: Version) -> None:
        """Wrap ``publish_version``, raising if a crash is scheduled for this table."""
        if root.path not in self._becomes_visible:
            return publish_version(root, version)
        if self._becomes_visible.pop(root.path):
            publish_version(root, version)
        raise InjectedCrash(f"planned crash at {root.path}")
