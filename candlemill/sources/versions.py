"""Version files: small JSON manifests listing the Parquet directories that make up a table."""

import json
from collections import Counter
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace

from candlemill.sources.files import Location


@dataclass(frozen=True)
class MicroBatch:
    """Identifies a stream's micro-batch so that a table can detect a replay."""

    stream: str
    number: int


@dataclass(frozen=True)
class Layer:
    """The directory of a single write and its active partitions."""

    folder: str
    partitions: list[str]
    repeats_keys: bool = False
    adopted: bool = False
    """Whether ``folder`` is the absolute path of external files that the table doesn't own."""


@dataclass(frozen=True)
class Version:
    """The contents of a version file. Version 0 means the table doesn't exist yet."""

    number: int = 0
    kind: str | None = None
    layers: list[Layer] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    """The last committed micro-batch ID for each stream."""
    notes: dict = field(default_factory=dict)

    @property
    def partitions(self) -> list[str]:
        return sorted({name for _, name in layer_partitions(self.layers)})

    def holds(self, batch: MicroBatch | None) -> bool:
        """Return whether the micro-batch has already been committed."""
        return batch is not None and self.batches.get(batch.stream, -1) >= batch.number


def read_version(root: Location, number: int | None = None) -> Version:
    """Read the given version of the table at ``root``, defaulting to the latest."""
    folder = root / "versions"
    file = (
        folder.last_match("v*.json") if number is None else version_file(root, number)
    )
    if file is None:
        return Version()
    manifest = json.loads(file.read_text())
    return Version(
        **manifest | {"layers": [Layer(**layer) for layer in manifest["layers"]]}
    )


def publish_version(root: Location, version: Version) -> None:
    """Publish ``version``; raise ``FileExistsError`` if another writer already used its number."""
    version_file(root, version.number).publish_text(json.dumps(asdict(version)))


def version_file(root: Location, number: int) -> Location:
    return root / f"versions/v{number:010d}.json"


def layer_partitions(layers: Iterable[Layer]) -> set[tuple[str, str]]:
    """Return all ``(folder, partition)`` pairs in the layers."""
    return {(layer.folder, name) for layer in layers for name in layer.partitions}


def select_partitions(
    layers: Iterable[Layer], partitions: Iterable[str]
) -> list[Layer]:
    """Prune the layers to the given partitions, dropping any layer left empty."""
    selected = set(partitions)
    pruned = (
        replace(layer, partitions=sorted(selected & set(layer.partitions)))
        for layer in layers
    )
    return [layer for layer in pruned if layer.partitions]


def exclude_partitions(layers: list[Layer], excluded: list[Layer]) -> list[Layer]:
    """Remove the partitions in ``excluded`` from matching layers, dropping any layer left empty."""
    excluded_pairs = layer_partitions(excluded)

    def get_remaining(layer: Layer) -> list[str]:
        return [
            name
            for name in layer.partitions
            if (layer.folder, name) not in excluded_pairs
        ]

    return [
        replace(layer, partitions=get_remaining(layer))
        for layer in layers
        if get_remaining(layer)
    ]


def uncompacted_partitions(layers: list[Layer]) -> set[str]:
    """Return the partitions that may contain duplicate keys."""
    write_counts = Counter(name for _, name in layer_partitions(layers))
    with_duplicates = layer_partitions(layer for layer in layers if layer.repeats_keys)
    return {name for name, count in write_counts.items() if count > 1} | {
        name for _, name in with_duplicates
    }
