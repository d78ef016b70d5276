"""The folder layout of a data lake."""

from __future__ import annotations

from dataclasses import dataclass, fields
from itertools import permutations

from lakedock.catalog import INVALID, QUARANTINE, RAW, VALID
from lakedock.sources import storage
from lakedock.sources.feeds import Feed
from lakedock.sources.zones import Zone


def default_originals_path(folder: str) -> str:
    """Return the default destination for files in ``folder`` once their copies on another file system are verified."""
    return f"{folder.rstrip('/')}-originals"


@dataclass(frozen=True)
class Lake:
    """The paths of a lake's incoming files, output zones and archive.

    Attributes:
        ingress: files waiting to be ingested.
        raw: a Parquet copy of every parsed row.
        valid: CSV output of the rows that pass the validation rule.
        invalid: CSV output of all other rows.
        archive: ingested files, unchanged, in one folder per source. An archived file name is never
            ingested again for that source. May be on a different file system from ``ingress``.
        audit: optional Parquet table that records the outcome of every stage for every file.
        manifest: a table of the published deliveries and the data files that contain them. Required by all
            multi-delivery jobs and by readers of their output.
        quarantine: optional zone for the raw rows of quarantined deliveries.
        originals: used only when the archive is on a different file system. Files move here once their archived
            copy is verified. It is on the same file system as ``ingress``, by default as a sibling folder.
    """

    ingress: str
    raw: str
    valid: str
    invalid: str
    archive: str
    audit: str | None = None
    manifest: str | None = None
    quarantine: str | None = None
    originals: str | None = None

    def __post_init__(self) -> None:
        folders = [
            storage.join(folder, "")
            for field in fields(self)
            if (folder := getattr(self, field.name))
        ]
        for inner, outer in permutations(folders, 2):
            if inner.startswith(outer):
                raise ValueError(
                    f"A lake's folders must be apart, but {outer} holds {inner}"
                )

    @classmethod
    def under(cls, root: str) -> Lake:
        """Create a lake with every folder under ``root``, each named after its field."""
        return cls(
            **{field.name: storage.join(root, field.name) for field in fields(cls)}
        )

    @property
    def originals_folder(self) -> str:
        return self.originals or default_originals_path(self.ingress)

    def zones(self, feed: Feed) -> dict[str, Zone]:
        """Return the zones by name. Valid and invalid use the feed's published schema; the others use its raw schema."""
        zones = [
            Zone(RAW, self.raw, feed.raw_schema),
            Zone(VALID, self.valid, feed.published_schema, feed.dialect),
            Zone(INVALID, self.invalid, feed.published_schema, feed.dialect),
            Zone(QUARANTINE, self.quarantine, feed.raw_schema),
        ]
        return {zone.name: zone for zone in zones if zone.path is not None}
