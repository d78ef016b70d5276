"""Arrow's file system clients, set up from the session's own Hadoop settings.

A Python task cannot reach the JVM's Hadoop client, so it uses Arrow's (local or mounted, HDFS, S3, GCS, Azure).
This module travels to the executors with the job, so it imports nothing else from the package.
"""

from __future__ import annotations

import errno
import os
import re
import sys
from collections.abc import Iterator, Mapping
from contextlib import suppress
from urllib.parse import urlsplit

from pyarrow import NativeFile, fs
from pyspark import cloudpickle

# The Hadoop settings that tasks need, by the start of their names.
HADOOP_CONF_PREFIXES = ("fs.s3a.", "fs.azure.", "fs.gs.", "fs.viewfs.", "dfs.")

# Hadoop's names for S3 settings, and Arrow's.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}

# The same for an Azure service principal, and for Google Cloud Storage.
_AZURE_PRINCIPAL_OPTIONS = {
    "account.oauth2.client.id": "client_id",
    "account.oauth2.client.secret": "client_secret",
}
_GCS_OPTIONS = {
    "project.id": "project_id",
    "auth.impersonation.service.account": "target_service_account",
}


def _s3_options(settings: Mapping[str, str], bucket: str) -> dict[str, object]:
    def setting(name: str) -> str:
        return (
            settings.get(f"fs.s3a.bucket.{bucket}.{name}")
            or settings.get(f"fs.s3a.{name}")
            or ""
        )

    options: dict[str, object] = {
        option: setting(name) for name, option in _S3_OPTIONS.items() if setting(name)
    }
    if setting("assumed.role.arn") and "AssumedRole" in setting(
        "aws.credentials.provider"
    ):
        options = {
            name: options[name]
            for name in ("endpoint_override", "region")
            if name in options
        }
        options["role_arn"] = setting("assumed.role.arn")
    if setting("aws.credentials.provider").endswith(".AnonymousAWSCredentialsProvider"):
        options["anonymous"] = True
    if setting("connection.ssl.enabled") == "false":
        options["scheme"] = "http"
    if "endpoint_override" in options:
        options["force_virtual_addressing"] = setting("path.style.access") != "true"
    return options


def _azure_options(settings: Mapping[str, str], host: str) -> dict[str, object]:
    def setting(name: str) -> str:
        return (
            settings.get(f"fs.azure.{name}.{host}")
            or settings.get(f"fs.azure.{name}")
            or ""
        )

    match setting("account.auth.type"):
        case "" | "SharedKey" if setting("account.key"):
            return {"account_key": setting("account.key")}
        case "SAS" if setting("sas.fixed.token"):
            return {"sas_token": "?" + setting("sas.fixed.token").removeprefix("?")}
        case "OAuth" if all(
            map(setting, [*_AZURE_PRINCIPAL_OPTIONS, "account.oauth2.client.endpoint"])
        ):
            tenant = (
                urlsplit(setting("account.oauth2.client.endpoint"))
                .path.strip("/")
                .partition("/")[0]
            )
            return {
                option: setting(name)
                for name, option in _AZURE_PRINCIPAL_OPTIONS.items()
            } | {"tenant_id": tenant}
    return {}


def _gcs_options(settings: Mapping[str, str]) -> dict[str, object]:
    options = {
        option: value
        for name, option in _GCS_OPTIONS.items()
        if (value := settings.get(f"fs.gs.{name}"))
    }
    if settings.get("fs.gs.auth.type") == "UNAUTHENTICATED":
        options["anonymous"] = True
    if (root := urlsplit(settings.get("fs.gs.storage.root.url", ""))).netloc:
        options |= {"scheme": root.scheme, "endpoint_override": root.netloc}
    return options


def _split_uri(path: str) -> tuple[str, str, str]:
    return re.fullmatch(r"(?s)([^:/]+):(?://([^/]*))?(.*)", path).groups("")


def get_file_system_id(path: str) -> tuple[str, str]:
    """The scheme and authority of a qualified path. A rename reaches only the paths that share them."""
    return _split_uri(path)[:2]


def _resolve_viewfs_path(settings: Mapping[str, str], table: str, path: str) -> str:
    """Where a ``path`` of Hadoop's view file system leads: by its link in the mount table, or by the fallback."""
    link = f"fs.viewfs.mounttable.{table or 'default'}.link"
    for name, target in settings.items():
        point = name.removeprefix(f"{link}.")
        if point != name and f"{path}/".startswith(f"{point}/"):
            return target.rstrip("/") + path.removeprefix(point)
    if f"{link}Fallback" not in settings:
        raise FileNotFoundError(f"The mount table {table} has no link for {path}")
    return settings[f"{link}Fallback"].rstrip("/") + path


class FileClient:
    """File operations on qualified paths that share one client per file system."""

    def __init__(self, settings: Mapping[str, str] | None = None) -> None:
        self._settings = dict(settings or {})
        self._clients: dict[tuple[str, str], tuple[fs.FileSystem, str]] = {}

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        """The client for ``path``, and the path as that client spells it."""
        scheme, authority, rest = _split_uri(path)
        if scheme == "viewfs":
            return self.locate(_resolve_viewfs_path(self._settings, authority, rest))
        if (scheme, authority) not in self._clients:
            self._clients[scheme, authority] = self._connect(scheme, authority)
        client, prefix = self._clients[scheme, authority]
        return client, prefix.rstrip("/") + rest

    def info(self, path: str) -> fs.FileInfo:
        client, location = self.locate(path)
        return client.get_file_info(location)

    def entries(self, folder: str) -> Iterator[tuple[str, bool, fs.FileInfo | None]]:
        """Each name in a folder, whether it is a file, and what more the listing told; none if there is no folder.

        A mounted folder is read as the names are asked for. Of any other store, Arrow returns a folder at once.
        """
        client, location = self.locate(folder)
        if isinstance(client, fs.LocalFileSystem):
            with suppress(FileNotFoundError), os.scandir(location) as found:
                # A name that is not UTF-8 cannot be a value of a table. Spelled otherwise, it is simply not found.
                for entry in found:
                    yield os.fsencode(entry.name).decode(
                        errors="replace"
                    ), not entry.is_dir(), None
        else:
            found = client.get_file_info(
                fs.FileSelector(location, allow_not_found=True)
            )
            yield from ((info.base_name, info.is_file, info) for info in found)

    def create(self, path: str) -> NativeFile:
        """Open a file for writing bytes as they are, in a folder that is made if need be."""
        client, location = self.locate(path)
        client.create_dir(location.rpartition("/")[0])
        return client.open_output_stream(location, compression=None)

    def rename(self, path: str, target: str) -> None:
        """Rename a file within its file system, into a folder that is made if need be."""
        (client, location), (other, destination) = self.locate(path), self.locate(
            target
        )
        if other is not client:
            raise OSError(errno.EXDEV, f"No rename leads from {path} to {target}")
        client.create_dir(destination.rpartition("/")[0])
        client.move(location, destination)

    def _connect(self, scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
        if scheme in ("s3", "s3a", "s3n"):
            if options := _s3_options(self._settings, authority):
                return fs.S3FileSystem(**options), authority
            scheme = "s3"
        container, _, host = authority.partition("@")
        if scheme in ("abfs", "abfss") and (
            options := _azure_options(self._settings, host)
        ):
            return fs.AzureFileSystem(host.partition(".")[0], **options), container
        if scheme == "gs" and (options := _gcs_options(self._settings)):
            return fs.GcsFileSystem(**options), authority
        hdfs_settings = {
            name: value
            for name, value in self._settings.items()
            if name.startswith("dfs.")
        }
        if scheme == "hdfs" and hdfs_settings:
            return (
                fs.HadoopFileSystem(f"hdfs://{authority}", 0, extra_conf=hdfs_settings),
                "",
            )
        return fs.FileSystem.from_uri(f"{scheme}://{authority}/")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
