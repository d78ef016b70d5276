"""Tests that session storage settings propagate to the file clients used by tasks. All credentials are fake."""

from types import SimpleNamespace

import pytest

from lakedock.sources import clients, file_tasks, storage
from lakedock.sources.files import list_files
from tests.support import session_settings

SETTINGS = {
    "fs.s3a.endpoint": "store.example:9000",
    "fs.s3a.path.style.access": "true",
    "fs.s3a.connection.ssl.enabled": "false",
    "fs.s3a.access.key": "made-up-id",
    "fs.s3a.secret.key": "made-up-key",
    "fs.s3a.bucket.lake.secret.key": "made-up-lake-key",
}


@pytest.mark.parametrize(
    ("path", "root", "prefix", "expected"),
    [
        ("file:/lake/a b%.csv", "file:///", "/", "/lake/a b%.csv"),
        ("hdfs://node:8020/lake/a#1.csv", "hdfs://node:8020/", "/", "/lake/a#1.csv"),
        ("s3a://bucket/lake/a?.csv", "s3://bucket/", "bucket", "bucket/lake/a?.csv"),
    ],
)
def test_client_translates_hadoop_paths_for_arrow(
    monkeypatch, path, root, prefix, expected
):
    factory = SimpleNamespace(from_uri={root: ("client", prefix)}.__getitem__)
    monkeypatch.setattr(clients, "fs", SimpleNamespace(FileSystem=factory))
    assert clients.FileClient().locate(path) == ("client", expected)


def test_s3_endpoint_and_credentials_propagate_to_client(spark, monkeypatch):
    monkeypatch.setattr(clients, "fs", SimpleNamespace(S3FileSystem=dict))
    with session_settings(spark, SETTINGS):
        client = clients.FileClient(
            storage.get_hadoop_settings(spark, clients.HADOOP_CONF_PREFIXES)
        )
    options = {
        "access_key": "made-up-id",
        "secret_key": "made-up-lake-key",
        "endpoint_override": "store.example:9000",
        "scheme": "http",
        "force_virtual_addressing": False,
    }
    assert client.locate("s3a://lake/ingress/a.csv") == (options, "lake/ingress/a.csv")
    assert client.locate("s3a://other/a.csv")[0]["secret_key"] == "made-up-key"


@pytest.mark.parametrize(
    ("settings", "options"),
    [
        (
            {
                "account.key": "made-up-key",
                "account.key.shop.dfs.core.windows.net": "made-up-shop-key",
            },
            {"account_key": "made-up-shop-key"},
        ),
        (
            {"account.auth.type": "SAS", "sas.fixed.token": "sig=made-up"},
            {"sas_token": "?sig=made-up"},
        ),
        (
            {
                "account.auth.type": "OAuth",
                "account.key": "made-up-unused-key",
                "account.oauth2.client.id": "made-up-id",
                "account.oauth2.client.secret": "made-up-secret",
                "account.oauth2.client.endpoint": "https://login.example/made-up-tenant/oauth2/token",
            },
            {
                "client_id": "made-up-id",
                "client_secret": "made-up-secret",
                "tenant_id": "made-up-tenant",
            },
        ),
    ],
)
def test_azure_credentials_propagate_to_client(spark, monkeypatch, settings, options):
    monkeypatch.setattr(
        clients,
        "fs",
        SimpleNamespace(AzureFileSystem=lambda account, **kwargs: (account, kwargs)),
    )
    with session_settings(
        spark, {f"fs.azure.{name}": value for name, value in settings.items()}
    ):
        client = clients.FileClient(
            storage.get_hadoop_settings(spark, clients.HADOOP_CONF_PREFIXES)
        )
    assert client.locate("abfss://lake@shop.dfs.core.windows.net/in/a.csv") == (
        ("shop", options),
        "lake/in/a.csv",
    )


def test_gcs_settings_propagate_to_client(spark, monkeypatch):
    monkeypatch.setattr(clients, "fs", SimpleNamespace(GcsFileSystem=dict))
    settings = {
        "project.id": "shop",
        "auth.type": "UNAUTHENTICATED",
        "storage.root.url": "http://store.example:81/",
    }
    with session_settings(
        spark, {f"fs.gs.{name}": value for name, value in settings.items()}
    ):
        client = clients.FileClient(
            storage.get_hadoop_settings(spark, clients.HADOOP_CONF_PREFIXES)
        )
    options = {
        "project_id": "shop",
        "anonymous": True,
        "scheme": "http",
        "endpoint_override": "store.example:81",
    }
    assert client.locate("gs://lake/in/a.csv") == (options, "lake/in/a.csv")


def test_settings_propagate_to_tasks(spark, tmp_path, monkeypatch):
    captured_settings = []

    def capture_settings(func, schema, settings, rows_per_batch):
        captured_settings.append(settings)
        return lambda batches: batches

    monkeypatch.setattr(file_tasks, "for_each_row", capture_settings)
    with session_settings(spark, SETTINGS):
        list_files(spark, str(tmp_path))
    assert SETTINGS.items() <= captured_settings[0].items()
