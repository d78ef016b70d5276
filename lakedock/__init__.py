"""Lakedock: ingest, validate and monitor product-catalog deliveries in a data lake with Spark."""

from lakedock.functions.rules import has_image, required
from lakedock.operators.reconcile import ReconciliationError
from lakedock.operators.split import split, split_cached, with_flag
from lakedock.plans.batch import ingest_batch, preview_launch
from lakedock.plans.changes import changes_since
from lakedock.plans.cleanup import clean_lake, stale_work_folders
from lakedock.plans.deliveries import publish_rows, read_sides, read_zone
from lakedock.plans.evolving import EvolvingTable
from lakedock.plans.lake import Lake
from lakedock.plans.replay import replay_archive
from lakedock.plans.restore import lake_versions, restore_lake
from lakedock.plans.rule_change import change_rule, roll_back, rules_in_force
from lakedock.plans.single_file import convert, ingest_file, ingest_file_flagged
from lakedock.plans.small_files import compact_lake
from lakedock.plans.transfer import transfer_archive
from lakedock.plans.withdrawal import withdraw, withdrawals
from lakedock.sources.feeds import SPREADSHEET_FEED, Feed
from lakedock.sources.lone_files import read_delivery
from lakedock.sources.readers import read_csv, read_parquet
from lakedock.sources.sinks import Layout, write_csv, write_parquet
from lakedock.streaming.ingest import start_ingest

__all__ = [
    "SPREADSHEET_FEED",
    "EvolvingTable",
    "Feed",
    "Lake",
    "Layout",
    "ReconciliationError",
    "change_rule",
    "changes_since",
    "clean_lake",
    "compact_lake",
    "convert",
    "has_image",
    "ingest_batch",
    "ingest_file",
    "ingest_file_flagged",
    "lake_versions",
    "preview_launch",
    "publish_rows",
    "read_csv",
    "read_delivery",
    "read_parquet",
    "read_sides",
    "read_zone",
    "replay_archive",
    "required",
    "restore_lake",
    "roll_back",
    "rules_in_force",
    "split",
    "split_cached",
    "stale_work_folders",
    "start_ingest",
    "transfer_archive",
    "with_flag",
    "withdraw",
    "withdrawals",
    "write_csv",
    "write_parquet",
]
