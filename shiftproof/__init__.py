"""Migrate tables between systems with Spark and validate the target against the source."""

from shiftproof.operators.differences import key_differences
from shiftproof.operators.mapping import ColumnMapping
from shiftproof.operators.pairs import TablePair
from shiftproof.operators.reconcile import pair_checks
from shiftproof.plans.loading import LoadFailed, load_table
from shiftproof.plans.migration import migrate
from shiftproof.plans.spec import LoadMode, MigrationPlan, TablePlan
from shiftproof.plans.validation import reconcile_tables
from shiftproof.session import build_session
from shiftproof.sources.folder import Folder
from shiftproof.sources.interfaces import ForeignKey
from shiftproof.sources.jdbc import Database
from shiftproof.sources.warehouse import Warehouse

__all__ = [
    "ColumnMapping",
    "Database",
    "Folder",
    "ForeignKey",
    "LoadFailed",
    "LoadMode",
    "MigrationPlan",
    "TablePair",
    "TablePlan",
    "Warehouse",
    "build_session",
    "key_differences",
    "load_table",
    "migrate",
    "pair_checks",
    "reconcile_tables",
]
