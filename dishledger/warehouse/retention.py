"""Identify obsolete warehouse directories. Deleting them is left to the warehouse's operators."""

from dishledger.storage.files import Folder
from dishledger.storage.table import Table


def list_obsolete_load_paths(table: Table) -> list[str]:
    """Return the paths of a table's compacted or abandoned loads, excluding loads that may still be running."""
    root = Folder(table.spark, table.path)
    last_load_no = table.last_load_no()
    load_dirs = [
        name for name in root.names("load-*") if int(name.split("-")[1]) <= last_load_no
    ]
    outcome_dirs = {
        f"{load_dir}/{outcome}"
        for load_dir in load_dirs
        for outcome in root.names(f"{load_dir}/outcome=*")
    }
    return [
        f"{table.path}/{folder}" for folder in sorted(outcome_dirs - table.folders())
    ]
