"""Track which loads of the published sources a derived table has processed.

Each table write is labelled with the latest write number of every source it was built from. Data and label are committed
atomically, so incremental updates can be interrupted, retried or skipped for any number of loads and still resume.
"""

import re

from tallyloom.sources.stored import VersionedTable
from tallyloom.sources.warehouse import AppendableTable


def build_progress_label(*sources: AppendableTable) -> str:
    """Build the progress label for a table that is up to date with the latest version of every source."""
    return "through" + "".join(f"-{source.latest().number}" for source in sources)


def get_pending_loads(
    table: VersionedTable, *sources: AppendableTable
) -> list[list[str]] | None:
    """Return, for each source, the loads that the table has not yet processed, oldest first.

    Returns None if progress is unknown: the table is missing, another job wrote it, or a source was since replaced.
    """
    label_match = re.fullmatch(
        "through" + r"-(\d+)" * len(sources), table.label() or ""
    )
    if not label_match:
        return None
    pending_loads = [
        source.loads_after(int(version))
        for source, version in zip(sources, label_match.groups(), strict=True)
    ]
    return None if None in pending_loads else pending_loads
