"""Append-only journals of the deliveries a stream has received."""

from __future__ import annotations

from riskloom.sources.tables import Table


def journal_table(feed: Table, target: Table) -> Table:
    """Define the day-partitioned journal of a feed's deliveries for the stream writing ``target``.

    A batch replayed after a failure is appended twice, which is equivalent to a resend.
    """
    columns = {"load_id": "bigint", **feed.columns}
    return Table(
        f"{target.name}_{feed.name}", columns, (*feed.key, "load_id"), grain="day"
    )
