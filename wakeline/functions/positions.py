"""Ordering of changes by log position.

Late arrivals and clock skew make timestamps unreliable, so changes are ordered by database log position. Every
change carries ``seq``, a struct of ``(stage, file_no, pos, row_no, origin, tie)`` that sorts in that order.
``stage`` sorts previously stored data first, then snapshots that predate the log, then the log itself. At the same
position, ``origin`` sorts snapshot rows by table name and ahead of logged changes. ``tie`` is the tiebreaker:
arrival order for delivered records, and the key for snapshot rows.
"""

from typing import NamedTuple

from wakeline.functions.quoting import sql_literal

LOG_STAGE = 0
BEFORE_LOG_STAGE = -1
STORED_STAGE = -(2**31)
MIN_TIEBREAKER = -(2**63)

POSITION_TYPE = "struct<file_no:bigint,pos:bigint,row_no:bigint>"
SEQ_TYPE = (
    "struct<stage:int,file_no:bigint,pos:bigint,row_no:bigint,origin:string,tie:bigint>"
)

_IN_SNAPSHOT, _LOGGED = "0", "1"
# Human-readable label for a row's origin, derived from ``seq``.
ORIGIN = f"CASE WHEN seq.stage = {STORED_STAGE} THEN 'stored' WHEN seq.origin = '{_LOGGED}' THEN 'log' ELSE 'snapshot' END"
POSITION = "struct(seq.file_no, seq.pos, seq.row_no)"

# A 16 MiB log file segment: small enough for one task, while keeping the segment count manageable at petabyte scale.
LOG_SEGMENT = "struct(seq.stage, seq.file_no, shiftright(seq.pos, 24) AS block)"


class Position(NamedTuple):
    """A database log position: file number, byte offset, and row index within the event."""

    file_no: int
    pos: int = 0
    row_no: int = 0

    def sql(self) -> str:
        """Return a SQL struct literal that can be compared with ``POSITION``."""
        return f"named_struct('file_no', {self.file_no:d}L, 'pos', {self.pos:d}L, 'row_no', {self.row_no:d}L)"


SNAPSHOT_POSITION = Position(0, 0, -1)


def make_seq(
    stage: int,
    file_no: str | int,
    pos: str | int,
    row_no: str | int,
    tiebreaker: str | int,
    snapshot_of: str | None = None,
) -> str:
    """Build a ``seq`` struct from integers or SQL expressions. ``snapshot_of`` is the table name for snapshot rows."""
    origin = sql_literal(_LOGGED if snapshot_of is None else _IN_SNAPSHOT + snapshot_of)
    return f"CAST(struct({stage}, {file_no}, {pos}, {row_no}, {origin}, {tiebreaker}) AS {SEQ_TYPE})"
