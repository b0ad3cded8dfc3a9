"""The record layers that the analyses share.

  classified lines  - every non-blank line of the lines table, judged by the typed reader
  accepted records  - accepted lines in the 27-column flat layout plus lineage
  snapshot records  - one accepted record per (snapshot_date, link): the copy with the latest
                      landed_at, then the highest line_no

The per-link choice is a grouped `max_by`, which Spark combines map-side before the shuffle, so a
link repeated many times costs no more than a link seen once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.operators.lines import deal_lines, parse_typed
from snaplake.operators.project import project_record
from snaplake.registry import EPOCH, FLAT_COLUMNS, KIND_STATEMENT, NO_DATA

LINEAGE = ["snapshot_date", "source_file", "line_no", "landed_at"]
EXTRAS = ["natures_of_control", "statement"]


def classified_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with `reason` (null when accepted), `company_number` and typed `data`."""
    return parse_typed(deal_lines(lines))


def accepted_flat(classified: DataFrame) -> DataFrame:
    """Accepted lines as 27 flat columns with defaults, plus lineage and the line's lists.

    Extra columns: natures_of_control (the record's list) and statement (data.statement text).
    """
    accepted = classified.where(F.col("reason").isNull()).withColumns(
        {
            "natures_of_control": F.col("data.natures_of_control"),
            "statement": F.col("data.statement"),
        }
    )
    keep = [c for c in LINEAGE + EXTRAS if c in accepted.columns]
    return project_record(accepted, keep=keep, validated=True)


def latest_per_link(flat: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (snapshot_date, link): the copy with the latest landed_at, then highest line_no.

    Rows whose link is 'No data provided' are left out. `columns` names what the caller needs beside
    snapshot_date and link: Spark can't drop unused fields of the chosen copy by itself, so only these
    are shuffled. Without it, every column is kept.
    """
    rest = [c for c in columns or flat.columns if c not in ("snapshot_date", "link")]
    best = F.max_by(F.struct(*rest), F.struct("landed_at", "line_no")).alias("_best")
    # Partitioned by link alone: that clusters (snapshot_date, link) for this choice and leaves the
    # records ready for every later step keyed by link (history per link, latest record per link),
    # which then needs no shuffle of its own. A link is one controller, so no partition is hot.
    out = (
        flat.where(F.col("link") != NO_DATA)
        .repartition("link")
        .groupBy("snapshot_date", "link")
        .agg(best)
        .select("snapshot_date", "link", "_best.*")
    )
    order = [c for c in FLAT_COLUMNS] + [c for c in flat.columns if c not in FLAT_COLUMNS]
    return out.select(*[c for c in order if c in out.columns])


def snapshot_records(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Snapshot records of a lines table (see module docstring), with `columns` or all of them."""
    return latest_per_link(accepted_flat(classified_lines(lines)), columns)


def has_snapshot_records(lines: DataFrame) -> bool:
    """True when some line yields a snapshot record (accepted, link not 'No data provided').

    Checked before the per-link grouping and without spreading the input, so the probe reads lines
    only until it meets the first such line and needs no shuffle.
    """
    return not accepted_flat(parse_typed(lines)).where(F.col("link") != NO_DATA).isEmpty()


def latest_snapshot_date(lines: DataFrame):
    """The latest snapshot date of the lines that has at least one snapshot record, or None.

    The distinct dates are one per delivered snapshot (a few dozen a year), read from the single
    date column; the probe of each candidate, newest first, normally stops at the first.
    """
    dates = sorted((r[0] for r in lines.select("snapshot_date").distinct().collect() if r[0] is not None), reverse=True)
    for d in dates:
        if has_snapshot_records(lines.where(F.col("snapshot_date") == F.lit(d))):
            return d
    return None


def latest_snapshot_records(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Snapshot records of the latest snapshot only, with `columns` or all of them.

    The date filter is applied to the lines before parsing, so it reaches the Parquet scan and
    only that snapshot's lines are read and parsed.
    """
    d = latest_snapshot_date(lines)
    if d is None:
        return snapshot_records(lines.where(F.lit(False)), columns)
    return snapshot_records(lines.where(F.col("snapshot_date") == F.lit(d)), columns)


# What `is_active` reads.
ACTIVITY = ["kind", "ceased", "ceased_on"]


def is_active() -> Column:
    """Active: not a statement, not flagged ceased, and no cessation date."""
    return (F.col("kind") != KIND_STATEMENT) & ~F.col("ceased") & (F.col("ceased_on") == F.lit(EPOCH))
