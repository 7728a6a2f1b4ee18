"""Jobs that validate incoming files and load them into tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.operators.relational import filter_by_label
from stargauge.plans.ratings import reconciliation
from stargauge.plans.ratings.audits import count_line_statuses, union_line_statuses
from stargauge.plans.reviews.cleaning import filter_valid_reviews
from stargauge.scratch import materialize
from stargauge.sources import lines
from stargauge.sources.files import Paths
from stargauge.sources.ledger import Reader, new_files
from stargauge.sources.reviews import read_review_csv
from stargauge.sources.versioned import VersionedTable

_PARSERS = {
    "movies": lines.parse_movie_lines,
    "ratings": lines.parse_rating_lines,
    "users": lines.parse_user_lines,
}


def load_ratings(
    table: VersionedTable,
    quarantine: VersionedTable,
    offered: Paths,
    read: Reader = lines.read_lines,
) -> int:
    """Append the valid lines of new files to ``table``, and all others to ``quarantine``.

    Returns the number of files loaded. A previously loaded file is skipped, or rejected if it
    has changed since.
    """
    files = new_files(table, offered)
    if not files and table.exists():
        return 0

    # Parse once for both tables, keeping the raw text only for rejected lines.
    rejected_text = F.when(F.col("status") != lines.OK, F.col("line"))
    parsed = lines.parse_rating_lines(files.read(read)).withColumn(
        "line", rejected_text
    )
    parsed = materialize(parsed, "parsed-lines")

    # Write the quarantine first. It has its own file ledger in case the run stops between writes.
    pending_files = files.missing_from(quarantine)
    if pending_files or not quarantine.exists():
        rejected = lines.select_rejected_lines(
            parsed, (lines.BLANK, lines.SHORT, lines.BAD_NUMBER)
        )
        quarantine.append(pending_files.own(rejected), pending_files.files)
    table.append(lines.records(parsed), files.files)
    return len(files)


def load_review_files(table: VersionedTable, offered: Paths) -> int:
    """Append the valid records of new CSV files to ``table``; return the number of files."""
    files = new_files(table, offered)
    if files or not table.exists():
        table.append(filter_valid_reviews(files.read(read_review_csv)), files.files)
    return len(files)


def audit_delivery(
    delivery: Mapping[str, DataFrame], quarantine: VersionedTable
) -> DataFrame:
    """Count each file's lines by status, and quarantine the short and unparseable ones.

    ``delivery`` maps any of ``movies``, ``ratings`` and ``users`` to its raw lines.
    """
    statuses = union_line_statuses(
        {name: _PARSERS[name](df) for name, df in delivery.items()}
    )
    quarantine.replace(
        filter_by_label(statuses, "status", lines.SHORT, lines.BAD_NUMBER)
    )
    return count_line_statuses(statuses)


def reconcile_delivery(
    delivery: Mapping[str, DataFrame],
    stored: Mapping[str, DataFrame],
    doubtful: VersionedTable,
) -> DataFrame:
    """Count the new, resent, replacement and outdated votes and unknown ids per rating file.

    ``delivery`` maps ``ratings``, and optionally ``movies`` and ``users``, to its raw lines, and
    ``stored`` maps all three to their tables, which are not modified. An id is known if it appears
    in a stored table or on a valid incoming line. ``doubtful`` is overwritten with the votes that
    are outdated or reference an unknown id.
    """

    def known_ids(source: str, key: str) -> DataFrame:
        stored_ids = stored[source].select(key)
        if source not in delivery:
            return stored_ids
        return stored_ids.union(
            lines.records(_PARSERS[source](delivery[source])).select(key)
        )

    valid_lines = filter_by_label(
        lines.parse_rating_lines(delivery["ratings"]), "status", lines.OK
    )
    votes = materialize(valid_lines.drop("line", "status"), "delivered-votes")
    reconciled = reconciliation.reconcile_votes(
        votes,
        stored["ratings"],
        known_ids("users", "user_id"),
        known_ids("movies", "movie_id"),
    )
    reconciled = materialize(reconciled, "reconciled-votes")
    doubtful.replace(reconciliation.doubtful_votes(reconciled))
    return reconciliation.count_outcomes(reconciled)
