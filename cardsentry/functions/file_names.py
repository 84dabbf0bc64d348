"""Naming convention for drop files: ``<stem>_DDMMYYYY.<extension>``, in any folder."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    regexp_extract,
    regexp_replace,
    substring_index,
)

from cardsentry.schemas import (
    DATE,
    DROP_BLACKLIST,
    DROP_TERMINALS,
    DROP_TRANSACTIONS,
    Feed,
)

# Stem and extension of each feed's files.
FILE_NAMES = {
    DROP_TRANSACTIONS: ("transactions", "txt"),
    DROP_TERMINALS: ("terminals", "xlsx"),
    DROP_BLACKLIST: ("passport_blacklist", "xlsx"),
}
FILE_DATE_PATTERN = "[0-9]{4}(?!0000)[0-9]{4}"


def is_drop_file(path: Column, *feeds: Feed) -> Column:
    """Check that the file name exactly matches one of the feeds' patterns and has a valid date."""
    patterns = (
        rf"{stem}_{FILE_DATE_PATTERN}\.{ext}"
        for stem, ext in map(FILE_NAMES.get, feeds)
    )
    return (
        path.rlike(rf"(?:\A|/)(?:{'|'.join(patterns)})\z") & file_date(path).isNotNull()
    )


def file_date(path: Column) -> Column:
    """Extract the batch date from a drop file's name. Avoids a regex because it runs per row."""
    suffix = substring_index(path, "_", -1)
    day = suffix.substr(1, 2)
    month = suffix.substr(3, 2)
    year = suffix.substr(5, 4)
    return concat_ws("-", year, month, day).try_cast(DATE)


def parent_folder(path: Column) -> Column:
    """Return the path before the last slash, or an empty string if there is no slash."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def backup_path(path: Column) -> Column:
    """Where a processed file is kept: ``a/x.txt`` goes to ``a/archive/xfinished.txt.backup``."""
    return regexp_replace(path, r"([^/]+)(\.[a-z]+)\z", "archive/$1finished$2.backup")
