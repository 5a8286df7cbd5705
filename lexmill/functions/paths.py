"""Expressions over slash-separated storage paths. All comparisons are literal."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_name(path: Column) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Return the path up to and including its last slash, or an empty string if it has none."""
    return F.left(path, F.length(path) - F.length(base_name(path)))


def depth(path: Column) -> Column:
    """Count the slashes in the path."""
    return F.length(path) - F.length(F.replace(path, F.lit("/")))


def is_file(path: Column) -> Column:
    """Return whether the path is a file. Object store directory markers end in a slash."""
    return ~path.endswith("/")


def ensure_trailing_slash(path: Column) -> Column:
    """Append a trailing slash if the path has none."""
    return F.when(is_file(path), F.concat(path, F.lit("/"))).otherwise(path)


def below(path: Column, prefix: Column | str) -> Column:
    """Return the path relative to `prefix`, or null if it does not start with `prefix`."""
    return F.when(path.startswith(prefix), F.substr(path, F.length(F.lit(prefix)) + 1))


def rebase_path(
    path: Column, old_prefix: Column | str, new_prefix: Column | str
) -> Column:
    """Replace the leading `old_prefix` with `new_prefix`, leaving later occurrences unchanged."""
    return F.concat(F.lit(new_prefix), below(path, old_prefix))


def flatten_path(path: Column, folder: Column | str) -> Column:
    """Put the path's base name directly under `folder`."""
    return F.concat(F.lit(folder), base_name(path))


def first_folder(path: Column, prefix: str) -> Column:
    """Return the name of the first folder under `prefix`, or null if there is none."""
    return F.nullif(F.regexp_extract(below(path, prefix), "^([^/]+)/", 1), F.lit(""))


def tier_folder(prefix: str, tier: Column) -> Column:
    """Return a tier's folder path, with a trailing slash."""
    return F.concat(F.lit(prefix), tier.cast("string"), F.lit("/"))


def percent_decode(path: Column) -> Column:
    """Percent-decode a URI path. Plus signs are preserved, as they encode spaces only in forms."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
