"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The date an open history version expires on.
OPEN_END = "9999-12-31"

# A leading UTF-8 byte-order mark, as decoded text.
BOM = "\ufeff"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: str | Column) -> Column:
    """Case- and trailing-space-insensitive form of a catalog literal.

    Catalog values such as constraint and table types are compared the way a
    case-insensitive server collation compares them: 'PRIMARY KEY', 'Primary Key' and
    'primary key  ' are one value.
    """
    return F.lower(F.rtrim(col(c)))


def trim_space(c: str | Column) -> Column:
    """Remove white space (not only blanks) at both ends."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def normalized_category(c: str | Column) -> Column:
    """Log category trimmed of white space and lower-cased; NULL stays NULL."""
    return F.lower(trim_space(c))


def presence_flag(c: str | Column) -> Column:
    """'Y' when the value is present, 'N' when it is NULL."""
    return F.when(col(c).isNull(), F.lit("N")).otherwise(F.lit("Y"))


def bool_flag(c: str | Column) -> Column:
    """'Y' for true, 'N' for false or NULL."""
    return F.when(col(c), F.lit("Y")).otherwise(F.lit("N"))


def bounded_string(c: str | Column, n: int) -> Column:
    """A string cut to at most ``n`` characters, as a bounded character type stores it."""
    return F.substring(col(c), 1, n)


def starts_with_ignoring_case(c: str | Column, prefix: str) -> Column:
    """True when the text begins with ``prefix``, ignoring case."""
    return F.startswith(F.lower(col(c)), F.lit(prefix.lower()))


def strip_bom(c: str | Column) -> Column:
    """Remove one leading byte-order mark."""
    return F.regexp_replace(col(c), "^" + BOM, "")


def open_end() -> Column:
    return F.lit(OPEN_END).cast("date")


def is_open(c: str | Column = "row_expiration_date") -> Column:
    """An open history version: it expires on the sentinel date."""
    return col(c) == open_end()


def run_date(as_of=None) -> Column:
    """The audit date of a run: ``as_of`` if given, else today's date."""
    return F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")


def new_id() -> Column:
    """A random 36-character UUID per row."""
    return F.expr("uuid()")


def concat_path(*parts: str | Column) -> Column:
    """Plain text concatenation; a NULL part makes the result NULL."""
    return F.concat(*[p if isinstance(p, Column) else F.lit(p) for p in parts])


def all_not_null(columns: list[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def differs(a: Column, b: Column, null_safe: bool) -> Column:
    """Whether two values differ.

    Without ``null_safe`` a change to or from NULL is not a difference, the way ``!=``
    behaves under three-valued logic; the result is never NULL.
    """
    if null_safe:
        return ~a.eqNullSafe(b)
    return F.coalesce(a != b, F.lit(False))


def path_parts(path: str | Column, root_pattern: str, separator: str = "\\") -> dict:
    """Relative name, base name and extension of a file path below a root.

    ``root_pattern`` is a regular expression matching everything up to and including the
    root folder's trailing slash. The relative name uses ``separator`` between folders;
    the extension is what follows the last dot of the file name, without the dot.
    """
    relative = F.regexp_replace(col(path), root_pattern, "")
    name = F.regexp_extract(relative, r"([^/]*)$", 1)
    return {"full_name": F.replace(relative, F.lit("/"), F.lit(separator)),
            "base_name": F.regexp_extract(name, r"^(.*)\.[^.]*$", 1),
            "extension": F.regexp_extract(name, r"\.([^.]*)$", 1)}
