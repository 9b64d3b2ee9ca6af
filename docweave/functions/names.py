"""File-name rules: basename, eligibility, document keys and routing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docweave import config


def basename(path: str | Column = "path") -> Column:
    """The last '/' segment of a path, unchanged (case, spaces, Unicode kept)."""
    return F.split_part(_col(path), F.lit("/"), F.lit(-1))


def has_supported_extension(file_name: str | Column = "file_name",
                            extensions=config.SUPPORTED_EXTENSIONS) -> Column:
    lowered = F.lower(_col(file_name))
    cond = F.lit(False)
    for ext in extensions:
        cond = cond | lowered.endswith(ext)
    return cond


def outside_derived_folders(path: str | Column = "path",
                            folders=config.EXCLUDED_FOLDERS) -> Column:
    cond = F.lit(True)
    for folder in folders:
        cond = cond & ~_col(path).contains(folder)
    return cond


def not_page_fragment(file_name: str | Column = "file_name", page_match: str = "literal") -> Column:
    """True unless the name holds the page-split fragment.

    ``literal`` matches ``_page_`` exactly; ``like`` treats each ``_`` as a
    one-character wildcard, the SQL LIKE reading of the same pattern.
    """
    name = _col(file_name)
    if page_match == "literal":
        return ~name.contains(config.PAGE_FRAGMENT)
    if page_match == "like":
        return ~name.like("%" + config.PAGE_FRAGMENT + "%")
    raise ValueError(f"page_match must be 'literal' or 'like', not {page_match!r}")


def is_eligible(path: str | Column = "path", file_name: str | Column = "file_name",
                page_match: str = "literal", settings: config.Settings = config.DEFAULT) -> Column:
    return (has_supported_extension(file_name, settings.extensions)
            & outside_derived_folders(path, settings.excluded_folders)
            & not_page_fragment(file_name, page_match))


def document_key(file_name: str | Column = "file_name") -> Column:
    """The name without one trailing lower-case .pdf/.txt/.md; other cases keep it."""
    return F.regexp_replace(_col(file_name), config.EXTENSION_SUFFIX_RE, "")


def route(file_name: str | Column = "file_name") -> Column:
    """'pdf' for PDFs, 'text' for text and markdown files, ignoring case."""
    lowered = F.lower(_col(file_name))
    return (F.when(lowered.endswith(".pdf"), F.lit("pdf"))
            .when(lowered.endswith(".txt") | lowered.endswith(".md"), F.lit("text")))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
