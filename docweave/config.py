"""Settings shared by the operators.

The values below fix the behaviour of the ingestion rules; they are kept in
one place so a deployment can override them with ``dataclasses.replace``.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# File extensions the pipeline ingests (matched on the lower-cased name).
SUPPORTED_EXTENSIONS = (".pdf", ".txt", ".md")
# Folders holding derived files; any path containing one is skipped.
EXCLUDED_FOLDERS = ("/paged_pdf/", "/paged_image/", "/tmp_images/")
# Name fragment marking page splits of another document.
PAGE_FRAGMENT = "_page_"
# Folder under the file area where extracted images are written.
IMAGE_FOLDER = "tmp_images"

# Ledger statuses, in pipeline order, plus the failure state.
STATUSES = ("PENDING", "PAGINATED", "EMBEDDED", "INDEXED", "ERROR")

# Characters stripped before measuring text length: exactly those for which
# Python's str.isspace() is true (ASCII controls 0x09-0x0D and 0x1C-0x1F,
# space, NEL, no-break space and the Unicode space separators).
WHITESPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())

# Java-regex patterns used by the column expressions.
EXTENSION_SUFFIX_RE = r"\.(pdf|txt|md)$"
IMAGE_REF_RE = r"(?d)!\[.*?\]\(.*?\)"
DATA_URI_RE = r"^data:image/[^;]+;base64,"
BASE64_NOISE_RE = r"[^A-Za-z0-9+/=]"
TOKEN_RE = r"[\p{L}\p{N}]+"

# Published processing prices: credits per 1,000 pages for parsing and OCR,
# credits per million tokens for embeddings, and dollars per credit.
LAYOUT_CREDITS_PER_1000_PAGES = 3.66
OCR_CREDITS_PER_1000_PAGES = 0.68
TEXT_EMBED_CREDITS_PER_1M_TOKENS = 0.03
IMAGE_EMBED_CREDITS_PER_1M_TOKENS = 0.06
USD_PER_CREDIT = 2.00

# Default clock for runs whose caller does not pass one.
DEFAULT_NOW = _dt.datetime(2026, 7, 1, 0, 0, 0)


@dataclass(frozen=True)
class Settings:
    """Tunable parameters of one deployment."""

    stage_prefix: str = "/stage/"
    scanned_threshold: int = 50
    min_image_bytes: int = 5000
    stored_text_chars: int = 50_000
    embed_text_chars: int = 8_000
    error_chars: int = 2_000
    warning_chars: int = 150
    text_dim: int = 768
    image_dim: int = 1024
    page_match: str = "literal"
    # Search parameters: BM25 constants, fusion constant and list depth.
    bm25_k1: float = 1.2
    bm25_b: float = 0.75
    rrf_k: int = 60
    fusion_depth: int = 100
    top_k: int = 5
    # Upper bound on rows broadcast to every task (queries, lookup tables).
    broadcast_rows: int = 200_000
    # Queries scored per pass of a dense scan; larger query sets run in blocks.
    query_block_rows: int = 4_096
    extensions: tuple = field(default=SUPPORTED_EXTENSIONS)
    excluded_folders: tuple = field(default=EXCLUDED_FOLDERS)


DEFAULT = Settings()
