"""Images of mixed documents: explode, decode, filter, embed and write.

Positions are assigned before any filtering, so gaps in ``image_index``
show which entries were dropped.  Exploded rows are repartitioned before
decoding so one image-heavy document does not pin a single task.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave import config
from docweave.functions import binary as B
from docweave.functions import layout as L
from docweave.functions import names

# File systems take no longer names, in bytes; object stores and listings do.
MAX_NAME_BYTES = 255


def explode_images(docs: DataFrame) -> DataFrame:
    """One row per usable image entry of ``images`` (array<variant>).

    String entries are parsed as JSON and dropped when that fails.  Objects
    with a missing, null or empty ``image_base64`` are dropped.  Other
    entries (numbers, arrays, JSON null) stay with ``is_object`` false so that
    they can be reported.  Keeps every input column except ``images``.
    """
    keep = [c for c in docs.columns if c != "images"]
    e = docs.select(*keep, F.posexplode("images").alias("image_index", "entry"))
    e = e.withColumn("_k", L.kind(F.col("entry")))
    # A string entry is parsed as JSON; one that is not JSON is dropped.
    e = e.withColumn("entry", F.when(F.col("_k") == "STRING", F.try_parse_json(L.as_text(F.col("entry"))))
                     .otherwise(F.col("entry")))
    e = e.filter(F.col("entry").isNotNull())
    e = e.withColumn("is_object", F.coalesce(L.kind(F.col("entry")) == "OBJECT", F.lit(False)))
    e = e.withColumn("image_base64", F.when(F.col("is_object"),
                                            L.as_text(L.member(F.col("entry"), "image_base64"))))
    e = e.filter(~F.col("is_object") | (F.coalesce(F.length("image_base64"), F.lit(0)) > 0))
    return e.select(*keep, F.col("image_index").cast("int"), "image_base64", "is_object")


def decode_images(images: DataFrame) -> DataFrame:
    """Add ``image_bytes``, ``n_bytes`` and ``error`` (NULL when decoded).

    The data-URI prefix and non-alphabet characters are removed first; a
    cleaned length that is not a multiple of 4 is an error.
    """
    clean = F.transform(F.array("image_base64"), B.clean_base64)
    # A row for each list entry, of which there is one: a filter on plain columns would decode again for each mention.
    decoded = F.inline(F.transform(clean, lambda c: F.struct(
        F.when(~F.col("is_object"), F.lit("image entry is not an object")).otherwise(B.decode_error(c)).alias("error"),
        B.decode_base64(c).alias("image_bytes"))))
    out = images.select("*", decoded).withColumn("image_bytes", F.when(F.col("error").isNull(), F.col("image_bytes")))
    return out.withColumn("n_bytes", F.octet_length("image_bytes").cast("int"))


def filter_small_images(images: DataFrame, min_bytes: int = config.DEFAULT.min_image_bytes) -> DataFrame:
    """Keep decoded images of at least ``min_bytes`` bytes."""
    return images.filter(F.col("n_bytes") >= min_bytes)


def extract_images(mixed: DataFrame, settings: config.Settings = config.DEFAULT) -> DataFrame:
    """Decoded images of usable MIXED rows (``file_name, path, images``).

    One row per entry that is kept (at least ``min_image_bytes``) or that
    failed to decode; failures carry a ``warning`` of at most
    ``warning_chars`` characters naming the reason.  Small images, empty
    payloads and unparsable strings give no row.
    """
    usable = mixed.filter(~F.col("failed") & F.col("images").isNotNull()) \
        .select("file_name", "path", "images")
    exploded = explode_images(usable)
    decoded = decode_images(exploded.repartition("file_name", "image_index"))
    warning = F.substring(F.format_string("%s (entry %d of %s)", F.col("error"),
                                          F.col("image_index"), F.col("file_name")), 1, settings.warning_chars)
    rows = decoded.filter(F.col("error").isNotNull() | (F.col("n_bytes") >= settings.min_image_bytes))
    return rows.select("file_name", "path", "image_index", "n_bytes",
                       F.when(F.col("error").isNotNull(), warning).alias("warning"), "image_bytes")


def collect_image_warnings(extracted: DataFrame) -> DataFrame:
    """Images skipped with a reason; their documents still succeed."""
    return extracted.filter(F.col("warning").isNotNull()).select("file_name", "image_index", "warning")


def image_yield(mixed: DataFrame, extracted: DataFrame) -> DataFrame:
    """Per usable mixed document: entries, kept, warned and silently dropped."""
    counts = (extracted.groupBy("file_name")
              .agg(F.count(F.when(F.col("warning").isNull(), 1)).alias("n_kept"),
                   F.count(F.when(F.col("warning").isNotNull(), 1)).alias("n_warned")))
    base = mixed.filter(~F.col("failed")).select("file_name", F.col("n_image_entries").alias("n_entries"))
    j = base.join(counts, "file_name", "left")
    kept = F.coalesce(F.col("n_kept"), F.lit(0)).cast("bigint")
    warned = F.coalesce(F.col("n_warned"), F.lit(0)).cast("bigint")
    return j.select("file_name", F.col("n_entries").cast("int"), kept.alias("n_kept"),
                    warned.alias("n_warned"), (F.col("n_entries") - kept - warned).alias("n_dropped"))


def image_paths(kept: DataFrame, folder: str = config.IMAGE_FOLDER) -> DataFrame:
    """Add ``image_path``: ``{folder}/{doc_page_key}_img_{index}.png`` whatever the format."""
    return kept.withColumn("image_path", F.format_string(
        "%s/%s_img_%d.png", F.lit(folder), names.document_key("file_name"), F.col("image_index")))


def stored_path(image_path: str) -> str:
    """Where under the root the file of ``image_path`` lies.

    That is the path itself, unless its last part has more than ``MAX_NAME_BYTES`` bytes:
    then the name is cut and ends in a digest of the whole, so that different paths stay apart.
    """
    folder, _, name = image_path.rpartition("/")
    if len(name.encode()) <= MAX_NAME_BYTES:
        return image_path
    end = f"_{hashlib.sha256(name.encode()).hexdigest()}.png"
    return f"{folder}/{name.encode()[:MAX_NAME_BYTES - len(end)].decode(errors='ignore')}{end}"


def write_image_files(kept: DataFrame, root: str) -> DataFrame:
    """Write each kept image's bytes under ``root`` and return the manifest.

    The writes happen on executors (``mapInPandas``), each file overwritten
    whole, so a retried task rewrites identical files.  Returns
    ``file_name, image_index, image_path, n_bytes`` with paths relative to root;
    :func:`stored_path` tells where files with very long names lie.
    """
    from urllib.parse import urlsplit

    import pyarrow.fs as pafs

    rows = image_paths(kept).select("file_name", "image_index", "image_path", "image_bytes")
    base = root.rstrip("/")

    def write(batches):
        import pandas as pd

        # Hadoop writes local URIs with one slash, which Arrow does not take.
        local = not urlsplit(base).scheme or base.startswith("file:")
        fs, prefix = (pafs.LocalFileSystem(), urlsplit(base).path) if local else pafs.FileSystem.from_uri(base)
        made = set()
        for pdf in batches:
            sizes = []
            for rel, data in zip(pdf["image_path"], pdf["image_bytes"]):
                target = f"{prefix}/{stored_path(rel)}"
                parent = target.rsplit("/", 1)[0]
                if parent not in made:
                    fs.create_dir(parent, recursive=True)
                    made.add(parent)
                with fs.open_output_stream(target) as out:
                    out.write(bytes(data))
                sizes.append(len(data))
            yield pd.DataFrame({"file_name": pdf["file_name"], "image_index": pdf["image_index"],
                                "image_path": pdf["image_path"],
                                "n_bytes": pd.Series(sizes, dtype="int32")})

    return rows.mapInPandas(write, "file_name string, image_index int, image_path string, n_bytes int")
