"""Explicit schemas and readers for the input tables.

Nothing is inferred: every read passes its schema, so a column that changes
type upstream fails loudly instead of shifting results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "uploads": "path string, modified_at timestamp_ntz, length bigint, content binary",
    "layouts": "path string, pass int, layout_json string, error string, parsed_at timestamp_ntz",
    "ocr_results": "path string, ocr_json string, error string, ocr_at timestamp_ntz",
    "ingest_log": ("file_name string, file_size bigint, file_md5 string, source_type string, "
                   "status string, error_msg string, created_at timestamp_ntz, updated_at timestamp_ntz"),
    "usage_meter": ("path string, n_pages int, text_tokens bigint, image_tokens bigint, "
                    "metered_at timestamp_ntz"),
    "search_queries": "query_id bigint, query_text string, asked_at timestamp_ntz, user_ref string",
    "image_queries": "query_id bigint, image_base64 string, asked_at timestamp_ntz",
    "task_runs": ("run_id string, task_name string, scheduled_time timestamp_ntz, "
                  "query_start_time timestamp_ntz, completed_time timestamp_ntz, state string, "
                  "error_message string, attempt_number int"),
    "file_hashes": "file_name string, content_md5 string, hashed_at timestamp_ntz",
    "late_layouts": "path string, pass int, layout_json string, error string, parsed_at timestamp_ntz",
    "table_exports": "row_id bigint, table_name string, row_json string, exported_at timestamp_ntz",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, root).uploads``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
