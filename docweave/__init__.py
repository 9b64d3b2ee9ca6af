"""docweave: document ingestion and retrieval as Spark DataFrame jobs.

Files land in a file area; each run discovers the new or previously failed
ones, classifies them (plain text, digital, scanned or mixed PDF), extracts
text and images, embeds both, keeps a status ledger per file name and builds
keyword and vector search indexes.  Every step is a DataFrame -> DataFrame
operator, so Catalyst plans the whole run and the work scales with the cluster.
"""

__version__ = "0.1.0"


def _ship_functions_by_value() -> None:
    """Let Python workers run this package's UDFs even where it is not installed.

    cloudpickle normally pickles module functions by reference; registering
    the package pickles them by value, so executors need no copy of it.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()
