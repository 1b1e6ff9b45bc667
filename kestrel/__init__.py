"""kestrel: a Spark-native quality platform for job-posting data.

Raw search-API pages become Bronze records, Bronze becomes validated and
deduplicated Silver with a quarantine for rejects, Silver is aggregated into
Gold reporting tables, and every Silver row is scored by three layers (weighted
rules, embedding near-duplicates and a language-model judge).  Low scorers are
routed back to a reprocessing queue with an audit trail.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can push filters and prune columns into the scans.
Python runs inside tasks only where a model or a dense block product is needed.
"""

__version__ = "0.1.0"


def _ship_with_closures() -> None:
    """Pickle this package's functions by value inside Python UDFs.

    Executors then run the pandas UDFs without having the package
    installed; a deployment that ships it with ``--py-files`` loses nothing.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_closures()
