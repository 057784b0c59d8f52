"""hushline: Spark jobs that decide whether a television broadcast is in an advertisement.

The library turns audio recordings and frequency/intensity text into tables of spectra,
frames and feature vectors, profiles signals, trains ad-versus-game classifiers with Spark ML,
and scores live capture streams into one mute decision per stream and time window.

Every operator is a function from DataFrame to DataFrame built on the DataFrame API, so
Catalyst plans it and it runs unchanged from a laptop to a large cluster. Jobs that read the
project's tables take the folder holding them as an argument; see ``hushline.plans``.
"""

__version__ = "0.1.0"


def _ship_udfs_by_value() -> None:
    # Python UDFs defined in this package are pickled with their code, so executors run them
    # without having the package installed.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_udfs_by_value()
