"""oriel: Spark DataFrame jobs for five machine-learning pipelines.

Topic classification of news articles, family classification of disassembled
samples, outcome prediction for customer activities, image classification and
cell-region finding in imaging movies, each written as lazy DataFrame plans
that Catalyst and adaptive query execution run on any cluster size.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]


def _ship_by_value() -> None:
    """Serialise this package's functions by value when Spark ships Python
    functions to workers, so executors need not have the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
