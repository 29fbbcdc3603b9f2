"""Resolve the name of a reference SQL query to its `(spark, data_dir)` report function."""

from collections.abc import Callable

from loadledger.analysis import reports
from loadledger.metrics import history, snapshots
from loadledger.plans import relational_export, repair, schedule
from loadledger.repository import archive
from loadledger.streaming import filing

_MODULES_BY_PREFIX = {
    "history_": [history],
    "repository_": [archive, repair],
    "stream_": [filing],
    "": [snapshots, reports, relational_export, schedule],
}


def get_report(name: str) -> Callable:
    prefix = next(prefix for prefix in _MODULES_BY_PREFIX if name.startswith(prefix))
    func_name = name.removeprefix(prefix)
    return next(
        getattr(module, func_name)
        for module in _MODULES_BY_PREFIX[prefix]
        if hasattr(module, func_name)
    )
