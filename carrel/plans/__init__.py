"""Named jobs over a folder of tables, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import importlib

_MODULES = ("reads", "booking", "admin", "audits", "insights", "lifecycle", "streams")


def catalog() -> dict:
    """Every public job of the plan modules by name (functions taking ``spark, root``)."""
    jobs = {}
    for name in _MODULES:
        module = importlib.import_module(f"{__name__}.{name}")
        for attr in dir(module):
            fn = getattr(module, attr)
            code = getattr(fn, "__code__", None)
            if (code is not None and getattr(fn, "__module__", None) == module.__name__
                    and not attr.startswith("_")
                    and code.co_varnames[:2] == ("spark", "root")
                    and code.co_argcount - len(fn.__defaults__ or ()) == 2
                    and fn.__annotations__.get("return") == "DataFrame"):
                jobs[attr] = fn
    return jobs


def writers() -> dict:
    """Every writing job ``run_*(spark, root, target)`` of the plan modules by name."""
    jobs = {}
    for name in _MODULES:
        module = importlib.import_module(f"{__name__}.{name}")
        for attr in dir(module):
            fn = getattr(module, attr)
            code = getattr(fn, "__code__", None)
            if (attr.startswith("run_") and code is not None
                    and code.co_varnames[:3] == ("spark", "root", "target")
                    and code.co_argcount - len(fn.__defaults__ or ()) == 3):
                jobs[attr] = fn
    return jobs


def __getattr__(name):
    if name == "CATALOG":
        return catalog()
    raise AttributeError(name)
