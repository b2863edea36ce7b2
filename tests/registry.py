"""Every job of the library by name, found in its modules (used by the tests)."""

from __future__ import annotations

from amity.plans import  ingest, people, reports

MODULES = (ingest, reports, people,)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise KeyError(name)
