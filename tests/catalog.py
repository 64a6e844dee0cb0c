"""Discover the built-in queries and, where one exists, the SQL constant with the same name."""

import importlib
import inspect

AREAS = (
    "preparation",
    "profiling",
    "retention",
    "modelling",
    "scoring",
    "evaluation",
    "monitoring",
    "maintenance",
    "streams",
)

QUERIES, SQL = {}, {}
for _area in AREAS:
    _module = importlib.import_module(f"lapsewise.queries.{_area}")
    _statements = vars(importlib.import_module(f"lapsewise.queries.{_area}_sql"))
    for _name, _query in inspect.getmembers(_module, inspect.isfunction):
        if _query.__module__ == _module.__name__ and not _name.startswith("_"):
            QUERIES[_name] = _query
            if _name.upper() in _statements:
                SQL[_name] = _statements[_name.upper()]
