"""Plain SQL statements of what several jobs compute, used to test them.

Each file holds one query over the source tables, registered as views under
their own names, written independently of the library's plan builder.
"""

from importlib import resources


def load(name: str) -> str:
    """The text of ``<name>.sql`` from this folder."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
