"""Executor-side YAML helpers.

Repository indexes and manifests are YAML. The standard safe loader turns
``1.10`` into the float 1.1, ``yes`` into True and ``2026-01-01`` into a date,
which corrupts versions and names. :class:`TextLoader` resolves only ``null``
implicitly, so every other scalar keeps its written text, also one with a tag
like ``!!int``.
"""

from __future__ import annotations

import re

import yaml

_BaseLoader = getattr(yaml, "CSafeLoader", yaml.SafeLoader)


class TextLoader(_BaseLoader):
    """Safe loader whose scalars are texts or null."""


TextLoader.yaml_implicit_resolvers = {}
TextLoader.add_implicit_resolver(
    "tag:yaml.org,2002:null",
    re.compile(r"^(?:~|null|Null|NULL|)$"),
    ["~", "n", "N", ""],
)

TextLoader.add_implicit_resolver("tag:yaml.org,2002:merge", re.compile(r"^(?:<<)$"), ["<"])
for _type in ("bool", "int", "float", "timestamp", "binary"):
    TextLoader.add_constructor(f"tag:yaml.org,2002:{_type}", TextLoader.construct_yaml_str)

#: What loading a document can raise, depending on what is wrong with it.
PARSE_ERRORS = (yaml.YAMLError, ValueError, TypeError, AttributeError, LookupError, ArithmeticError, RecursionError)


def load_text_yaml(text: str):
    """The document as dicts, lists and texts. Aliases share their object, so read
    the fields you need and don't walk the whole tree."""
    return yaml.load(text, Loader=TextLoader)


def as_text(value):
    """Scalar as text; containers and null give None."""
    if value is None or isinstance(value, (dict, list)):
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


def as_bool(value) -> bool:
    if isinstance(value, bool):
        return value
    if isinstance(value, str):
        return value in ("true", "True", "TRUE", "yes", "Yes", "YES", "on", "On", "ON", "y", "Y")
    return False
