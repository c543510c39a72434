"""Parse an Atom page into entries and their raw child elements.

This is the only load step that runs in Python. Spark's `from_xml` needs every element name up
front and cannot report unknown ones, but record names are arbitrary, field matching ignores
punctuation, and undeclared fields must be audited. The parsed elements are interpreted downstream
in Spark.
"""

import sys
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RECORD_ATTRIBUTES = ("id", "bijgewerkt", "verwijderd")
_ENTRY_SCHEMA = """struct<
    next string,
    updated string,
    record struct<name string, id string, bijgewerkt string, verwijderd string>,
    layout int,
    values array<string>>"""
_LAYOUT_SCHEMA = "array<struct<name string, is_ref boolean>>"
_PAGE_SCHEMA = f"struct<next string, entries array<{_ENTRY_SCHEMA}>, layouts array<{_LAYOUT_SCHEMA}>>"


def parse_atom_page(body: Column | str) -> Column:
    """Parse a page's `next` link and `entries`. Return null for malformed XML or a non-`feed` root.

    Elements and attributes are matched by local name. An entry's `record` is the first child of
    its `content`; entries without one are null. For each child of the record, `values` holds its
    `ref` if present, otherwise its text, or null if it is `nil`. Most records share the same field
    names, so each distinct sequence is stored once in the page's `layouts`, and an entry's `layout`
    is an index into that array.
    """
    # Disable Arrow to limit worker memory, since each page holds many entries. A plain UDF receives
    # 100 rows at a time, whereas an Arrow batch holds thousands of pages and all their entries.
    parse_udf = F.udf(_parse_page, _PAGE_SCHEMA, useArrow=False)
    return parse_udf((F.col(body) if isinstance(body, str) else body).cast("binary"))


class _LocalNameCache(dict):
    """A cache mapping namespace-qualified XML names to local names."""

    def __missing__(self, name: str) -> str:
        return self.setdefault(name, name.rpartition("}")[2])


def _parse_page(body: bytes | None) -> tuple | None:
    try:
        root = ElementTree.fromstring(
            body or b"", ElementTree.XMLParser(encoding="utf-8")
        )
    except ElementTree.ParseError:
        return None
    local_names, layouts = _LocalNameCache(), {}
    if local_names[root.tag] != "feed":
        return None
    entries = [
        _parse_entry(child, local_names, layouts)
        for child in root
        if local_names[child.tag] == "entry"
    ]
    return _next_link(root, local_names), entries, list(layouts)


def _parse_entry(
    entry: Element, local_names: _LocalNameCache, layouts: dict[tuple, int]
) -> tuple | None:
    first_by_tag = {local_names[child.tag]: child for child in entry[::-1]}
    if len(first_by_tag.get("content", ())) == 0:
        return None
    record = first_by_tag["content"][0]
    metadata = (
        local_names[record.tag],
        *map(_attributes(record, local_names).get, _RECORD_ATTRIBUTES),
    )
    fields, values = [], []
    for child in record:
        ref, value = None, child.text
        if child.keys():
            attributes = _attributes(child, local_names)
            ref = attributes.get("ref")
            if ref is not None or attributes.get("nil") == "true":
                value = ref
        fields.append((local_names[child.tag], ref is not None))
        values.append(value)
    layout_index = layouts.setdefault(tuple(fields), len(layouts))
    updated = first_by_tag["updated"].text if "updated" in first_by_tag else None
    return (
        _next_link(entry, local_names),
        updated or None,
        metadata,
        layout_index,
        values,
    )


def _next_link(parent: Element, local_names: _LocalNameCache) -> str | None:
    for child in parent:
        if (
            local_names[child.tag] == "link"
            and (link := _attributes(child, local_names)).get("rel") == "next"
        ):
            return link.get("href")
    return None


def _attributes(element: Element, local_names: _LocalNameCache) -> dict[str, str]:
    """Return attributes by local name. Namespaced attributes override unqualified ones."""
    attributes = element.attrib
    for name, value in element.items():
        if name[0] == "{":
            attributes[local_names[name]] = value
    return attributes
