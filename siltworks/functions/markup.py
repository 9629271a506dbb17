"""Per-document XML helpers for flattening elements and for building and rendering templates.

Documents are parsed in Python because Spark's built-in XML functions fail the job on a malformed
file, ignore the declared encoding and lose element order. Selecting elements and computing their
values is still done in Spark.
"""

import re
import sys
from collections import Counter
from collections.abc import Collection, Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from siltworks.functions.text import WHITE_SPACE

ENCODINGS = ("utf-8", "iso-8859-1")
DECLARED_ENCODING = re.compile(
    rb"""(?:\xef\xbb\xbf)?<\?xml\s[^>]*?encoding\s*=\s*["']([\w.-]+)"""
)
XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>\n'
ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}
# Characters that are invalid in XML 1.0. NUL is one of them, so it can safely delimit template placeholders.
FORBIDDEN_CHARACTERS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
TEMPLATE_PLACEHOLDER = "\x00"
# Characters that may start an XML 1.0 name, and those allowed only after the first character.
NAME_START_CHARS = (
    r":A-Z_a-z\xC0-\xD6\xD8-\xF6\xF8-\u02FF\u0370-\u037D\u037F-\u1FFF\u200C\u200D\u2070-\u218F"
    r"\u2C00-\u2FEF\u3001-\uD7FF\uF900-\uFDCF\uFDF0-\uFFFD\x{10000}-\x{EFFFF}"
)
NAME_EXTRA_CHARS = r"\-.0-9\xB7\u0300-\u036F\u203F\u2040"
# Approximate amount of XML to parse at once. The resulting Python objects are many times larger than the raw bytes.
PARSE_CHUNK_BYTES = 2**18

ELEMENT_TYPE = pa.struct(
    {
        "node_no": pa.int32(),
        "node_path": pa.string(),
        "tag": pa.string(),
        "occurrence": pa.int32(),
        "val": pa.string(),
        "attributes": pa.map_(pa.string(), pa.string()),
        "children": pa.list_(pa.int32()),
    }
)
DOCUMENT_TYPE = pa.struct({"elements": pa.list_(ELEMENT_TYPE), "error": pa.string()})
TEMPLATE_TYPE = pa.list_(pa.string())


def parse_xml(xml_bytes: Column, within: Collection[str] | None = None) -> Column:
    """Parse XML into a struct with the `elements` in document order, or an `error` if parsing fails.

    For each element, `node_no` is its position in the document (0 for the root), `occurrence` is its
    1-based position among elements with the same tag, `val` is its trimmed direct text, and `children`
    holds the list indexes of its children. `within` limits the list to the given tags and their descendants.
    """

    def try_parse(data: bytes) -> tuple:
        try:
            return _list_elements(_parse(data), within), None
        except (ValueError, expat.ExpatError) as error:
            return None, str(error)

    @F.arrow_udf(from_arrow_type(DOCUMENT_TYPE))
    def parse_documents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for documents in batches:
            for chunk in _chunk_documents(documents):
                yield pa.array([try_parse(data) for data in chunk], DOCUMENT_TYPE)

    return parse_documents(xml_bytes)


def _chunk_documents(documents: pa.Array) -> Iterator[list[bytes]]:
    """Yield documents in order, ending each chunk once it reaches `PARSE_CHUNK_BYTES`. Nulls become empty documents."""
    chunk, n_bytes = [], 0
    for document in documents:
        chunk.append(document.as_py() or b"")
        n_bytes += len(chunk[-1])
        if n_bytes >= PARSE_CHUNK_BYTES:
            yield chunk
            chunk, n_bytes = [], 0
    if chunk:
        yield chunk


def gap(
    node_no: Column, *, whole_element: bool = False, children_named: str | None = None
) -> Column:
    """Define a placeholder for an element's direct text, its children with a given tag, or the whole element."""
    return F.struct(
        node_no.alias("node_no"),
        F.lit(whole_element).alias("whole_element"),
        F.lit(children_named).cast("string").alias("children_named"),
    )


@F.arrow_udf(from_arrow_type(TEMPLATE_TYPE))
def cut_template(documents: pa.Array, gap_lists: pa.Array) -> pa.Array:
    """Split parseable documents into templates at their placeholders, ignoring any with a null `node_no`.

    A template is an array that alternates between literal text and placeholder indexes.
    """
    return pa.array(
        list(map(_split_template, documents.to_pylist(), gap_lists.to_pylist())),
        TEMPLATE_TYPE,
    )


def fill_template(template: Column, markup: Column) -> Column:
    """Render a template, replacing each placeholder with the entry at its index in the `markup` array."""

    def substitute(parts: Column, replacements: Column) -> Column:
        return F.transform(
            parts,
            lambda part, i: F.when(i % 2 == 0, part).otherwise(
                replacements[part.cast("int")]
            ),
        )

    # Pass the markup as a lambda argument so it is evaluated once, not once per placeholder.
    return F.array_join(
        F.zip_with(F.array(template), F.array(markup), substitute)[0], ""
    )


def escape(text: Column) -> Column:
    """Escape text for use as an XML element or attribute value."""
    for character, entity in ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return F.regexp_replace(text, FORBIDDEN_CHARACTERS, "\N{REPLACEMENT CHARACTER}")


def element_markup(name: Column | str, *content: Column) -> Column:
    """Wrap `content`, which must already be valid markup, in an XML element."""
    return F.concat(
        F.lit("<"),
        F.lit(name),
        F.lit(">"),
        *content,
        F.lit("</"),
        F.lit(name),
        F.lit(">"),
    )


def is_element_name(name: Column) -> Column:
    """Return true if `name` is a valid XML element name."""
    return name.rlike(
        rf"\A[{NAME_START_CHARS}][{NAME_START_CHARS}{NAME_EXTRA_CHARS}]*\z"
    )


def _parse(data: bytes) -> Element:
    encoding_match = DECLARED_ENCODING.match(data)
    encoding = encoding_match[1].decode().lower() if encoding_match else ENCODINGS[0]
    if encoding not in ENCODINGS or TEMPLATE_PLACEHOLDER.encode() in data:
        raise ValueError(f"the encoding is none of {', '.join(ENCODINGS)}")

    # Use Expat directly because ElementTree's parser rewrites names that have a namespace prefix.
    builder = ElementTree.TreeBuilder(insert_comments=True)
    parser = expat.ParserCreate()
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    parser.CommentHandler = builder.comment
    parser.Parse(data.decode(encoding), True)
    return builder.close()


def _in_document_order(root: Element) -> list[Element]:
    return [node for node in root.iter() if node.tag is not ElementTree.Comment]


def _list_elements(root: Element, within: Collection[str] | None) -> list[tuple]:
    rows, occurrences = [], Counter()
    # Maps each element to its path and its parent's child index list (None if the parent is not in the output).
    node_context = {root: (f"/{root.tag}[1]", None)}
    for node_no, node in enumerate(_in_document_order(root)):
        path, siblings = node_context.pop(node)
        occurrences[node.tag] += 1
        children = None
        if siblings is not None:
            siblings.append(len(rows))
        if (
            siblings is not None
            or within is None
            or (node.tag in within and node is not root)
        ):
            children = []
            text = "".join(
                [node.text or "", *(child.tail or "" for child in node)]
            ).strip(WHITE_SPACE)
            rows.append(
                (
                    node_no,
                    path,
                    node.tag,
                    occurrences[node.tag],
                    text,
                    node.items(),
                    children,
                )
            )
        tag_counts = {}
        for child in node:
            tag_counts[child.tag] = position = tag_counts.get(child.tag, 0) + 1
            node_context[child] = f"{path}/{child.tag}[{position}]", children
    return rows


def _split_template(data: bytes, gaps: list[dict]) -> list[str]:
    root = _parse(data)
    nodes = _in_document_order(root)
    for index, placeholder in enumerate(gaps):
        if placeholder["node_no"] is None:
            continue
        node = nodes[placeholder["node_no"]]
        marker = f"{TEMPLATE_PLACEHOLDER}{index}{TEMPLATE_PLACEHOLDER}"
        if placeholder["whole_element"]:
            _replace_with_text(node, marker)
        elif placeholder["children_named"]:
            for child in node:
                if child.tag == placeholder["children_named"]:
                    _replace_with_text(child, "")
                    child.tail = (child.tail or "").strip(WHITE_SPACE)
            _replace_with_text(ElementTree.SubElement(node, "gap"), marker)
        else:
            node.text = marker
            for child in node:
                child.tail = None
    # ElementTree serializes recursively. Raise the limit so one deeply nested file does not fail the job.
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 2 * len(nodes)))
    return (
        XML_DECLARATION
        + ElementTree.tostring(root, "unicode").replace("\r", ESCAPES["\r"])
        + "\n"
    ).split(TEMPLATE_PLACEHOLDER)


def _replace_with_text(node: Element, text: str) -> None:
    """Replace an element with `text` in place. ElementTree omits the tags when `tag` is None."""
    node[:], node.tag, node.text = [], None, text
